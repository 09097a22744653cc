"""Tests for sharding, curriculum mixing and the prefix sums that both rely on."""

import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pytest import approx

from gridlark.llm import queries
from gridlark.llm.curriculum import allocate_capped_budget, plan_mix
from gridlark.llm.prefix_sums import PrefixSums
from gridlark.llm.sharding import assign_shards, write_shards
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.samples import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
)
from tests.test_executor_loss import simulate_executor_loss


def assign_expected_shards(sizes, num_shards):
    """Return the expected (offset, shard, slot) for each document size."""
    assignments, shard_counts = [], Counter()
    for offset, size in zip(accumulate(sizes, initial=0), sizes):
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        assignments.append((offset, shard, shard_counts[shard]))
        shard_counts[shard] += 1
    return assignments


def test_prefix_sums_split_hot_key_and_survive_executor_loss(spark):
    key = F.expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END")
    df = spark.range(3000, numPartitions=5).withColumn("key", key)
    result = PrefixSums.of(
        df, [F.col("key"), F.col("id")], {"before": F.col("id")}
    ).add_to(df)
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.key is not None, row.key, row.id)
    )
    expected = [
        (*row, prefix_sum)
        for row, prefix_sum in zip(
            sorted_rows, accumulate((row.id for row in sorted_rows), initial=0)
        )
    ]
    assert (
        get_physical_plan(result).count("Exchange") == 1
        and result.collect() == expected
    )
    assert (
        max(
            Counter(
                result.select("before", F.spark_partition_id()).toArrow()[1].to_pylist()
            ).values()
        )
        < 700
    )
    simulate_executor_loss(spark)
    assert result.collect() == expected


def test_shards_are_contiguous_balanced_and_written_in_order(documents, output):
    rng = random.Random(1)
    texts = ["é" * rng.randrange(200) for _ in range(900)]
    sizes = [2 * len(text) + 16 for text in texts]
    sharded_df = assign_shards(documents(texts), 7)
    assert sharded_df.select(
        "byte_offset", "shard", "slot"
    ).collect() == assign_expected_shards(sizes, 7)
    write_shards(sharded_df, output)
    for shard in range(7):
        written = pq.read_table(
            sorted(Path(output, f"shard={shard}").glob("*.parquet"))
        ).to_pydict()
        assert written["slot"] == list(range(len(written["slot"])))
        assert sum(sizes[doc_id] for doc_id in written["doc_id"]) == approx(
            sum(sizes) / 7, abs=max(sizes)
        )


def test_edge_case_rows_get_unique_slots(table):
    rows = [
        (None, "first"),
        *enumerate([*EDGE_CASE_TEXTS, *LONG_TEXTS]),
        (99, "twice"),
        (99, "twice"),
    ]
    docs = with_conflicting_columns(
        table(rows, "doc_id bigint, text string")
    ).withColumn("shard", F.lit("old"))
    sharded_df = assign_shards(docs, 40)
    expected = assign_expected_shards(
        [len((text or "").encode()) + 16 for _, text in rows], 40
    )
    assert sharded_df.select("byte_offset", "shard", "slot").collect() == expected
    assert_extra_columns_preserved(sharded_df, docs.drop("shard"))
    assert assign_shards(docs.limit(0), 40).collect() == []


def test_size_column_can_be_overwritten_by_output_column(table):
    sizes = [5, 90, 7, 40, 3, 60, 20, 75]
    sharded_df = assign_shards(
        table(enumerate(sizes), "doc_id bigint, slot bigint"), 3, size="slot"
    )
    assert sharded_df.select(
        "byte_offset", "shard", "slot"
    ).collect() == assign_expected_shards(sizes, 3)


def test_manifest_lists_every_document(spark, small_dir, corpus):
    texts = [row["text"].encode() for row in corpus]
    assignments = assign_expected_shards([len(text) + 16 for text in texts], 40)
    expected = [
        (row["doc_id"], len(text) + 16, zlib.crc32(text), "bytes", shard, slot, None)
        for row, text, (_, shard, slot) in zip(corpus, texts, assignments)
    ]
    assert_rows_equal(queries.shard_manifest(spark, small_dir), expected)


def test_capped_source_shortfall_is_redistributed():
    weights = {"a": 1, "b": 2, "c": 3, None: 0}
    caps = {"a": 900, "b": 330, "c": 30, None: 50}
    assert allocate_capped_budget(weights, caps, 600) == approx(
        {"a": 240, "b": 330, "c": 30, None: 0}
    )
    assert allocate_capped_budget(weights, caps, 5000) == caps | {None: 0}


@pytest.mark.usefixtures("nothing_broadcast")
def test_training_order_follows_weight_schedules(spark):
    schedules = {"fading": [2, 0], "peaking": [0, 2, 0], "late": [0, 0, 4], None: [1]}
    source_expr = "CASE WHEN id % 10 < 6 THEN 'fading' WHEN id % 10 < 8 THEN 'peaking' WHEN id % 10 = 8 THEN 'late' END"
    docs = spark.range(8000).selectExpr(
        "id AS doc_id",
        f"{source_expr} AS source",
        "repeat('word ', 1 + id % 7) AS text",
    )
    ordered_df = (
        plan_mix(docs, schedules)
        .in_training_order()
        .toArrow()
        .to_pandas()
        .fillna({"source": "none"})
    )
    assert list(ordered_df.position) == list(
        accumulate(ordered_df["size"][:-1], initial=0)
    )
    assert (
        ordered_df.progress.is_monotonic_increasing
        and ordered_df.groupby("doc_id").size().max() == 3
    )
    source_budget = sum(1 + i % 7 for i in range(8000)) / 4
    for name, weights in schedules.items():
        source_df = ordered_df[ordered_df.source == (name or "none")]
        progress_grid = np.linspace(0, 1, 2001)
        rates = np.interp(progress_grid, np.linspace(0, 1, len(weights)), weights)
        for end in (400, 1000, 1500, 2000):
            expected_size = source_budget * np.trapezoid(
                rates[: end + 1], progress_grid[: end + 1]
            )
            assert source_df["size"][
                source_df.progress <= progress_grid[end]
            ].sum() == approx(expected_size, abs=3.5)


def test_mixing_edge_case_rows_is_independent_of_partitioning(table):
    rows = [
        (1, "a", "one two"),
        (1, "a", "one two"),
        (None, "a", "x y z"),
        (2, "a", None),
        (3, "b", LONG_TEXTS[0]),
    ]
    docs = with_conflicting_columns(
        table([*rows, (4, "blank", " ")], "doc_id int, source string, text string")
    )
    ordered_dfs = [
        plan_mix(df, {"a": [1], "blank": [5]}).in_training_order()
        for df in (docs, docs.repartition(4))
    ]
    first, second = (
        df.select("doc_id", "epoch", "position").collect() for df in ordered_dfs
    )
    assert first == second and Counter(row.doc_id for row in first) == {1: 6, None: 3}
    assert_extra_columns_preserved(ordered_dfs[0], docs)
    assert plan_mix(docs.limit(0), {}).in_training_order().collect() == []
    with pytest.raises(ValueError, match="not negative"):
        plan_mix(docs, {"a": [1, -1]})


def test_allocations_cover_every_row_and_match_training_order(table):
    edge_case_rows = [
        (1, "a", "one two"),
        (1, "a", "one two"),
        (1, "a", "same id"),
        (None, "a", "x y z"),
        (None, None, None),
    ]
    rows = [*edge_case_rows, *((i, "b", "word " * i) for i in range(2, 30))]
    mix = plan_mix(
        table(rows, "doc_id int, source string, text string"),
        {"a": [1, 3], "b": [2, 1]},
    )
    allocations = mix.takes().collect()
    ordered_rows = (
        mix.in_training_order().select("position", "doc_id", "size").collect()
    )
    assert Counter(row.id for row in allocations) == Counter(row[0] for row in rows)
    assert all(
        row.taken == row.size * len(row.positions) <= 3 * row.size
        for row in allocations
    )
    assert (
        sorted(
            (position, row.id, row.size)
            for row in allocations
            for position in row.positions
        )
        == ordered_rows
    )
    assert plan_mix(mix.docs.limit(0), {}).takes().collect() == []


def test_source_allocations_are_close_to_targets(spark, small_dir, corpus):
    result = (
        queries.curriculum_allocations(spark, small_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    assert list(result["size"]) == [len(row["text"].encode().split()) for row in corpus]
    assert (result.taken == result["size"] * result.positions.map(len)).all() and (
        result.taken <= 3 * result["size"]
    ).all()
    source_dfs = [
        source_df
        for _, source_df in result.groupby(np.array([row["source"] for row in corpus]))
    ]
    sizes = np.array([source_df["size"].sum() for source_df in source_dfs])
    weights = 1 + np.arange(len(source_dfs)) % 3
    is_capped = np.zeros(len(source_dfs), bool)
    for _ in source_dfs:
        remaining_budget = sizes.sum() - 3 * sizes[is_capped].sum()
        targets = np.where(
            is_capped, 3 * sizes, remaining_budget * weights / weights[~is_capped].sum()
        )
        is_capped |= targets > 3 * sizes
    for source_df, size, target in zip(source_dfs, sizes, targets):
        assert (
            source_df.source_size == size
        ).all() and source_df.target.to_numpy() == approx(target)
        assert source_df.taken.sum() == approx(target, abs=source_df["size"].max() / 2)
