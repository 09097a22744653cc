"""Test joins, ordering, cleaning and splits with skewed keys and across partition boundaries."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridlark.operators import joins
from gridlark.operators.cleaning import align_columns, incomplete_reason
from gridlark.operators.execution import collect_bounded
from gridlark.operators.joins import join_lookup
from gridlark.operators.ordering import add_row_numbers
from gridlark.operators.profiling import most_frequent_value, value_counts
from gridlark.operators.splits import (
    find_draws_at_ranks,
    random_sample_flag,
    assign_stratified_folds,
)
from gridlark.streaming.jobs import append_to_table
from tests.compare import assert_rows_equal, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return 900 rows, a third with key 0 and a third with a null key."""
    return spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("names", [{0: "hot", 4: "cold"}, {0: "hot", None: "unknown"}])
def test_broadcast_and_salted_joins_return_same_rows(table, skewed, how, names):
    lookup_df = table(names.items(), "key int, name string")
    expected = [
        (*row, names.get(row.key))
        for row in skewed.collect()
        if how == "left" or row.key in names
    ]
    assert_rows_equal(join_lookup(skewed, lookup_df, ["key"], how), expected)
    assert_rows_equal(
        join_lookup(
            skewed, lookup_df, ["key"], how, broadcast_bytes=0, rows_per_task=10
        ),
        expected,
    )


@pytest.mark.usefixtures("many_partitions")
def test_large_lookup_is_not_broadcast_and_hot_keys_are_salted(table, skewed):
    lookup_df = table([(0, ["x" * 2000])], "key bigint, notes array<string>")
    assert "SortMergeJoin" not in get_physical_plan(
        join_lookup(skewed, lookup_df, ["key"], broadcast_bytes=3000)
    )
    salted_df = join_lookup(
        skewed, lookup_df, ["key"], broadcast_bytes=1000, rows_per_task=5
    )
    assert "SortMergeJoin" in get_physical_plan(salted_df)
    assert (
        max(
            Counter(
                salted_df.select(F.spark_partition_id(), "notes")
                .toArrow()[0]
                .to_pylist()
            ).values()
        )
        < 200
    )


@pytest.mark.usefixtures("many_partitions")
def test_salt_bucket_size_grows_when_too_many_keys_are_hot(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SLICES", 3)
    df = spark.range(1600).selectExpr("id", "if(id < 800, 0, id div 10) AS key")
    salted_df = join_lookup(
        df,
        spark.range(160).toDF("key"),
        ["key"],
        "inner",
        broadcast_bytes=0,
        rows_per_task=2,
    )
    partition_sizes = Counter(
        salted_df.select(F.spark_partition_id()).toArrow()[0].to_pylist()
    )
    assert partition_sizes.total() == 1600 and max(partition_sizes.values()) < 400


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("frequency", [None, "seen"])
def test_streaming_join_salts_hot_key(spark, table, skewed, tmp_path, frequency):
    skewed.write.parquet(f"{tmp_path}/inbox")
    stream_df = spark.readStream.schema(skewed.schema).parquet(f"{tmp_path}/inbox")
    lookup_df = table([(0, 300)], "key int, seen int")
    joined_df = join_lookup(
        stream_df,
        lookup_df,
        ["key"],
        "inner",
        frequency,
        broadcast_bytes=0,
        rows_per_task=10,
    )
    output_df = append_to_table(
        joined_df.withColumn("task", F.spark_partition_id()), str(tmp_path), "joined"
    ).catch_up()
    partition_sizes = Counter(row.task for row in output_df.collect())
    assert partition_sizes.total() == 300 and max(partition_sizes.values()) < 150


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("keep_sorted", [False, True])
def test_row_numbers_are_consecutive_across_range_partitions(skewed, keep_sorted):
    numbered = add_row_numbers(
        skewed,
        [F.desc_nulls_last("key"), "id"],
        "place",
        start=1,
        keep_sorted=keep_sorted,
    )
    actual = numbered.rows.collect()
    expected = sorted(
        skewed.collect(), key=lambda row: (row.key is None, -(row.key or 0), row.id)
    )
    assert (numbered.size, numbered.ranges) == (900, 8)
    sorted_rows = actual if keep_sorted else sorted(actual, key=lambda row: row.place)
    assert sorted_rows == [
        (*row, row_number) for row_number, row in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("values_per_task", [0, 100])
def test_value_counts_breaks_ties_by_code_point(table, values_per_task):
    df = table(
        [("b", 1), ("a", 1), ("B", 0), ("b", None), (None, 1)],
        "letter string, flag int",
    )
    assert_rows_equal(
        value_counts(df, df.columns, values_per_task),
        [
            ("letter", "b", 2, 0.5, 1),
            ("letter", "B", 1, 0.25, 2),
            ("letter", "a", 1, 0.25, 3),
            ("flag", "1", 3, 0.75, 1),
            ("flag", "0", 1, 0.25, 2),
        ],
    )


def test_mode_ignores_nulls_and_breaks_ties_by_lowest_value(table):
    assert (
        most_frequent_value(table(zip(["b", "a", "c", None, None]), "v string"), "v")
        == "a"
    )
    assert most_frequent_value(table([(None,)], "v string"), "v") is None


def test_align_columns_matches_target_column_list(table):
    aligned_df = align_columns(
        table([(1, 2, 3)], "a int, `b.c` int, extra int"), ["b.c", "absent", "a"]
    )
    assert aligned_df.first().asDict() == {
        "b.c": 2,
        "absent": 0,
        "a": 1,
    } and aligned_df.columns == ["b.c", "absent", "a"]


def test_incomplete_reason_lists_all_validation_failures(table):
    df = table([(1.0, "a"), (math.nan, "z"), (1.0, None)], "speed double, kind string")
    reasons_df = df.select(incomplete_reason(df, df.columns, {"kind": ["a"]}))
    assert [row[0] for row in reasons_df.collect()] == [
        None,
        "missing speed, unlisted kind",
        "missing kind",
    ]


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 levels"):
        collect_bounded(spark.range(4), 3, "levels")


def test_sample_depends_only_on_seed_and_ids(skewed):
    def sample_ids(df, seed):
        return {
            row.id
            for row in df.where(
                random_sample_flag(df, "id", lambda size: size // 7, seed)
            ).collect()
        }

    assert len(sample_ids(skewed, 1)) == 128
    assert (
        sample_ids(skewed, 1)
        == sample_ids(skewed.repartition(5, "key"), 1)
        != sample_ids(skewed, 2)
    )


@pytest.mark.parametrize("size", [0, 1, 900])
def test_sample_handles_boundary_sizes(skewed, size):
    assert (
        skewed.where(random_sample_flag(skewed, "id", lambda _: size)).count() == size
    )


def test_labels_with_fewer_rows_than_folds_go_to_different_folds(table):
    df = table([(1, 0), (2, 1), (3, None)], "id bigint, label int")
    assert (
        len(set(df.select(assign_stratified_folds(df, "id", "label", 5)).collect()))
        == 3
    )


def test_finds_draws_at_ranks_over_multiple_scans(table):
    clustered_draws = [-(2**63), -1, *range(0, 3000, 7), 2**40, 2**63 - 1]
    draws_df = table(
        [(stratum, draw) for stratum in "ab" for draw in clustered_draws],
        "stratum string, draw bigint",
    )
    actual = find_draws_at_ranks(
        draws_df, lambda count: [0, 1, 200, count - 1], draws_to_list=1
    )
    assert actual == dict.fromkeys(
        "ab", [clustered_draws[0], -1, clustered_draws[200], clustered_draws[-1]]
    )
