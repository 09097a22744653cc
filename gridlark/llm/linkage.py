"""Group documents with similar feature sets without enumerating all pairs in a bucket.

A :class:`SetSimilarityScheme` defines a document's feature set, the buckets in which similar sets
collide, and how a compact sketch prunes candidate pairs. The steps are the same for every scheme:

1. Exact duplicates (equal sets) are linked to the one with the lowest id, and only that one is
   processed further.
2. Every document is compared with the leader (lowest id) of each of its buckets. This takes linear
   work and connects nearly all of a near-duplicate group, however large.
3. The unmatched members of a bucket, those outside its largest component, are compared with all of
   its other components in tiles of bounded size, so no edge between two components is missed.

Candidates that pass the sketch filter are verified on the full sets. For this, each document is
assigned to an index group (the ``home`` column), a bounded subset of the documents with the same
lowest bucket leader. A candidate is routed to the index groups of its potential matches, so its
text is shuffled once per group instead of once per pair, and only edges that merge components are
returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlark.functions.columns import as_column, unique_column_name
from gridlark.llm.ragged import Ragged, from_binary, from_matrix, consecutive_ranges
from gridlark.llm.stars import star_components
from gridlark.llm.tasks import (
    sliced_arrow_udf,
    join_small_lookup,
    map_groups,
    to_struct_array,
    slice_bounds,
    with_struct_fields,
)
from gridlark.sources.scratch import materialize, scratch_scope

INDEX_GROUP_DOCUMENTS = 256
INDEX_GROUP_FEATURES = 2**20
TILE_DOCUMENTS = 4096

_TEXTS_PER_TASK = 50_000


class SetSimilarityScheme(Protocol):
    """Strategy for finding documents whose sets have a Jaccard similarity of at least ``threshold``."""

    threshold: float

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted 64-bit features of each text."""

    def sketches(self, sets: Ragged) -> np.ndarray:
        """Return a matrix of 16-bit sketch slots with one row per set."""

    def buckets(self, sets: Ragged, sketches: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return each set's buckets and the minimum number of them it shares with any similar set."""

    def slots_apart(
        self, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray | int:
        """Return the maximum Hamming distance between sketches of similar sets with these sizes."""


def threshold_as_fraction(threshold: float) -> tuple[int, int]:
    """Convert a similarity threshold to ``(numerator, denominator)``, so that 0.8 is exactly 4/5."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6).as_integer_ratio()


def find_similar_groups(
    docs: DataFrame,
    scheme: SetSimilarityScheme,
    id_column: str = "doc_id",
    text_column: str = "text",
    home_documents: int = INDEX_GROUP_DOCUMENTS,
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return each row's integer id, ``set_size``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the lowest id in the connected component, and ``kept`` marks the document
    with that id. Empty sets (e.g. from null text) are never linked. Neither are rows with a null
    id, which are kept and have a null component. Rows that share an id count as one document and
    are kept or dropped together. ``home_documents`` and ``tile_documents`` only affect task sizes.
    """
    texts = docs.select(
        as_column(id_column).cast("bigint").alias("id"),
        as_column(text_column).alias("text"),
    )
    with scratch_scope() as scope:
        sketched = materialize(
            with_struct_fields(texts, _compute_sketch(scheme, F.col("text"))).drop(
                "text"
            )
        )
        duplicate_edges, unique_docs = _split_exact_duplicates(
            sketched.where("id IS NOT NULL AND size > 0")
        )
        members = _find_bucket_members(unique_docs, home_documents)
        initial_components = star_components(
            _verify_candidates(_route_bucket_leaders(members, scheme), texts, scheme)
        )
        remaining_edges = _verify_candidates(
            _route_unmatched_members(
                members, initial_components, scheme, tile_documents
            ),
            texts,
            scheme,
        )
        components = star_components(
            remaining_edges.union(initial_components).union(duplicate_edges)
        )
        component = F.coalesce("component", "id")
        labelled = join_small_lookup(
            sketched.select("id", "size"), components, ["id"], frequency=F.lit(1)
        ).select(
            F.col("id").alias(id_column),
            F.col("size").alias("set_size"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        )
        return scope.keep(labelled)


def filter_kept_documents(
    docs: DataFrame, groups: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that :func:`find_similar_groups` marked as kept."""
    kept_column = unique_column_name("kept", docs)
    dropped = groups.where(~F.col("kept")).select(
        as_column(id_column), F.col("kept").alias(kept_column)
    )
    return (
        join_small_lookup(docs, dropped, [id_column], frequency=F.lit(1))
        .where(F.col(kept_column).isNull())
        .drop(kept_column)
    )


def _compute_sketch(scheme: SetSimilarityScheme, text: Column) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = scheme.sets(texts)
        sketches = scheme.sketches(sets)
        buckets, min_shared_buckets = scheme.buckets(sets, sketches)
        return to_struct_array(
            size=sets.lengths,
            digest=pa.array(map(xxhash.xxh3_128_digest, sets.rows())),
            sketch=from_matrix(sketches).to_binary(),
            buckets=buckets.to_lists(),
            shared=min_shared_buckets,
        )

    return sliced_arrow_udf(
        sketch_batch,
        "size bigint, digest binary, sketch binary, buckets array<bigint>, shared int",
    )(text)


def _split_exact_duplicates(sketched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges from each duplicate to the lowest id with the same set, and the deduplicated documents."""
    digest_stats = sketched.groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    joined = join_small_lookup(
        sketched,
        materialize(digest_stats.where("copies > 1")),
        ["digest"],
        frequency="copies",
    )
    return joined.where("id > first").select("id", "first"), joined.where(
        "first IS NULL OR id = first"
    )


def _find_bucket_members(unique_docs: DataFrame, home_documents: int) -> DataFrame:
    """Return the documents that share enough buckets with others, with their sketch, ``home`` and ``buckets``.

    Similar sets collide in at least ``shared`` buckets, so they still collide in the smallest of
    those after each drops its ``shared - 1`` largest buckets. This removes most of the bucket skew
    caused by common passages.
    """
    with scratch_scope() as scope:
        entries = unique_docs.select("id", F.explode("buckets").alias("bucket"))
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("crowd"), F.min("id").alias("first")
        )
        collisions = join_small_lookup(
            entries,
            materialize(bucket_stats.where("crowd > 1")),
            ["bucket"],
            "inner",
            "crowd",
        )
        buckets_by_size = F.sort_array(
            F.collect_list(F.struct("crowd", "bucket", "first")), asc=False
        )
        sketches = unique_docs.select("id", "size", "sketch", "shared")
        members = (
            collisions.groupBy("id")
            .agg(buckets_by_size.alias("met"))
            .join(sketches.hint("merge"), "id")
        )
        members = scope.keep(
            members.where(F.size("met") >= F.col("shared"))
            .select(
                "id",
                "size",
                "sketch",
                F.slice("met", F.col("shared"), F.size("met")).alias("buckets"),
            )
            .withColumn("lowest", F.array_min("buckets.first"))
        )
        num_groups = F.ceil(
            F.greatest(
                F.count("*") / home_documents, F.sum("size") / INDEX_GROUP_FEATURES
            )
        )
        split_counts = scope.keep(
            members.groupBy("lowest").agg(num_groups.alias("homes")).where("homes > 1")
        )
    index_group = F.xxhash64("lowest", F.pmod(F.xxhash64("id"), "homes"))
    return join_small_lookup(members, split_counts, ["lowest"]).select(
        "id", "size", "sketch", index_group.alias("home"), "buckets"
    )


def _may_match(
    scheme: SetSimilarityScheme,
    sizes: np.ndarray,
    sketches: np.ndarray,
    other_sizes: np.ndarray,
    other_sketches: np.ndarray,
) -> np.ndarray:
    """Return a mask of the set pairs that pass both the size filter and the sketch filter."""
    passes_size_filter = np.minimum(
        sizes, other_sizes
    ) + 1 > scheme.threshold * np.maximum(sizes, other_sizes)
    hamming_distance = (sketches != other_sketches).sum(axis=-1, dtype=np.uint16)
    return passes_size_filter & (
        hamming_distance <= scheme.slots_apart(sizes, other_sizes)
    )


def _sketch_matrix(column: pa.Array) -> np.ndarray:
    return from_binary(column, "<u2").values.reshape(len(column), -1)


def _route_bucket_leaders(members: DataFrame, scheme: SetSimilarityScheme) -> DataFrame:
    """Route each bucket's leader to the index groups of the members it may match."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            member = batch["size"].to_numpy(), _sketch_matrix(batch["sketch"])
            leader = batch["first_size"].to_numpy(), _sketch_matrix(
                batch["first_sketch"]
            )
            yield batch.select(["home", "id", "first"]).filter(
                _may_match(scheme, *member, *leader)
            )

    pairs = members.withColumn(
        "first", F.explode(F.array_distinct("buckets.first"))
    ).where("id != first")
    leaders = members.select("id", "size", "sketch").toDF(
        "first", "first_size", "first_sketch"
    )
    leaders = materialize(
        pairs.groupBy("first").count().join(leaders.hint("merge"), "first")
    )
    joined = join_small_lookup(
        pairs.drop("buckets"), leaders, ["first"], "inner", "count"
    )
    candidates = joined.mapInArrow(
        filter_candidates, "home bigint, id bigint, first bigint"
    )
    return candidates.selectExpr(
        "home", "stack(2, id, true, true, first, false, true) AS (id, host, guest)"
    )


def _route_unmatched_members(
    members: DataFrame,
    initial_components: DataFrame,
    scheme: SetSimilarityScheme,
    tile_documents: int,
) -> DataFrame:
    """Route each unmatched bucket member to the index groups of its potential matches in other components."""
    labelled = join_small_lookup(
        members, initial_components, ["id"], frequency=F.lit(1)
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    entries = labelled.withColumn("bucket", F.explode("buckets.bucket")).drop("buckets")
    mixed_buckets = (
        entries.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("crowd"),
            F.max(F.struct("count", "component")).alias("main"),
        )
        .select(
            "bucket",
            "crowd",
            F.col("main.component").alias("main"),
            F.expr("crowd - main.count").alias("strays"),
        )
        .where("strays > 0")
    )
    entries = join_small_lookup(
        entries, materialize(mixed_buckets), ["bucket"], "inner", "crowd"
    )

    # A bucket's tiles form a grid: unmatched members are hashed to its rows, all members to its columns.
    # Hashing by index group keeps the list of groups that each tile emits short.
    num_rows = F.ceil(F.col("strays") / tile_documents)
    num_columns = F.ceil(F.col("crowd") / tile_documents)
    is_unmatched = F.col("component") != F.col("main")
    group_hash = F.xxhash64("bucket", "home")

    def make_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            F.xxhash64("bucket", row, column).alias("tile"),
            F.lit(is_probe).alias("seeks"),
        )

    build_tiles = F.transform(
        F.sequence(F.lit(0), num_rows - 1),
        lambda row: make_tile(row, F.pmod(group_hash, num_columns), False),
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), num_columns - 1),
        lambda column: make_tile(F.pmod(group_hash, num_rows), column, True),
    )
    tiles = F.inline(
        F.when(is_unmatched, F.concat(build_tiles, probe_tiles)).otherwise(build_tiles)
    )

    def find_tile_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        batch = pa.concat_batches(list(batches))
        ids, sizes, index_groups, components, unmatched_mask, probe_mask = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("id", "size", "home", "component", "stray", "seeks")
        )
        sketches = _sketch_matrix(batch["sketch"])
        build_rows = np.flatnonzero(~probe_mask)
        # To compare each pair only once, an unmatched member probes just higher components and the largest one.
        component_ranks = np.where(
            unmatched_mask[build_rows], components[build_rows], np.iinfo(np.int64).max
        )
        is_indexed = np.zeros(len(ids), bool)
        for probe_row in np.flatnonzero(probe_mask):
            candidates = build_rows[component_ranks > components[probe_row]]
            candidates = candidates[
                _may_match(
                    scheme,
                    sizes[candidates],
                    sketches[candidates],
                    sizes[probe_row],
                    sketches[probe_row],
                )
            ]
            if len(candidates):
                is_indexed[candidates] = True
                yield ids[probe_row], False, sorted(
                    set(index_groups[candidates].tolist())
                )
        yield from (
            (ids[build_row], True, [index_groups[build_row]])
            for build_row in np.flatnonzero(is_indexed)
        )

    tiled = entries.select(
        "id", "size", "sketch", "home", "component", is_unmatched.alias("stray"), tiles
    )
    # A pair collides in many buckets, so deduplicate each document's index groups before exploding them.
    tile_routes = map_groups(
        tiled,
        "tile",
        [],
        find_tile_candidates,
        "id bigint, host boolean, homes array<bigint>",
    )
    merged_routes = tile_routes.groupBy("id", "host").agg(
        F.array_distinct(F.flatten(F.collect_set("homes"))).alias("homes")
    )
    return merged_routes.selectExpr(
        "explode(homes) AS home", "id", "host", "NOT host AS guest"
    )


def _verify_candidates(
    routes: DataFrame, texts: DataFrame, scheme: SetSimilarityScheme
) -> DataFrame:
    """Verify each index group's candidates by exact Jaccard similarity and return edges ``(a, b)``.

    A task builds an inverted index over one group's ``host`` rows (the build side) and streams its
    ``guest`` rows (the probe side) against it.
    """
    numerator, denominator = threshold_as_fraction(scheme.threshold)

    def iter_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start, end in slice_bounds(batch["text"]):
                role_columns = (
                    batch[start:end]
                    .select(["id", "host", "guest"])
                    .to_pydict()
                    .values()
                )
                yield from zip(
                    *role_columns, scheme.sets(batch["text"][start:end]).rows()
                )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        documents = iter_documents(batches)
        indexed_ids = []
        indexed_sets = []
        buffered_probes = []
        for doc_id, is_indexed, is_probe, features in documents:
            if is_probe:
                buffered_probes.append((doc_id, features))
            if not is_indexed:
                break
            indexed_ids.append(doc_id)
            indexed_sets.append(features)
        index = _InvertedIndex(indexed_sets)
        labels = np.array(indexed_ids)
        for doc_id, features in chain(
            buffered_probes, ((document[0], document[-1]) for document in documents)
        ):
            overlaps = index.overlaps(features)
            is_match = denominator * overlaps >= numerator * np.maximum(
                1, index.sizes + len(features) - overlaps
            )
            matched_labels = set(labels[is_match].tolist())
            if len(matched_labels) > 1:
                labels[np.isin(labels, list(matched_labels))] = min(matched_labels)
            min_id = min(matched_labels | {doc_id})
            yield from (
                (node, min_id) for node in (matched_labels | {doc_id}) - {min_id}
            )

    roles = materialize(
        routes.groupBy("id", "home").agg(
            F.max("host").alias("host"), F.max("guest").alias("guest")
        )
    )
    # The leader of a huge component is routed to all of its index groups, so spread that skewed key over many tasks.
    candidate_texts = materialize(
        join_small_lookup(texts, roles.groupBy("id").count(), ["id"], "inner", F.lit(1))
    )
    routed_texts = join_small_lookup(
        roles, candidate_texts, ["id"], "inner", "count", rows_per_task=_TEXTS_PER_TASK
    )
    return map_groups(
        routed_texts, "home", [F.desc("host"), "id"], find_edges, "a bigint, b bigint"
    )


class _InvertedIndex:
    """In-memory index from each feature to the sets that contain it, for a small number of sets."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(features) for features in sets])
        features = np.concatenate(sets)
        order = np.argsort(features, kind="stable")
        self._features, self._holders = (
            features[order],
            np.repeat(np.arange(len(sets)), self.sizes)[order],
        )

    def overlaps(self, features: np.ndarray) -> np.ndarray:
        """Return the size of each indexed set's intersection with ``features``, which must be distinct."""
        starts, ends = (
            np.searchsorted(self._features, features, side)
            for side in ("left", "right")
        )
        return np.bincount(
            self._holders[consecutive_ranges(starts, ends - starts).values],
            minlength=len(self.sizes),
        )
