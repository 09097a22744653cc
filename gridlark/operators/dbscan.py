"""Grid-based DBSCAN (Gan and Tao, 2015) that avoids enumerating neighbour pairs.

Space is divided into cells small enough that all points in a cell are neighbours. In a *dense* cell,
one with at least ``min_points`` points, every point is core and the whole cell is a single node of
the cluster graph, regardless of its row count. Only *sparse points* (``loner`` in column names), those
in the other cells, need a neighbour count, and any point is within the radius of a bounded number of
them. Bounding boxes determine whether two dense cells are connected, and are subdivided only when
that test is inconclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlark.operators.components import connected_components
from gridlark.operators.joins import join_lookup
from gridlark.operators.ordering import add_row_numbers
from gridlark.session import run_concurrently
from gridlark.sources.scratch import materialize, scratch_scope

NOISE = -1

_SUBDIVISIONS = 4


def dbscan(
    df: DataFrame,
    id_column: str,
    axes: Sequence[str],
    radius: float,
    min_points: int,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``cluster_id`` and ``is_core``. Rows must have a unique id and finite values on a small number of ``axes``.

    A point is core if at least ``min_points`` points, including itself, lie within ``radius``. Clusters
    are numbered from 0 in order of their lowest core id. A non-core point gets the lowest cluster id
    within ``radius``, or ``NOISE``. With ``slack``, core points up to ``radius * (1 + slack)`` apart may
    also be connected, which limits the depth of bounding box subdivision.
    """
    grid = _Grid(tuple(axes), radius, radius * (1 + slack))
    dense_node = F.when(F.col("size") >= min_points, F.col("first_id"))
    with scratch_scope() as scope:
        points = materialize(grid.points(df, F.col(id_column)))
        cells = materialize(
            grid.boxes(points, ["cell"]).withColumn("dense_node", dense_node)
        )
        neighbours, pairs = run_concurrently(
            df.sparkSession,
            [
                lambda: _find_sparse_point_neighbours(points, cells, grid, min_points),
                lambda: _find_dense_cell_pairs(cells, grid),
            ],
        )
        components = _find_core_components(points, pairs, neighbours, grid)
        labels = scope.keep(_label_nodes(components, neighbours)).withColumnRenamed(
            "node", "_node"
        )
        cells = (
            scope.keep(cells)
            .select("cell", "dense_node", "size")
            .toDF("_cell", "_node", "_size")
        )

    with_cells = df.withColumn("_point", F.struct(*axes)).withColumn(
        "_cell", grid.cell("_point")
    )
    with_nodes = join_lookup(with_cells, cells, ["_cell"], frequency="_size")
    labelled = join_lookup(
        with_nodes.withColumn("_node", F.coalesce("_node", id_column)),
        labels,
        ["_node"],
    )
    return labelled.select(*df.columns, "cluster_id", "is_core").fillna(
        {"cluster_id": NOISE, "is_core": False}
    )


def build_core_cell_index(
    core_points: DataFrame, id_column: str, axes: Sequence[str], radius: float
) -> DataFrame:
    """Index core points for :func:`assign_to_clusters`, giving each ``cell``'s single ``cluster_id`` and bounding ``box``."""
    grid = _Grid(tuple(axes), radius, radius)
    boxes = grid.boxes(
        grid.points(core_points, F.col(id_column), "cluster_id"), ["cell", "cluster_id"]
    )
    return boxes.select("cell", "cluster_id", "box")


def assign_to_clusters(
    df: DataFrame,
    id_column: str,
    axes: Sequence[str],
    radius: float,
    core_points: DataFrame,
    cell_index: DataFrame,
) -> DataFrame:
    """Return each new point's id and the lowest ``cluster_id`` among ``core_points`` within ``radius``, or ``NOISE``.

    Most points are assigned per cell, using the bounding boxes from :func:`build_core_cell_index`, and most of
    the others using one representative point per box. Only the rest are compared with individual core points.
    """
    grid = _Grid(tuple(axes), radius, radius)
    cluster_id = F.col("cluster_id")

    def min_cluster_where(condition: Column, partition_key: str) -> Column:
        return F.min(F.when(condition, cluster_id)).over(
            Window.partitionBy(partition_key)
        )

    is_lower_cluster = F.col("sure").isNull() | (cluster_id < F.col("sure"))
    with scratch_scope() as scope:
        points = materialize(grid.points(df, F.col(id_column)))
        query_cells = grid.boxes(points, ["cell"]).selectExpr(
            "cell", "cell AS home", "box AS home_box", "size AS arrivals"
        )
        cell_pairs = grid.nearby_cells(query_cells).join(cell_index, "cell")
        cell_pairs = cell_pairs.where(
            grid.gap("home_box.low", "home_box.high", "box") <= radius
        )
        cell_pairs = cell_pairs.withColumn(
            "sure",
            min_cluster_where(grid.span("box.member", "home_box") <= radius, "home"),
        )
        unresolved_cells = F.collect_list(
            F.when(is_lower_cluster, F.struct(*cell_index.columns))
        ).alias("open_cells")
        candidates_by_cell = materialize(
            cell_pairs.groupBy("home", "arrivals", "sure").agg(unresolved_cells)
        )
        query_points = join_lookup(
            points.toDF("id", "origin", "home"),
            candidates_by_cell,
            ["home"],
            frequency="arrivals",
        )

        probes = query_points.select("id", "origin", F.inline("open_cells"))
        probes = probes.where(grid.gap("origin", "origin", "box") <= radius)
        probes = probes.withColumn(
            "sure",
            min_cluster_where(grid.distance("origin", "box.member") <= radius, "id"),
        )
        probes = materialize(probes.drop("box"))
        point_pairs = join_lookup(
            grid.points(core_points, F.lit(None)).drop("id"),
            probes.where(is_lower_cluster),
            ["cell"],
            "inner",
        )
        point_matches = point_pairs.where(
            grid.distance("origin", "point") <= radius
        ).select("id", cluster_id)
        all_matches = (
            query_points.select("id", "sure")
            .union(probes.select("id", "sure"))
            .union(point_matches)
        )
        assignments = all_matches.groupBy("id").agg(
            F.coalesce(F.min("sure"), F.lit(NOISE))
        )
        return scope.keep(assignments.toDF(id_column, "cluster_id"))


@dataclass(frozen=True)
class _Grid:
    """Geometry on struct columns with one field per axis. A box has ``low``, ``high`` and a representative ``member``."""

    axes: tuple[str, ...]
    radius: float
    link_radius: float

    def _vector(self, coordinate: Callable[[str], Column]) -> Column:
        return F.struct(*(coordinate(axis).alias(axis) for axis in self.axes))

    def cell(self, point: str, level: int = 0) -> Column:
        """Return a point's cell after ``level`` subdivisions. Indices are doubles to avoid integer overflow."""
        cell_width = (
            self.radius / math.sqrt(len(self.axes)) * (1 - 1e-6) / _SUBDIVISIONS**level
        )
        return self._vector(lambda axis: F.rint(F.col(point)[axis] / cell_width) + 0.0)

    def points(self, df: DataFrame, row_id: Column, *extra_columns: str) -> DataFrame:
        """Select each row's ``id``, ``point`` and ``cell``, plus any ``extra_columns``."""
        projected = df.select(
            row_id.cast("bigint").alias("id"),
            F.struct(*self.axes).alias("point"),
            *extra_columns,
        )
        return projected.withColumn("cell", self.cell("point"))

    def nearby_cells(self, cells: DataFrame, one_way: bool = False) -> DataFrame:
        """Explode each row into one per ``cell`` in its neighbourhood. ``one_way`` emits each pair only once."""
        max_offset = math.floor(math.sqrt(len(self.axes))) + 1
        all_offsets = product(range(-max_offset, max_offset + 1), repeat=len(self.axes))
        offsets = [
            offset
            for offset in all_offsets
            if not one_way or offset >= (0,) * len(offset)
        ]
        offsets_sql = ", ".join(
            f"array({', '.join(map(str, offset))})" for offset in offsets
        )
        shifted_cell = self._vector(
            lambda axis: F.col("cell")[axis] + F.col("step")[self.axes.index(axis)]
        )
        return cells.withColumn(
            "step", F.explode(F.expr(f"array({offsets_sql})"))
        ).withColumn("cell", shifted_cell)

    def boxes(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the ``size``, ``first_id`` and bounding ``box`` of each group of points."""
        point = F.col("point")
        box = F.struct(
            self._vector(lambda axis: F.min(point[axis])).alias("low"),
            self._vector(lambda axis: F.max(point[axis])).alias("high"),
            self._vector(lambda axis: F.min_by(point[axis], "id")).alias("member"),
        )
        return points.groupBy(*keys).agg(
            F.count("*").alias("size"), F.min("id").alias("first_id"), box.alias("box")
        )

    def _length(self, axis_delta: Callable[[str], str]) -> Column:
        return F.expr(
            f"sqrt({' + '.join(f'{delta} * {delta}' for delta in map(axis_delta, self.axes))})"
        )

    def distance(self, point_a: str, point_b: str) -> Column:
        """Return the Euclidean distance between two points."""
        return self._length(lambda axis: f"({point_a}.`{axis}` - {point_b}.`{axis}`)")

    def gap(self, low: str, high: str, box: str) -> Column:
        """Return the minimum distance between ``box`` and the box with corners ``low`` and ``high``."""
        return self._length(
            lambda axis: f"greatest({box}.low.`{axis}` - {high}.`{axis}`, {low}.`{axis}` - {box}.high.`{axis}`, 0)"
        )

    def span(self, point: str, box: str) -> Column:
        """Return the maximum distance from ``point`` to any point in ``box``."""
        return self._length(
            lambda axis: f"greatest({point}.`{axis}` - {box}.low.`{axis}`, {box}.high.`{axis}` - {point}.`{axis}`)"
        )

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Prune box pairs more than ``radius`` apart, and flag those known to be connected as ``linked``."""
        is_linked = self.distance("box_a.member", "box_b.member") <= self.link_radius
        candidate_pairs = pairs.where(
            self.gap("box_a.low", "box_a.high", "box_b") <= self.radius
        )
        return candidate_pairs.select(
            "a", "b", "cell_a", "cell_b", is_linked.alias("linked")
        )


def _find_sparse_point_neighbours(
    points: DataFrame, cells: DataFrame, grid: _Grid, min_points: int
) -> DataFrame:
    """Return each sparse point (``loner``), its ``is_core`` flag and every ``node`` within the radius, including itself.

    A dense cell's individual points are checked only if its bounding box and representative point are inconclusive.
    """
    sparse_cells = cells.where(F.col("dense_node").isNull()).select("cell")
    sparse_points = join_lookup(points, sparse_cells, ["cell"], "inner").toDF(
        "loner", "origin", "cell"
    )
    point_window = Window.partitionBy("loner")
    confirmed_count = F.col("sure")
    member_in_radius = (grid.distance("origin", "box.member") <= grid.radius).cast(
        "int"
    )
    can_skip_count = (confirmed_count > 0) & (
        F.sum(confirmed_count).over(point_window) >= min_points
    )
    probes = materialize(
        grid.nearby_cells(sparse_points)
        .join(cells, "cell")
        .where(grid.gap("origin", "origin", "box") <= grid.radius)
        .withColumn(
            "sure",
            F.when(grid.span("origin", "box") <= grid.radius, F.col("size")).otherwise(
                member_in_radius
            ),
        )
        .select("cell", "dense_node", "loner", "origin", confirmed_count)
        .withColumn("settled", F.col("dense_node").isNotNull() & can_skip_count)
    )
    neighbours = (
        join_lookup(
            points,
            probes.where("NOT settled").drop("sure", "settled"),
            ["cell"],
            "inner",
        )
        .where(grid.distance("origin", "point") <= grid.radius)
        .groupBy("loner", F.coalesce("dense_node", "id").alias("node"))
        .count()
        .union(probes.where("settled").select("loner", "dense_node", confirmed_count))
    )
    is_core = F.sum("count").over(point_window) >= min_points
    return materialize(neighbours.select("loner", is_core.alias("is_core"), "node"))


def _find_dense_cell_pairs(cells: DataFrame, grid: _Grid) -> DataFrame:
    """Return the pairs of dense cells ``(a, b)`` that may be connected, including self-pairs."""
    dense_cells = cells.where(F.col("dense_node").isNotNull()).select(
        "cell", "dense_node", "cell", "box"
    )
    left, right = (
        dense_cells.toDF("cell", side, f"cell_{side}", f"box_{side}") for side in "ab"
    )
    return materialize(
        grid.compare(grid.nearby_cells(left, one_way=True).join(right, "cell"))
    )


def _find_core_components(
    points: DataFrame, pairs: DataFrame, neighbours: DataFrame, grid: _Grid
) -> DataFrame:
    """Return the ``component`` of every core ``node`` (a dense cell or sparse core point), identified by its lowest id."""
    non_core = neighbours.where("loner = node AND NOT is_core").select("node")
    sparse_links = (
        neighbours.where("is_core")
        .join(non_core, "node", "left_anti")
        .select("loner", "node")
    )
    components = connected_components(
        pairs.where("linked").select("a", "b").union(sparse_links)
    )

    # Most unresolved pairs are already connected through other cells and need no subdivision.
    unresolved_pairs = (
        pairs.where("NOT linked")
        .join(components.toDF("a", "component_a"), "a")
        .join(components.toDF("b", "component_b"), "b")
        .where("component_a != component_b")
        .select(
            F.col("component_a").alias("a"),
            F.col("component_b").alias("b"),
            "cell_a",
            "cell_b",
        )
    )
    links = _find_links_by_subdivision(points, materialize(unresolved_pairs), grid)
    if not links:
        return components
    merges = connected_components(reduce(DataFrame.union, links))
    merged = join_lookup(
        components, merges.toDF("component", "merged_into"), ["component"]
    )
    return merged.select(
        "node", F.coalesce("merged_into", "component").alias("component")
    )


def _find_links_by_subdivision(
    points: DataFrame, unresolved_pairs: DataFrame, grid: _Grid
) -> list[DataFrame]:
    """Subdivide unresolved cells and return the component pairs ``(a, b)`` found to be connected at each level.

    The loop terminates because boxes shrink towards single points, for which ``compare`` is always conclusive.
    """
    links = []
    for level in count(1):
        if unresolved_pairs.isEmpty():
            break
        cells_to_split = unresolved_pairs.select(
            F.explode(F.array("cell_a", "cell_b")).alias("cell")
        ).distinct()
        points = materialize(
            join_lookup(points, cells_to_split, ["cell"], "inner").select(
                "id",
                "point",
                F.col("cell").alias("parent"),
                grid.cell("point", level).alias("cell"),
            )
        )
        subcells = grid.boxes(points, ["parent", "cell"]).select(
            "parent", "cell", "box"
        )
        pairs = unresolved_pairs.select(
            "a",
            "b",
            F.col("cell_a").alias("parent_a"),
            F.col("cell_b").alias("parent_b"),
        )
        for side in "ab":
            pairs = pairs.join(
                subcells.toDF(f"parent_{side}", f"cell_{side}", f"box_{side}"),
                f"parent_{side}",
            )
        pairs = materialize(grid.compare(pairs))
        links.append(pairs.where("linked").select("a", "b").distinct())
        unresolved_pairs = pairs.join(links[-1], ["a", "b"], "left_anti")
    return links


def _label_nodes(components: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return ``cluster_id`` and ``is_core`` for every ``node`` that is not noise."""
    roots = components.where("node = component").select("component")
    cluster_ids = add_row_numbers(roots, ["component"], "cluster_id").rows
    core_labels = join_lookup(components, cluster_ids, ["component"]).select(
        "node", "cluster_id"
    )
    border_labels = (
        neighbours.where("NOT is_core")
        .join(core_labels, "node")
        .groupBy("loner")
        .agg(F.min("cluster_id"))
    )
    return core_labels.withColumn("is_core", F.lit(True)).union(
        border_labels.withColumn("is_core", F.lit(False))
    )
