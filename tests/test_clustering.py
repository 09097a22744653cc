"""Test DBSCAN, connected components and k-means against brute-force reference implementations."""

import numpy as np
import pytest
from pytest import approx

from gridlark.operators import components, kmeans
from gridlark.operators.components import connected_components
from gridlark.operators.dbscan import assign_to_clusters, build_core_cell_index, dbscan
from gridlark.operators.kmeans import fit_kmeans, nearest_centre
from tests import brute_force
from tests.compare import assert_rows_equal


def create_points_df(table, points):
    feature_cols = [f"axis_{index}" for index in range(points.shape[1])]
    rows = [(3 * index - 100, *point) for index, point in enumerate(points.tolist())]
    return (
        table(
            rows, ", ".join(["id bigint", *(f"{col} double" for col in feature_cols)])
        ),
        feature_cols,
    )


def make_noisy_blobs():
    """Generate blobs of varying density in uniform noise, with a third of the points at the same coordinates."""
    rng = np.random.default_rng(6)
    blobs = [rng.normal(centre, 0.2 + 0.1 * centre, (300, 3)) for centre in range(3)]
    return rng.permutation(
        np.vstack([*blobs, rng.uniform(-2, 4, (500, 3)), np.full((700, 3), -0.7)])
    )


def make_diagonal_lines():
    """Generate dense parallel lines with gaps alternately just under and just over the DBSCAN radius.

    Bounding boxes alone cannot distinguish the two cases.
    """
    rng = np.random.default_rng(7)
    lines = []
    offset = 0.0
    for gap in [0, 0.29995, 0.30005, 0.29995, 0.31]:
        offset += gap
        positions = rng.uniform(0, 0.5, 120)
        lines.append(
            np.column_stack([positions + offset, positions - offset]) / np.sqrt(2)
        )
    return rng.permutation(np.vstack(lines))


def make_boundary_points():
    """Generate groups of four and five identical points, and a border point exactly one radius from two clusters."""
    return np.array(
        [[9.0] * 4 + [0.5] * 4 + [0.3, 0.0, -0.3] + [-0.5] * 4 + [-7.0] * 5 + [1e6]]
    ).T


@pytest.mark.parametrize(
    "layout", [make_noisy_blobs, make_diagonal_lines, make_boundary_points]
)
def test_dbscan_matches_reference_implementation(table, layout):
    points = layout()
    df, feature_cols = create_points_df(table, points)
    actual = dbscan(df, "id", feature_cols, 0.3, 5).toArrow().sort_by("id").to_pydict()
    labels, is_core = brute_force.dbscan(points, 0.3, 5)
    assert actual["cluster_id"] == list(labels) and actual["is_core"] == list(is_core)


@pytest.mark.parametrize("layout", [make_noisy_blobs, make_boundary_points])
def test_new_points_get_lowest_cluster_id_within_radius(table, layout):
    train_points = layout()
    labels, is_core = brute_force.dbscan(train_points, 0.3, 5)
    points = np.vstack(
        [
            train_points,
            train_points + np.random.default_rng(1).normal(0, 0.2, train_points.shape),
            train_points[:1] + 1e300,
        ]
    )
    df, feature_cols = create_points_df(table, points)
    core_df = create_points_df(
        table, np.column_stack([train_points[is_core], labels[is_core]])
    )[0].toDF("id", *feature_cols, "cluster_id")
    actual = (
        assign_to_clusters(
            df,
            "id",
            feature_cols,
            0.3,
            core_df,
            build_core_cell_index(core_df, "id", feature_cols, 0.3),
        )
        .toArrow()
        .sort_by("id")
    )
    expected = brute_force.lowest_cluster_within_radius(
        points[:-1], train_points[is_core], labels[is_core], 0.3
    )
    assert actual["cluster_id"].to_pylist() == [*expected, -1] and expected[
        : len(train_points)
    ] == list(labels)


def test_slack_only_merges_clusters_within_tolerance(table):
    points = np.repeat([[0.0], [0.31], [0.65]], 5, axis=0)
    df, feature_cols = create_points_df(table, points)
    cluster_ids = (
        dbscan(df, "id", feature_cols, 0.3, 5, slack=0.1)
        .toArrow()
        .sort_by("id")["cluster_id"]
        .to_pylist()
    )
    assert cluster_ids[::5] in ([0, 1, 2], [0, 0, 1])


@pytest.mark.parametrize("small_graph_edges", [1000, 20])
def test_connected_components_of_chain_star_and_self_loop(table, small_graph_edges):
    chain = [(node, node + 1) for node in range(-10, 90)]
    star = [(leaf, 500) for leaf in range(200, 260)]
    edges = table([*chain, *star, (900, 900)], "a bigint, b bigint")
    expected = [(node, -10) for node in range(-10, 91)] + [
        (node, 200) for node in [*range(200, 260), 500]
    ]
    assert_rows_equal(
        connected_components(edges, small_graph_edges), [*expected, (900, 900)]
    )


def test_connected_components_processes_no_edges_in_memory(table, monkeypatch):
    original_solver = components._small_graph_components
    edge_counts = []
    monkeypatch.setattr(
        components,
        "_small_graph_components",
        lambda edges: edge_counts.append(len(edges)) or original_solver(edges),
    )
    actual = connected_components(
        table([(1, 2), (3, 2), (3, 4), (8, 7), (9, 9)], "a bigint, b bigint")
    )
    assert_rows_equal(actual, [(1, 1), (2, 1), (3, 1), (4, 1), (7, 7), (8, 7), (9, 9)])
    assert not any(edge_counts)


def test_kmeans_recovers_blobs_and_small_outlier_cluster(table):
    rng = np.random.default_rng(8)
    sizes = {-6: 9000, 0: 6000, 6: 5000, 900: 3}
    blobs = [rng.normal(centre, 0.5, (size, 2)) for centre, size in sizes.items()]
    points = brute_force.standardize(np.vstack(blobs))
    df, feature_cols = create_points_df(table, points)
    fits = fit_kmeans(df, "id", feature_cols, [1, 4])
    labels = (
        df.orderBy("id")
        .select(nearest_centre(feature_cols, fits[4].centres))
        .toArrow()[0]
        .to_numpy()
    )
    assert (labels == np.repeat(range(4), list(sizes.values()))).all()
    assert fits[1].inertia == approx(points.size)
    assert fits[4].inertia == approx(
        sum(
            points[labels == k].var(axis=0).sum() * (labels == k).sum()
            for k in range(4)
        )
    )


def test_kmeans_runs_ten_initializations_on_all_rows_and_selects_lowest_inertia(table):
    rng = np.random.default_rng(9)
    points = brute_force.standardize(
        rng.normal(np.repeat(rng.normal(size=(60, 3)), 200, axis=0), 0.05)
    )
    df, feature_cols = create_points_df(table, points)
    for fit in fit_kmeans(df, "id", feature_cols, [6, 9]).values():
        min_inertia = min(fit.start_inertias)
        assert fit.points == len(points) and len(set(fit.start_inertias)) == 10
        assert fit.inertia == approx(
            (brute_force.pairwise_distances(points, fit.centres).min(axis=1) ** 2).sum()
        )
        assert (
            0.995 * min_inertia
            <= fit.inertia
            <= min_inertia
            < 0.995 * max(fit.start_inertias)
        )


def test_kmeans_caps_k_at_distinct_point_count(table):
    df, feature_cols = create_points_df(
        table, np.array([[-1.0]] * 20_000 + [[1.0]] * 20_000 + [[0.0]])
    )
    fits = fit_kmeans(df, "id", feature_cols, range(1, 6))
    assert list(fits) == [1, 2, 3] and fits[3].centres.ravel() == approx([-1, 0, 1])
    assert fit_kmeans(df.limit(0), "id", feature_cols, [2]) == {}


def test_kmeans_computes_distances_only_near_boundaries_but_aggregates_all_rows(
    table, monkeypatch
):
    rng = np.random.default_rng(3)
    row_counts = []
    original_tally_rows = kmeans._tally_rows
    points = rng.normal(size=(60_001, 2))
    centres = np.array([[-1.0, 0], [1, 0], [1, 0], [0, 2], [50, 50]])
    block = kmeans._build_bounding_boxes(
        np.array(
            kmeans._sort_by_z_order(
                create_points_df(table, points)[0], len(points)
            ).collect()
        )
    )
    monkeypatch.setattr(
        kmeans,
        "_tally_rows",
        lambda candidates, rows: row_counts.append(len(rows))
        or original_tally_rows(candidates, rows),
    )
    labels = brute_force.pairwise_distances(points, centres).argmin(axis=1)
    clusters = [points[labels == cluster_id] for cluster_id in range(len(centres))]
    expected = np.array(
        [
            [*cluster.sum(axis=0), len(cluster), (cluster**2).sum()]
            for cluster in clusters
        ]
    )
    assert kmeans._compute_cluster_statistics([centres], block) == approx(expected)
    assert sum(row_counts) < len(points) / 5


@pytest.mark.parametrize("known", [0, 3])
def test_bounding_box_pruning_does_not_change_sampled_candidates(monkeypatch, known):
    rng = np.random.default_rng(2)
    rows = np.column_stack(
        [rng.integers(2**53, size=9_001), np.sort(rng.standard_t(3, 9_001))]
    )
    centres = rng.normal(size=(10, known, 1))
    multipliers = rng.integers(2**64, size=(10, 4, 1), dtype=np.uint64)
    candidates = kmeans._sample_candidates(
        centres, multipliers, kmeans._build_bounding_boxes(rows)
    )
    monkeypatch.setattr(kmeans, "_BOX_ROWS", len(rows))
    assert (
        candidates
        == kmeans._sample_candidates(
            centres, multipliers, kmeans._build_bounding_boxes(rows)
        )
    ).all()
