"""Property checks for queries that have no SQL equivalent. Each check takes a result and its data directory.

Model accuracy is only asserted with at least ``MIN_TRAINING_ROWS`` rows, where the input tables contain a signal.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pytest import approx

from gridlark.plans.air import queries as air
from gridlark.plans.passengers import queries as passengers
from gridlark.plans.traffic import queries as traffic
from gridlark.plans.traffic import sql as traffic_sql
from tests import brute_force
from tests.brute_force import (
    load_clean_observations,
    load_passenger_features,
    query_to_pandas,
)

MIN_TRAINING_ROWS = 1000
DENSITY_LEVELS = ["Low", "Medium", "High"]
CLUSTER_FEATURES = ["x_coord", "y_coord", "hour_of_day", "density_code"]
DENSITY_FEATURES = [
    "x_coord",
    "y_coord",
    "hour_of_day",
    "day_of_week",
    "large_vehicle_ratio",
    "vehicle_type",
]
NUMERIC_FEATURES = ["age", "sibsp", "parch", "fare", "family_size", "fare_per_person"]
CATEGORICAL_FEATURES = ["pclass", "sex", "embarked", "title", "deck", "is_alone"]
LOCATION_COLUMNS = ["x_coord", "y_coord"]
PASSENGER_KEYS = ["labelled", "passenger_id"]

RESULT_CHECKS = {}


def register_check(*queries):
    """Return a decorator that registers a result check for the given queries."""

    def register(check):
        RESULT_CHECKS.update(dict.fromkeys(queries, check))
        return check

    return register


def assert_matches_expected(
    result: pd.DataFrame, expected: pd.DataFrame, keys: list[str]
) -> None:
    """Assert that the result matches the corresponding columns of ``expected``, ignoring row order."""
    actual_df, expected_df = (
        df[result.columns].sort_values(keys, ignore_index=True)
        for df in (result, expected)
    )
    pd.testing.assert_frame_equal(
        actual_df[keys], expected_df[keys], check_dtype=False, check_exact=True
    )
    pd.testing.assert_frame_equal(
        actual_df, expected_df, check_dtype=False, rtol=1e-8, atol=1e-7
    )


def joined(
    result: pd.DataFrame, input_df: pd.DataFrame, keys: str | list[str]
) -> pd.DataFrame:
    """Join the result to the input rows, asserting a one-to-one match."""
    merged_df = input_df.merge(result, on=keys, suffixes=("_given", ""), validate="1:1")
    assert len(merged_df) == len(result) == len(input_df)
    return merged_df


def assert_uniformly_sampled(
    is_sampled: pd.Series, fraction: float, groupings: list[pd.Series]
) -> None:
    """Assert that each group's sample count is close to what uniform sampling would give."""
    for grouping in groupings:
        counts = is_sampled.groupby(grouping).agg(["sum", "size"])
        assert (
            (counts["sum"] - fraction * counts["size"]).abs()
            <= 2.5 * counts["size"] ** 0.5 + 1
        ).all()


def assert_near_quantile(estimate: float, values: np.ndarray, quantile: float) -> None:
    """Assert that the estimate's rank error is at most 0.1%, plus one rank for rounding."""
    tolerance = 0.001 + 1 / len(values)
    assert (
        np.quantile(values, max(quantile - tolerance, 0))
        <= estimate
        <= np.quantile(values, min(quantile + tolerance, 1))
    )


def assert_beats_majority_baseline(actual: pd.Series, predicted: pd.Series) -> None:
    """Assert that predictions are valid density levels and, given enough rows, beat the majority-class baseline."""
    assert predicted.isin(DENSITY_LEVELS).all()
    if len(actual) >= MIN_TRAINING_ROWS:
        assert (
            actual.value_counts(normalize=True).max() + 0.1
            <= (actual == predicted).mean()
            < 0.8
        )
        assert predicted.nunique() == 3


def rmse(errors: pd.Series) -> float:
    """Return the root mean squared error."""
    return math.sqrt((errors**2).mean())


@register_check(traffic.sketched_quantiles)
def check_approx_quantile_accuracy(result, data_dir):
    raw_df = query_to_pandas(data_dir, "FROM traffic_observations")
    assert len(result) == 15
    for row in result.itertuples():
        values = raw_df[row.column_name][
            np.isfinite(raw_df[row.column_name])
        ].to_numpy()
        assert row.n == len(values)
        assert_near_quantile(row.estimate, values, row.q)


@register_check(traffic.holdout_split)
def check_holdout_split(result, data_dir):
    df = joined(result, load_clean_observations(data_dir), "obs_id")
    assert df.is_test.sum() == math.ceil(len(df) / 5)
    assert_uniformly_sampled(
        df.is_test, 0.2, [df.ts.dt.date, df.density_code, df.obs_id.rank() // 100]
    )


@register_check(traffic.cluster_assignments)
def check_kmeans_fit_quality(result, data_dir):
    df = joined(result, load_clean_observations(data_dir), "obs_id")
    points = brute_force.standardize(df[CLUSTER_FEATURES].to_numpy())
    labels = df.cluster_id.to_numpy()
    centroids = pd.DataFrame(points).groupby(labels).mean()
    assert (
        list(centroids.index)
        == list(range(5))
        == list(centroids.round(9).sort_values([0, 1]).index)
    )
    distances = brute_force.pairwise_distances(points, centroids.to_numpy())
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        distances[np.arange(len(labels)), labels] ** 2
    ).sum() <= 1.03 * brute_force.kmeans_inertia(points, 5)


@register_check(traffic.cluster_elbow)
def check_elbow_curve_matches_reference(result, data_dir):
    points = brute_force.standardize(
        load_clean_observations(data_dir)[CLUSTER_FEATURES].to_numpy()
    )
    curve = result.set_index("k").sort_index()
    assert (
        list(curve.index) == list(range(1, 11)) and (curve.points == len(points)).all()
    )
    assert (
        curve.inertia[1] == approx(4 * len(points))
        and curve.inertia.is_monotonic_decreasing
    )
    assert list(curve.inertia) == approx(
        [brute_force.kmeans_inertia(points, k) for k in curve.index], rel=0.05
    )


@register_check(traffic.cluster_profile)
def check_cluster_profile_consistency(result, data_dir):
    df = load_clean_observations(data_dir)
    profile = result.sort_values("cluster_id")
    mean_columns = [
        "mean_x",
        "mean_y",
        "mean_hour",
        "mean_code",
        "mean_speed",
        "rush_share",
        "mean_severity",
    ]
    overall_means = (
        df[[*CLUSTER_FEATURES, "speed", "rush_hour", "severity"]].mean().to_numpy()
    )
    assert profile.observations.sum() == len(df)
    assert np.average(
        profile[mean_columns], axis=0, weights=profile.observations
    ) == approx(overall_means)
    features = df[CLUSTER_FEATURES].to_numpy()
    centroids = brute_force.standardize(
        profile[mean_columns[:4]].to_numpy(), like=features
    )
    nearest = brute_force.pairwise_distances(
        brute_force.standardize(features), centroids
    ).argmin(axis=1)
    assert np.bincount(nearest) == approx(
        profile.observations.to_numpy(), abs=0.01 * len(df)
    )


@register_check(traffic.density_predictions)
def check_density_model_beats_baseline(result, data_dir):
    check_holdout_split(result, data_dir)
    df = joined(result, load_clean_observations(data_dir), "obs_id")
    assert (df.actual == df.traffic_density).all()
    assert (df.groupby(DENSITY_FEATURES).predicted.nunique() == 1).all()
    for _, split_df in df.groupby("is_test"):
        assert_beats_majority_baseline(split_df.actual, split_df.predicted)


@register_check(traffic.what_if_scenarios)
def check_scenario_predictions(result, data_dir):
    locations = load_clean_observations(data_dir)[LOCATION_COLUMNS]
    scenarios = result.sort_values("scenario")
    assert scenarios[LOCATION_COLUMNS].to_numpy() == approx(
        np.stack([locations.mean(), locations.quantile(0.9), locations.quantile(0.1)])
    )
    assert scenarios.iloc[:, 3:8].to_numpy().tolist() == [
        [8, 1, 1, 0.4, "Car"],
        [15, 6, 0, 0.3, "Motorcycle"],
        [23, 2, 0, 0.2, "Car"],
    ]
    rush_hour, *off_peak = scenarios.predicted
    assert scenarios.predicted.isin(DENSITY_LEVELS).all()
    assert len(locations) < MIN_TRAINING_ROWS or (
        rush_hour != "Low" and "High" not in off_peak
    )


@register_check(traffic.new_point_scores)
def check_valid_points_scored_once(result, data_dir):
    points = joined(
        result,
        query_to_pandas(data_dir, "SELECT DISTINCT * FROM traffic_new_points"),
        "point_id",
    )
    is_valid = np.isfinite(points.iloc[:, 1:7].to_numpy(float)).all(axis=1)
    assert (
        points.predicted[is_valid].isin(DENSITY_LEVELS).all()
        and points.predicted[~is_valid].isna().all()
    )
    low_share = (
        (points.predicted == "Low")[is_valid].groupby(points.assumed_rush).mean()
    )
    assert len(points) < 50 or low_share[1] < low_share[0]


@register_check(traffic.streamed_scores)
def check_stream_uses_saved_ratios(result, data_dir):
    ratios = query_to_pandas(data_dir, traffic_sql.LARGE_VEHICLE_RATIO)
    ingested_df = query_to_pandas(
        data_dir,
        f"SELECT *, hour(ts) AS hour_of_day FROM ({traffic_sql.INGESTED_LINES})",
    )
    expected = ingested_df.merge(ratios, how="left").rename(
        columns={"traffic_density": "actual"}
    )
    overall_ratio = ratios.large_vehicles.sum() / ratios.observations.sum()
    assert_matches_expected(
        result.drop(columns="predicted"),
        expected.fillna({"large_vehicle_ratio": overall_ratio}),
        ["line_id"],
    )
    assert_beats_majority_baseline(result.actual, result.predicted)


@register_check(traffic.congestion_job)
def check_traffic_job_output(result, data_dir):
    assert_matches_expected(
        result.drop(columns=["cluster_id", "is_test", "predicted"]),
        load_clean_observations(data_dir),
        ["obs_id"],
    )
    check_kmeans_fit_quality(result[["obs_id", "cluster_id"]], data_dir)
    check_holdout_split(result[["obs_id", "is_test"]], data_dir)
    assert result.predicted[~result.is_test].isna().all()
    assert_beats_majority_baseline(
        result.traffic_density[result.is_test], result.predicted[result.is_test]
    )


@register_check(air.hotspot_members)
def check_hotspots_match_reference_dbscan(result, data_dir):
    assert_matches_expected(
        result, brute_force.compute_hotspots(data_dir), ["reading_id"]
    )


@register_check(air.approximate_hotspot_members)
def check_approx_hotspots_within_exact_bounds(result, data_dir):
    relaxed_labels = brute_force.compute_hotspots(data_dir, link_radius=0.33).cluster_id
    points = joined(
        result,
        brute_force.compute_hotspots(data_dir).assign(loose_cluster=relaxed_labels),
        "reading_id",
    )
    assert (points.is_core == points.is_core_given).all()
    assert ((points.cluster_id < 0) == (points.cluster_id_given < 0)).all()
    core_points = points[points.is_core]
    assert (core_points.groupby("cluster_id_given").cluster_id.nunique() == 1).all()
    assert (core_points.groupby("cluster_id").loose_cluster.nunique() == 1).all()
    assert list(core_points.cluster_id.unique()) == list(
        range(core_points.cluster_id.nunique())
    )


@register_check(air.hotspot_risk, air.hotspot_outlook)
def check_hotspot_summary_stats(result, data_dir):
    def summarize_cluster(points: pd.DataFrame) -> dict:
        mean_pm25 = points.pm25.mean()
        exceedance_rate = (points.pm25 > 50).mean()
        trends = points.drop_duplicates(LOCATION_COLUMNS).trend
        return {
            "cluster_id": points.cluster_id.iloc[0],
            "readings": len(points),
            "mean_pm25": mean_pm25,
            "exceed_share": exceedance_rate,
            "risk": 0.7 * mean_pm25 + 0.3 * exceedance_rate,
            "centre_x": points.x_coord.mean(),
            "centre_y": points.y_coord.mean(),
            "mean_weather_index": points.weather_index.mean(),
            "locations": len(trends),
            "mean_trend": trends.mean(),
            "rising_locations": (trends > 0).sum(),
        }

    clusters = (
        brute_force.compute_hotspots(data_dir)
        .query("cluster_id >= 0")
        .groupby("cluster_id")
    )
    assert_matches_expected(
        result,
        pd.DataFrame([summarize_cluster(points) for _, points in clusters]),
        ["cluster_id"],
    )


def _load_labelled_fares(data_dir: str) -> pd.DataFrame:
    return (
        load_passenger_features(data_dir)
        .query("labelled")
        .dropna(subset="fare_per_person")
    )


def _build_expected_model_table(data_dir: str) -> pd.DataFrame:
    passengers_df = load_passenger_features(data_dir)
    return brute_force.impute_passengers(passengers_df, passengers_df)


def _get_category_levels(train_df: pd.DataFrame) -> list[tuple]:
    return [
        (name, level)
        for name in CATEGORICAL_FEATURES
        for level in sorted(train_df[name].dropna().unique())
    ]


@register_check(passengers.age_model)
def check_age_model_matches_least_squares(result, data_dir):
    passengers_df = load_passenger_features(data_dir)
    assert dict(result.to_numpy()) == approx(
        brute_force.fit_age_model(passengers_df, passengers_df)[0], abs=1e-8
    )


@register_check(passengers.aligned_age_inputs)
def check_aligned_inputs_match_age_model(result, data_dir):
    passengers_df = load_passenger_features(data_dir)
    missing_age_df = passengers_df[passengers_df.age.isna()]

    def encode_term(term: str) -> pd.Series:
        name, _, level = term.partition("_")
        return (
            (missing_age_df[name] == level).astype(int)
            if level
            else missing_age_df[name]
        )

    _, *terms = brute_force.fit_age_model(passengers_df, missing_age_df)[0]
    term_dfs = [
        missing_age_df.assign(column_no=i, term=term, input_value=encode_term(term))
        for i, term in enumerate(terms, 1)
    ]
    assert_matches_expected(result, pd.concat(term_dfs), [*PASSENGER_KEYS, "column_no"])


@register_check(passengers.filled_ages)
def check_only_missing_ages_imputed(result, data_dir):
    passengers_df = load_passenger_features(data_dir)
    assert_matches_expected(
        result,
        brute_force.impute_passengers(passengers_df, passengers_df).assign(
            imputed=passengers_df.age.isna()
        ),
        PASSENGER_KEYS,
    )


@register_check(passengers.model_table)
def check_model_table_imputed_from_all_passengers(result, data_dir):
    assert_matches_expected(
        result, _build_expected_model_table(data_dir), PASSENGER_KEYS
    )


@register_check(passengers.streamed_preparation)
def check_stream_imputed_from_labelled_data(result, data_dir):
    passengers_df = load_passenger_features(data_dir)
    expected = brute_force.impute_passengers(
        passengers_df[passengers_df.labelled], passengers_df[~passengers_df.labelled]
    )
    assert_matches_expected(result, expected, ["passenger_id"])


@register_check(passengers.feature_matrix)
def check_encoder_fitted_on_labelled_data(result, data_dir):
    df = _build_expected_model_table(data_dir)
    train_df = df[df.labelled]
    scaled = (df[NUMERIC_FEATURES] - train_df[NUMERIC_FEATURES].mean()) / train_df[
        NUMERIC_FEATURES
    ].std(ddof=0).replace(0, 1)
    one_hot = np.column_stack(
        [df[name] == level for name, level in _get_category_levels(train_df)]
    )
    expected = df.assign(
        **scaled.add_suffix("_z"),
        hot_slots=[tuple(6 + np.flatnonzero(flags)) for flags in one_hot],
        width=6 + one_hot.shape[1],
    )
    assert_matches_expected(
        result.assign(hot_slots=result.hot_slots.map(tuple)), expected, PASSENGER_KEYS
    )
