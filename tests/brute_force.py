"""Single-machine reference implementations used to verify the library's results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from gridlark.plans.air import sql as air_sql
from gridlark.plans.passengers import sql as passenger_sql
from gridlark.plans.traffic import sql as traffic_sql
from tests.compare import run_sql


def query_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query and return the result as a pandas DataFrame."""
    return run_sql(data_dir, query).to_pandas()


def standardize(values: np.ndarray, like: np.ndarray | None = None) -> np.ndarray:
    """Standardize columns using the mean and population standard deviation of ``like`` (default: ``values``)."""
    like = values if like is None else like
    return (values - like.mean(axis=0)) / np.where(
        np.ptp(like, axis=0) > 0, like.std(axis=0), 1
    )


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between two sets of points."""
    return np.sqrt(
        sum(
            (points[:, None, axis] - other_points[None, :, axis]) ** 2
            for axis in range(points.shape[1])
        )
    )


def dbscan(
    points: np.ndarray, radius: float, min_points: int, link_radius: float | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Run standard DBSCAN on points sorted by ID and return the cluster labels and core point mask."""

    def neighbour_mask(index: int, max_distance: float) -> np.ndarray:
        return pairwise_distances(points[[index]], points)[0] <= max_distance

    is_core = np.array(
        [
            neighbour_mask(index, radius).sum() >= min_points
            for index in range(len(points))
        ],
        dtype=bool,
    )
    labels = np.full(len(points), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] < 0:
            labels[seed] = labels.max() + 1
            frontier = [seed]
            while frontier:
                neighbours = np.flatnonzero(
                    neighbour_mask(frontier.pop(), link_radius or radius) & (labels < 0)
                )
                labels[neighbours] = labels[seed]
                frontier.extend(neighbours[is_core[neighbours]])
    return labels, is_core


def lowest_cluster_within_radius(
    points: np.ndarray, core_points: np.ndarray, labels: np.ndarray, radius: float
) -> list[int]:
    """Return the lowest cluster label among the core points within ``radius`` of each point, or -1 if none."""
    return [
        min(
            labels[pairwise_distances(point[None], core_points)[0] <= radius].tolist(),
            default=-1,
        )
        for point in points
    ]


def kmeans_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia over ``n_init`` runs of Lloyd's algorithm with k-means++ initialization."""
    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(n_init):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            costs = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        for _ in range(100):
            labels = pairwise_distances(points, centroids).argmin(axis=1)
            prev_centroids = centroids
            centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
            if (
                prev_centroids.shape == centroids.shape
                and ((prev_centroids - centroids) ** 2).sum() < 1e-4
            ):
                break
        best_inertia = min(
            best_inertia, (pairwise_distances(points, centroids).min(axis=1) ** 2).sum()
        )
    return best_inertia


def least_squares(
    predictors: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intercept and minimum-norm coefficients of a least-squares fit."""
    centred = predictors - predictors.mean(axis=0)
    coefficients = np.linalg.lstsq(
        centred, targets - targets.mean(axis=0), rcond=1e-10
    )[0]
    return targets.mean(axis=0) - predictors.mean(axis=0) @ coefficients, coefficients


def roc_auc(is_positive: pd.Series, score: pd.Series) -> float:
    """Compute ROC AUC from score ranks, using the average rank for ties."""
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (
        score.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def kernel_density(values: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the Scott's rule bandwidth, a 200-point grid and the Gaussian KDE evaluated on that grid."""
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    return bandwidth, grid, kernels.mean(axis=1)


def student_t_p_value(t: float, dof: float) -> float:
    """Compute the two-sided p-value by numerically integrating the Student's t density."""
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    log_offsets = np.linspace(-40, 40, 80_001)
    density = np.exp(
        log_norm - (dof + 1) / 2 * np.log1p((abs(t) + np.exp(log_offsets)) ** 2 / dof)
    )
    return 2 * np.trapezoid(density * np.exp(log_offsets), log_offsets)


def load_clean_observations(data_dir: str) -> pd.DataFrame:
    """Load clean traffic observations with their features and severity, sorted by ID."""
    return query_to_pandas(
        data_dir,
        f"""SELECT * FROM traffic_observations JOIN ({traffic_sql.OBSERVATION_FEATURES}) USING (obs_id)
            JOIN ({traffic_sql.SEVERITY}) USING (obs_id) ORDER BY obs_id""",
    )


def compute_hotspots(data_dir: str, link_radius: float | None = None) -> pd.DataFrame:
    """Return valid readings with their weather index, location trend and DBSCAN result, sorted by ID."""
    points = query_to_pandas(
        data_dir,
        f"""SELECT reading_id, x_coord, y_coord, pm25, weather_index, trend
            FROM air_readings JOIN ({air_sql.WEATHER_INDEX}) USING (reading_id)
            LEFT JOIN ({air_sql.LOCATION_TREND}) USING (x_coord, y_coord)
            WHERE isfinite(x_coord) AND isfinite(y_coord) AND isfinite(pm25) ORDER BY reading_id""",
    )
    labels, is_core = dbscan(
        standardize(points[["x_coord", "y_coord", "pm25"]].to_numpy()),
        0.3,
        5,
        link_radius,
    )
    return points.assign(cluster_id=labels, is_core=is_core)


def compute_linear_forecasts(data_dir: str, per_location: bool = True) -> pd.DataFrame:
    """Return one row per sample and horizon with its target, last input and least-squares forecast."""
    location_query = f"FROM ({air_sql.LOCATION_SAMPLES}) JOIN ({air_sql.LOCATION_SPLIT}) USING (start_id, x_coord, y_coord)"
    samples = query_to_pandas(
        data_dir, location_query if per_location else air_sql.SEQUENCE_SAMPLES
    )
    inputs = np.stack(samples.pop("inputs"))
    targets = np.stack(samples.pop("targets"))
    is_train = samples.split_name == "train"
    intercepts, coefficients = least_squares(inputs[is_train], targets[is_train])
    predicted = inputs @ coefficients + intercepts
    samples["last_input"] = inputs[:, -1]
    horizon_dfs = [
        samples.assign(horizon=i + 1, actual=targets[:, i], predicted=predicted[:, i])
        for i in range(6)
    ]
    return pd.concat(horizon_dfs, ignore_index=True)


def load_passenger_features(data_dir: str) -> pd.DataFrame:
    """Load labelled and unlabelled passengers with derived features, treating infinite values as missing."""
    passengers = query_to_pandas(
        data_dir,
        f"""FROM (SELECT true AS labelled, * FROM passengers_labelled
                  UNION ALL BY NAME SELECT false AS labelled, * FROM passengers_unlabelled)
            JOIN ({passenger_sql.DERIVED_FEATURES}) USING (labelled, passenger_id)""",
    )
    return passengers.replace([math.inf, -math.inf], math.nan)


def fit_age_model(
    train_df: pd.DataFrame, target_df: pd.DataFrame
) -> tuple[dict[str, float], np.ndarray]:
    """Fit the age regression on ``train_df`` and return its weights by term and predictions for ``target_df``."""
    known_age_df = train_df.dropna(subset="age")
    levels = [
        (name, level)
        for name in ("sex", "title")
        for level in sorted(known_age_df[name].dropna().unique())[1:]
    ]

    def build_design_matrix(df: pd.DataFrame) -> pd.DataFrame:
        dummies = {f"{name}_{level}": df[name] == level for name, level in levels}
        return df[["pclass", "sibsp", "parch"]].assign(**dummies).astype(float)

    intercept, coefficients = least_squares(
        build_design_matrix(known_age_df).to_numpy(), known_age_df.age.to_numpy()
    )
    weights = {
        "intercept": intercept,
        **dict(zip(build_design_matrix(known_age_df).columns, coefficients)),
    }
    return weights, build_design_matrix(target_df).to_numpy() @ coefficients + intercept


def impute_passengers(train_df: pd.DataFrame, target_df: pd.DataFrame) -> pd.DataFrame:
    """Impute missing age, fare and embarkation port in ``target_df`` using values fitted on ``train_df``."""
    fare = target_df.fare.fillna(
        target_df.pclass.map(train_df.groupby("pclass").fare.median())
    )
    return target_df.assign(
        age=target_df.age.where(
            target_df.age.notna(), fit_age_model(train_df, target_df)[1]
        ),
        fare=fare,
        embarked=target_df.embarked.fillna(train_df.embarked.mode().min()),
        fare_per_person=fare / target_df.family_size,
    )
