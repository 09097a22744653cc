"""K-means clustering of traffic observations by location, hour and density."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlark.operators.encoding import (
    Standardizer,
    StandardizerModel,
    scaled_column_name,
)
from gridlark.operators.kmeans import Clustering, fit_kmeans, nearest_centre
from gridlark.operators.splits import DEFAULT_SEED
from gridlark.plans.traffic.cleaning import density_code
from gridlark.plans.traffic.features import with_time_and_cell
from gridlark.sources.outputs import write_table
from gridlark.sources.records import from_records

CLUSTER_COUNT = 5
ELBOW_COUNTS = range(1, 11)

_INPUT_COLUMNS = ["x_coord", "y_coord", "hour_of_day", "density_code"]
_SCALED_COLUMNS = [scaled_column_name(name) for name in _INPUT_COLUMNS]


def _with_cluster_features(observations: DataFrame) -> DataFrame:
    return with_time_and_cell(observations).withColumn("density_code", density_code())


@dataclass(frozen=True)
class CongestionClusters:
    """Fitted k-means models for one or more values of k, with their shared scaler."""

    scaler: StandardizerModel
    fits: dict[int, Clustering]

    def assign(self, observations: DataFrame, k: int = CLUSTER_COUNT) -> DataFrame:
        """Add ``cluster_id``. Clusters are numbered by their mean x, then their mean y."""
        if not self.fits:
            return observations.withColumn("cluster_id", F.lit(None).cast("int"))
        cluster_id = nearest_centre(
            _SCALED_COLUMNS, self.fits[min(k, max(self.fits))].centres
        )
        scaled_df = self.scaler.transform(_with_cluster_features(observations))
        return scaled_df.select(*observations.columns, cluster_id.alias("cluster_id"))

    def elbow(self, spark: SparkSession) -> DataFrame:
        """Return the within-cluster sum of squares for each k, for use with the elbow method."""
        curve = [
            (k, clustering.points, clustering.inertia)
            for k, clustering in self.fits.items()
        ]
        return from_records(spark, curve, "k int, points bigint, inertia double")


def fit_clusters(
    observations: DataFrame,
    cluster_counts: Sequence[int] = (CLUSTER_COUNT,),
    seed: int = DEFAULT_SEED,
) -> CongestionClusters:
    """Cluster clean observations on their standardized position, hour and density code."""
    features_df = _with_cluster_features(observations)
    scaler = Standardizer(inputs=_INPUT_COLUMNS).fit(features_df)
    return CongestionClusters(
        scaler,
        fit_kmeans(
            scaler.transform(features_df),
            "obs_id",
            _SCALED_COLUMNS,
            cluster_counts,
            seed=seed,
        ),
    )


def publish_clusters(observations: DataFrame, output_dir: str) -> DataFrame:
    """Write the observations with their ``cluster_id`` as ``clustered_observations`` and return them."""
    return write_table(
        fit_clusters(observations).assign(observations),
        output_dir,
        "clustered_observations",
    )
