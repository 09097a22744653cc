"""Upserts of corrected and backfilled readings. A reading's highest revision replaces the entire row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlark.operators.joins import join_lookup
from gridlark.plans.air.series import (
    LOCATION_SERIES,
    LOCATION_KEYS,
    filter_series_readings,
)
from gridlark.plans.air.trends import compute_location_trends
from gridlark.sources.scratch import materialize, scratch_scope
from gridlark.sources.tables import VersionedTable

_TREND_COLUMNS = (*LOCATION_KEYS, "readings", "old_trend", "trend")


def get_newer_revisions(revisions: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest revision of each reading, unless ``stored`` already has the same or a later one."""
    latest_revisions = revisions.groupBy("reading_id").agg(
        F.max_by(F.struct("*"), "revision").alias("version")
    )
    stored_revisions = stored.where("revision > 0").select(
        "reading_id", F.col("revision").alias("stored_revision")
    )
    joined = latest_revisions.join(stored_revisions, "reading_id", "left")
    return joined.where(
        "stored_revision IS NULL OR version.revision > stored_revision"
    ).select("version.*")


def apply_revisions(readings: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return ``readings`` with ``revisions`` upserted by ``reading_id``."""
    return readings.join(revisions, "reading_id", "left_anti").unionByName(
        revisions.select(*readings.columns)
    )


class ReadingsStore:
    """The persisted readings table. Revision batches may be duplicated or arrive out of order."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def start_from(self, readings: DataFrame) -> None:
        """Initialize the table with the original readings as revision 0, unless it already exists."""
        if not self.table.exists():
            self.table.replace(
                readings.select(
                    "reading_id", F.lit(0).alias("revision"), *readings.columns[1:]
                )
            )

    def apply(self, revisions: DataFrame) -> None:
        """Upsert a batch of revisions, writing only the changed rows."""
        self.table.upsert(
            get_newer_revisions(revisions, self.table.read()), ["reading_id"]
        )

    def read(self) -> DataFrame:
        """Return the current version of each reading."""
        return self.table.read()


class TrendsStore:
    """Persisted location trends, updated incrementally from revisions to an immutable ``readings`` table.

    ``old_trend`` is the trend before any revision. Only the trends and the applied revisions
    are stored; the readings are not copied.
    """

    def __init__(self, readings: DataFrame, path: str):
        self.readings = readings
        self.trends = VersionedTable(readings.sparkSession, f"{path}/trends")
        self.applied = VersionedTable(
            readings.sparkSession, f"{path}/applied_revisions"
        )

    def start(self) -> None:
        """Initialize the trends table from the original readings, unless it already exists."""
        if not self.trends.exists():
            original_trends = compute_location_trends(self.readings)
            self.trends.replace(
                original_trends.withColumn("old_trend", F.col("trend")).select(
                    *_TREND_COLUMNS
                )
            )

    @scratch_scope()
    def apply(self, revisions: DataFrame) -> None:
        """Apply a batch of revisions, recomputing trends only for the old and new locations of revised readings."""
        applied_revisions = (
            self.applied.read() if self.applied.exists() else revisions.limit(0)
        )
        new_revisions = materialize(get_newer_revisions(revisions, applied_revisions))
        if new_revisions.isEmpty():
            return
        superseded_readings = apply_revisions(self.readings, applied_revisions).join(
            new_revisions, "reading_id", "left_semi"
        )
        affected_readings = filter_series_readings(
            superseded_readings.unionByName(new_revisions.drop("revision")),
            LOCATION_SERIES,
        )
        affected_locations = materialize(
            affected_readings.select(*LOCATION_KEYS).distinct()
        )

        def compute_affected_trends(readings: DataFrame) -> DataFrame:
            return compute_location_trends(
                join_lookup(readings, affected_locations, LOCATION_KEYS, "inner")
            )

        original_trends = compute_affected_trends(self.readings).select(
            *LOCATION_KEYS, F.col("trend").alias("old_trend")
        )
        revised_trends = compute_affected_trends(
            apply_revisions(
                self.readings, apply_revisions(applied_revisions, new_revisions)
            )
        )
        updates = materialize(
            revised_trends.join(original_trends, list(LOCATION_KEYS), "left").select(
                *_TREND_COLUMNS
            )
        )
        # Write trends first: if the job fails between the two writes, a retry detects the same revisions again.
        self.trends.upsert(
            updates,
            LOCATION_KEYS,
            deleted=affected_locations.join(updates, list(LOCATION_KEYS), "left_anti"),
        )
        self.applied.upsert(new_revisions, ["reading_id"])

    def read(self) -> DataFrame:
        """Return each location's current reading count, original trend and current trend."""
        return self.trends.read()
