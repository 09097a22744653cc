"""Per-cell congestion statistics, updated incrementally from new CSV files without rescanning history.

Severity is linear in density code and speed, so a cell's mean can be derived from its sums and the
global maximum speed. Only these aggregates are stored, so a new maximum does not require a backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlark.operators.joins import join_lookup
from gridlark.plans.traffic.cleaning import (
    VALUE_COLUMNS,
    clean_observations,
    density_code,
)
from gridlark.plans.traffic.features import (
    CELL_KEYS,
    is_high_density,
    severity_score,
    with_time_and_cell,
)
from gridlark.sources.csv_lines import parse_by_position
from gridlark.sources.records import from_records
from gridlark.sources.schemas import TRAFFIC_OBSERVATIONS
from gridlark.sources.scratch import materialize, scratch_scope
from gridlark.sources.tables import VersionedDirectory

_SUM_COLUMNS = ("observations", "high_count", "code_sum", "speed_sum")


class CellStatsStore:
    """Versioned store that commits per-cell aggregates and processed file IDs together atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = VersionedDirectory(spark, path)

    def exists(self) -> bool:
        """Return whether the store has been initialized."""
        return self.folder.exists()

    def start_from(self, history_df: DataFrame) -> None:
        """Initialize the store from raw historical observations. No-op if it already exists."""
        if not self.exists():
            self._write(
                _to_cell_increments(history_df),
                from_records(self.spark, [], "file_id bigint"),
            )

    @scratch_scope()
    def merge(self, lines_df: DataFrame) -> None:
        """Merge a batch of complete CSV files, given as one row per line. Skips already processed files."""
        processed_files = self._read("files")
        new_files = materialize(
            lines_df.select("file_id")
            .distinct()
            .join(processed_files, "file_id", "left_anti")
        )
        if new_files.isEmpty():
            return
        parsed_df = parse_by_position(
            join_lookup(lines_df, new_files, ["file_id"], "inner"), TRAFFIC_OBSERVATIONS
        )
        increments_df = _to_cell_increments(
            materialize(parsed_df.select(*VALUE_COLUMNS))
        )
        self._write(
            self._read("cells").unionByName(increments_df),
            processed_files.union(new_files),
        )

    def read(self) -> DataFrame:
        """Return per-cell counts, congestion share and mean severity over all data merged so far."""
        cells_df = self._read("cells")
        obs_count = F.col("observations")
        max_speed = cells_df.agg(F.max("top_speed")).first()[0]
        return cells_df.select(
            *CELL_KEYS,
            "observations",
            "high_count",
            (F.col("high_count") / obs_count).alias("congestion_share"),
            severity_score(
                F.col("code_sum") / obs_count, F.col("speed_sum") / obs_count, max_speed
            ).alias("mean_severity"),
        )

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.newest_path()}/{table_name}")

    def _write(self, increments_df: DataFrame, processed_files: DataFrame) -> None:
        agg_exprs = [
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            F.max("top_speed").alias("top_speed"),
        ]
        with self.folder.new_version() as path:
            increments_df.groupBy(*CELL_KEYS).agg(*agg_exprs).write.parquet(
                f"{path}/cells"
            )
            processed_files.write.parquet(f"{path}/files")


def _to_cell_increments(observations: DataFrame) -> DataFrame:
    return with_time_and_cell(clean_observations(observations)).select(
        *CELL_KEYS,
        F.lit(1).alias("observations"),
        is_high_density().cast("int").alias("high_count"),
        density_code().alias("code_sum"),
        F.col("speed").alias("speed_sum"),
        F.col("speed").alias("top_speed"),
    )
