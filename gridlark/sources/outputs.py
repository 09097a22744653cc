"""Read and write job outputs as plain directories of files that any tool can read.

A rerun writes to a staging directory and swaps it in only after the write succeeds. The previous
output is archived under ``_superseded``, which readers ignore, rather than deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gridlark.operators.joins import join_lookup
from gridlark.session import run_concurrently
from gridlark.sources.filesystem import HadoopPath
from gridlark.sources.tables import VersionedTable

SUPERSEDED_MARKER = "_superseded"


@contextmanager
def atomic_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` on success, or ``path`` itself if it does not exist yet."""
    target = HadoopPath(spark, path)
    if not target.exists():
        yield path
        return
    version_name = (
        f"{target.name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    staging_dir = target.parent / f"_staging-{version_name}"
    try:
        yield staging_dir.path
    except BaseException:
        staging_dir.delete()
        raise
    target.move_to(target.parent / SUPERSEDED_MARKER / version_name)
    staging_dir.move_to(target)


def write_table(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``output_dir`` and return a DataFrame over the written files."""
    with atomic_overwrite(rows.sparkSession, f"{output_dir}/{name}") as path:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{output_dir}/{name}")


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Overwrite multiple tables in ``output_dir`` concurrently."""
    run_concurrently(
        spark,
        [partial(write_table, rows, output_dir, name) for name, rows in tables.items()],
    )


def append_new_rows(
    rows: DataFrame, output_dir: str, name: str, keys: Sequence[str]
) -> None:
    """Append only the rows whose keys are not already in the table ``name``, making reruns idempotent.

    List the coarsest key first: existing rows are pre-filtered on it, so only those that match an incoming row are shuffled.
    """
    spark = rows.sparkSession
    if table_exists(spark, output_dir, name):
        existing_keys = read_output_table(spark, output_dir, name).select(*keys)
        candidate_keys = join_lookup(
            existing_keys, rows.select(keys[0]).distinct(), keys[:1], "inner"
        )
        rows = rows.join(candidate_keys, list(keys), "left_anti").select(*rows.columns)
    rows.write.parquet(f"{output_dir}/{name}", mode="append")


def table_exists(spark: SparkSession, output_dir: str, name: str) -> bool:
    """Return whether the unversioned table ``name`` has any part files."""
    return bool(HadoopPath(spark, f"{output_dir}/{name}").names("part-*"))


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read plain Parquet files or the latest version of a :class:`~gridlark.sources.tables.VersionedTable`."""
    table = VersionedTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def read_output_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the current contents of the table ``name`` in ``output_dir``."""
    return read_output(spark, f"{output_dir}/{name}")


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a fitted model. Scoring jobs continue to load the previous model until the write completes."""
    with atomic_overwrite(spark, path) as write_path:
        model.write().session(spark).save(write_path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model saved by :func:`save_model`."""
    return PipelineModel.read().session(spark).load(path)
