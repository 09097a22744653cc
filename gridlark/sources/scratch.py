"""Intermediate tables stored in the cluster's shared directory, so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from gridlark.sources.filesystem import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.RLock()
_active_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made ready for Spark's own checkpoints too.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    with _setup_lock:
        sc = spark.sparkContext
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                configured_dir or create_local_checkpoint_dir(sc.master)
            )
        return configured_dir or sc.getCheckpointDir()


def create_local_checkpoint_dir(master: str) -> str:
    """Create a temporary directory on the driver. Raise ``RuntimeError`` unless running in local mode."""
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="gridlark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


@cache
def _get_session_dir(parent: HadoopPath) -> HadoopPath:
    session_dir = parent / f"gridlark-{uuid.uuid4().hex}"
    session_dir.make_temporary_folder()
    return session_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory that is cleaned up when the application exits."""
    with _setup_lock:
        session_dir = _get_session_dir(HadoopPath(spark, get_checkpoint_dir(spark)))
    return (session_dir / f"{prefix}-{uuid.uuid4().hex}").path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This truncates lineage like a checkpoint, while downstream steps still get column pruning,
    predicate pushdown and accurate size statistics. The files are retained until the enclosing
    :func:`scratch_scope` exits, or until the application exits if there is no scope.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    if scope := _active_scope.get():
        scope.tables[materialized_df] = HadoopPath(spark, path)
    return materialized_df


class ScratchScope:
    """Tracks the tables materialized within a :func:`scratch_scope` block."""

    def __init__(self, outer: ScratchScope | None) -> None:
        self.outer = outer
        self.tables: dict[DataFrame, HadoopPath] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` if needed and exempt it from cleanup, transferring it to any outer scope."""
        materialized_df = rows if rows in self.tables else materialize(rows)
        path = self.tables.pop(materialized_df)
        if self.outer:
            self.outer.tables[materialized_df] = path
        return materialized_df

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables without waiting for the scope to exit."""
        for table in tables:
            self.tables.pop(table).delete()


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete the tables materialized inside the block on exit, except those passed to ``keep``."""
    scope = ScratchScope(_active_scope.get())
    token = _active_scope.set(scope)
    try:
        yield scope
    finally:
        _active_scope.reset(token)
        scope.release(*scope.tables)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitioning and row order for model training."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
