"""Versioned storage with atomic commits, for keyed upserts and multi-part writes.

Each write goes to a new numbered subdirectory and becomes visible only once its commit marker
exists. A failed write therefore has no effect, and readers never see a partial table. Versions
older than the latest committed ``full`` snapshot are no longer read. A long-running writer deletes
its own versions once they are two ``full`` snapshots old; all others are left to the storage
retention policy. Concurrent writers to the same location are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlark.sources.filesystem import HadoopPath

FULL, UPSERT = "full", "upsert"

_COMMIT_MARKER = "_COMMITTED"
_VERSION_PATTERN = re.compile(
    rf"(?P<number>\d{{8}})-(?P<kind>{FULL}|{UPSERT})(?:-(?P<token>.+))?"
)


class Version(NamedTuple):
    """A committed write: either a full snapshot or an incremental upsert."""

    path: str
    kind: str
    token: str | None


class VersionedDirectory:
    """A directory that is updated only through atomic, numbered commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = HadoopPath(spark, path)
        self._own_current: list[HadoopPath] = []
        self._own_superseded: list[HadoopPath] = []

    def _attempts(self) -> list[re.Match]:
        return [
            match
            for name in self.location.names("[0-9]*-*")
            if (match := _VERSION_PATTERN.fullmatch(name))
        ]

    def versions(self) -> list[Version]:
        """Return the committed versions from the latest full snapshot onwards, oldest first."""
        active_versions: list[Version] = []
        for attempt in reversed(self._attempts()):
            version_dir = self.location / attempt.string
            if (version_dir / _COMMIT_MARKER).is_file():
                active_versions.append(
                    Version(version_dir.path, attempt["kind"], attempt["token"])
                )
                if attempt["kind"] == FULL:
                    break
        return active_versions[::-1]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def newest_path(self) -> str:
        """Return the path of the latest committed version. Raise ``FileNotFoundError`` if there is none."""
        return self._existing_versions()[-1].path

    def _existing_versions(self) -> list[Version]:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been stored at {self.location.path}")
        return versions

    @contextmanager
    def new_version(self, kind: str = FULL, token: str | None = None) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block succeeds."""
        version_number = (
            max((int(attempt["number"]) for attempt in self._attempts()), default=0) + 1
        )
        version_dir = self.location / (
            f"{version_number:08d}-{kind}" + (f"-{token}" if token else "")
        )
        yield version_dir.path
        (version_dir / _COMMIT_MARKER).touch()
        if kind == FULL:
            for expired_dir in self._own_superseded:
                expired_dir.delete()
            self._own_superseded, self._own_current = self._own_current, []
        self._own_current.append(version_dir)


class VersionedTable(VersionedDirectory):
    """A merge-on-read Parquet table that supports overwrites and keyed upserts.

    An upsert writes only the changed rows, which are merged with earlier versions at read time.
    Every ``compact_every`` writes, the changes are compacted into a new full snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 16):
        super().__init__(spark, path)
        self.compact_every = compact_every

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later writes do not change the returned DataFrame."""
        base_df, *change_dfs = (
            self.spark.read.parquet(version.path)
            for version in self._existing_versions()
        )
        return _merge_changes(base_df, change_dfs) if change_dfs else base_df

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, FULL)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        deleted: DataFrame | None = None,
        token: str | None = None,
    ) -> bool:
        """Atomically upsert ``df`` by its unique, non-null ``keys`` and remove the keys in ``deleted``.

        The write is skipped if the previous commit has the same ``token``, which makes replaying
        a stream's last micro-batch idempotent. Returns whether anything was written.
        """
        versions = self.versions()
        if versions and token is not None and versions[-1].token == token:
            return False
        changes_df = df.withColumn("_deleted", F.lit(False))
        if deleted is not None:
            changes_df = changes_df.unionByName(
                deleted.selectExpr(*keys, "true AS _deleted"), allowMissingColumns=True
            )
        # Store the key columns in the schema metadata so readers do not have to supply them.
        changes_df = changes_df.withMetadata("_deleted", {"keys": list(keys)})
        if not versions:
            self._write(df, FULL, token)
        elif len(versions) >= self.compact_every:
            self._write(_merge_changes(self.read(), [changes_df]), FULL, token)
        else:
            self._write(changes_df, UPSERT, token)
        return True

    def _write(self, df: DataFrame, kind: str, token: str | None = None) -> None:
        with self.new_version(kind, token) as path:
            df.write.parquet(path)


def _merge_changes(base_df: DataFrame, change_dfs: Sequence[DataFrame]) -> DataFrame:
    keys = change_dfs[0].schema["_deleted"].metadata["keys"]
    versioned_dfs = (
        df.withColumn("_write", F.lit(index)) for index, df in enumerate(change_dfs)
    )
    all_changes_df = latest_df = reduce(DataFrame.unionByName, versioned_dfs)
    if len(change_dfs) > 1:
        recency_rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("_write"))
        )
        latest_df = all_changes_df.withColumn("_recency", recency_rank).where(
            "_recency = 1"
        )
    unchanged_df = base_df.join(all_changes_df.select(*keys), keys, "left_anti")
    return (
        latest_df.where(~F.col("_deleted"))
        .select(*base_df.columns)
        .unionByName(unchanged_df)
    )
