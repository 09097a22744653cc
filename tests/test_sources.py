"""Tests for CSV parsing, job inputs and table storage. All file contents are synthetic."""

import csv
import gzip
import io
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from gridlark.sources import schemas
from gridlark.sources.readers import InvalidInputError, read_input, read_table
from gridlark.sources.scratch import (
    create_local_checkpoint_dir,
    materialize,
    scratch_scope,
)
from gridlark.sources.tables import VersionedTable
from tests.awkward_data import TRAFFIC_HEADER, lines
from tests.compare import assert_rows_equal

TRAFFIC_SCHEMA = schemas.TRAFFIC_OBSERVATIONS
CSV_RECORD = "3/5/2024 7:04,1,2,Car,NA,Low"
PARSED_RECORD = (datetime(2024, 3, 5, 7, 4), 1.0, 2.0, "Car", None, "Low")

quick_settings = settings(
    max_examples=4, deadline=None, derandomize=True, suppress_health_check=HealthCheck
)


def texts(alphabet):
    return st.lists(st.text(alphabet, min_size=1, max_size=8), min_size=60, max_size=60)


def test_csv_input_maps_columns_by_file_header_and_assigns_ids(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{TRAFFIC_HEADER}\n{CSV_RECORD}\n")
    reordered_lines = (
        ",".join(reversed(line.split(","))) + ",extra\n"
        for line in (TRAFFIC_HEADER, CSV_RECORD)
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("".join(reordered_lines).encode())
    )
    assert_rows_equal(
        read_input(spark, str(tmp_path), TRAFFIC_SCHEMA),
        [(2, *PARSED_RECORD), (4, *PARSED_RECORD)],
    )


def test_csv_input_accepts_common_timestamp_and_null_formats(spark, tmp_path):
    timestamps = ["2024-03-05T07:04:00.000", "2024-03-05 07:04", "03/05/2024 07:04:00"]
    records = [
        f"{timestamp},1.0,2,Car,{null_value},Low"
        for timestamp, null_value in zip(timestamps, ["nan", "NULL", "-inf"])
    ]
    (tmp_path / "a.csv").write_text("\n".join([TRAFFIC_HEADER, *records]))
    assert (
        read_input(spark, str(tmp_path), TRAFFIC_SCHEMA).drop("obs_id").collect()
        == [PARSED_RECORD] * 3
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            f"{TRAFFIC_HEADER}\n{CSV_RECORD}\nyesterday,1,2,Car,3,Low",
            "a.csv, line 3: unreadable ts",
        ),
        (
            f"obs_id,{TRAFFIC_HEADER}\n7,{CSV_RECORD}\n,{CSV_RECORD}",
            "a.csv, line 3: no obs_id",
        ),
        (
            "timestamp,x_coord,y_coord,vehicle_type\n",
            "a.csv lacks the columns speed, traffic_density",
        ),
    ],
)
def test_malformed_csv_input_reports_error_location(
    spark, tmp_path, content, complaint
):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(InvalidInputError, match=complaint):
        read_input(spark, str(tmp_path / "a.csv"), TRAFFIC_SCHEMA)


def test_read_input_rejects_schema_mismatch_and_missing_path(spark, small_dir, output):
    with pytest.raises(InvalidInputError, match="lacks the columns obs_id"):
        read_input(spark, f"{small_dir}/air_readings.parquet", TRAFFIC_SCHEMA)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_input(spark, output, TRAFFIC_SCHEMA)


def test_read_input_supports_catalog_tables(spark, awkward_dir):
    observations = read_table(spark, awkward_dir, TRAFFIC_SCHEMA)
    observations.selectExpr(
        "1 AS extra", *reversed(observations.columns)
    ).createOrReplaceTempView("sightings")
    assert_rows_equal(
        read_input(spark, "table:sightings", TRAFFIC_SCHEMA), observations
    )


def test_failed_write_leaves_table_unchanged(spark, output):
    versioned_table = VersionedTable(spark, output)
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    versioned_table.replace(spark.range(2))
    with pytest.raises(ConnectionError), versioned_table.new_version() as path:
        spark.range(9).write.parquet(path)
        raise ConnectionError
    assert versioned_table.read().count() == 2
    versioned_table.replace(spark.range(3))
    assert versioned_table.read().count() == 3


def test_compaction_preserves_upserts_and_deletes(spark, table, output):
    versioned_table, expected = VersionedTable(spark, output, compact_every=3), {}
    steps = [
        ({1: "a", 2: "b"}, []),
        ({2: None, 3: "c"}, [1]),
        ({1: "back"}, [3]),
        ({4: "d"}, [2]),
        ({}, [9]),
    ]
    for step, (updates, deleted_keys) in enumerate(steps):
        updates_df = table(updates.items(), "key int, value string")
        assert versioned_table.upsert(
            updates_df,
            ["key"],
            table(zip(deleted_keys), "key int"),
            token=f"step{step}",
        )
        assert not versioned_table.upsert(
            table([(7, "replayed")], updates_df.schema), ["key"], token=f"step{step}"
        )
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if key not in deleted_keys
        }
        assert_rows_equal(versioned_table.read(), expected.items())
        assert len(versioned_table.versions()) <= 3


def test_writer_removes_only_its_own_expired_versions(spark, output):
    VersionedTable(spark, output).replace(spark.range(1))
    versioned_table = VersionedTable(spark, output)
    for size in range(2, 7):
        versioned_table.replace(spark.range(size))
    assert sorted(
        int(version_dir.name[:8]) for version_dir in Path(output).iterdir()
    ) == [1, 5, 6]


def test_scratch_scope_deletes_tables_unless_retained(spark):
    with scratch_scope():
        with scratch_scope() as inner_scope:
            intermediate_df = materialize(spark.range(3))
            retained_df = inner_scope.keep(intermediate_df.where("id > 0"))
        files = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (intermediate_df, retained_df)
        ]
        assert [file.exists() for file in files] == [
            False,
            True,
        ] and retained_df.count() == 2
    assert not files[1].exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_rejects_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_local_checkpoint_dir(master)
