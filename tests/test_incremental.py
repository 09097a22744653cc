"""Test that incremental refreshes and streams match batch results regardless of arrival order or failures."""

from __future__ import annotations

import random
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gridlark.plans.air import sql as air_sql
from gridlark.plans.air.revisions import ReadingsStore, TrendsStore
from gridlark.plans.traffic import sql as traffic_sql
from gridlark.plans.traffic.refresh import CellStatsStore
from gridlark.sources import schemas
from gridlark.sources.filesystem import HadoopPath
from gridlark.sources.readers import read_stream, read_table
from gridlark.streaming import air, traffic
from tests import awkward_data
from tests.compare import assert_tables_equal, run_sql


@contextmanager
def expect_failure_before_publish(table_name: str):
    """Fail writes to the named table just before they commit, and assert that the block raises."""
    original_touch = HadoopPath.touch

    def failing_touch(location):
        if table_name in location.path:
            raise ConnectionError("stopped on purpose")
        original_touch(location)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopPath, "touch", failing_touch)
        with pytest.raises(
            (ConnectionError, StreamingQueryException), match="stopped on purpose"
        ):
            yield


@pytest.fixture
def deliveries(table):
    """Split the revisions into two batches; the second has both older and newer versions than the first."""
    revisions = awkward_data.make_air_revisions()
    return [
        table(batch, schemas.AIR_REVISIONS.schema)
        for batch in (revisions[:4], revisions[4:5] + revisions[6:])
    ]


def test_handles_out_of_order_and_duplicate_revisions(
    spark, awkward_dir, output, deliveries
):
    store = ReadingsStore(spark, output)
    for batch_df in [*deliveries, deliveries[0]]:
        store.start_from(read_table(spark, awkward_dir, schemas.AIR_READINGS))
        store.apply(batch_df)
    assert_tables_equal(
        store.read().toArrow(), run_sql(awkward_dir, air_sql.REVISED_READINGS)
    )


def test_rewrites_only_trends_affected_by_revisions(
    spark, awkward_dir, output, deliveries
):
    store = TrendsStore(read_table(spark, awkward_dir, schemas.AIR_READINGS), output)
    store.start()
    store.apply(deliveries[0])
    with expect_failure_before_publish("applied_revisions"):
        store.apply(deliveries[1])
    store.apply(deliveries[1])
    latest_path = store.trends.newest_path()
    store.apply(deliveries[0])
    assert store.trends.newest_path() == latest_path
    assert sorted(
        spark.read.parquet(latest_path).select("x_coord", "readings").collect()
    ) == [(3.0, None), (4.0, 1)]
    assert_tables_equal(
        store.read().toArrow(), run_sql(awkward_dir, air_sql.REVISED_TRENDS)
    )


def test_merge_is_idempotent_for_redelivered_files(spark, awkward_dir, output):
    store = CellStatsStore(spark, output)
    lines = read_table(spark, awkward_dir, schemas.TRAFFIC_CSV_LINES)
    store.start_from(read_table(spark, awkward_dir, schemas.TRAFFIC_OBSERVATIONS))
    store.merge(lines.where("file_id = 2"))
    with expect_failure_before_publish(output):
        store.merge(lines)
    store.merge(lines)
    store.merge(lines)
    assert_tables_equal(
        store.read().toArrow(), run_sql(awkward_dir, traffic_sql.REFRESHED_CELLS)
    )


@pytest.mark.parametrize(
    ("define", "dataset", "statement"),
    [
        pytest.param(
            traffic.ingest_lines,
            schemas.TRAFFIC_CSV_LINES,
            traffic_sql.INGESTED_LINES,
            id="ingest",
        ),
        pytest.param(
            traffic.stream_congestion_map,
            schemas.TRAFFIC_OBSERVATIONS,
            traffic_sql.CONGESTION_MAP,
            id="map",
        ),
        pytest.param(
            traffic.stream_hourly_report,
            schemas.TRAFFIC_OBSERVATIONS,
            traffic_sql.HOURLY_REPORT,
            id="hours",
        ),
        pytest.param(
            air.daily_risk, schemas.AIR_READINGS, air_sql.DAILY_RISK, id="risk"
        ),
        pytest.param(
            air.stream_location_trends,
            schemas.AIR_READINGS,
            air_sql.TRENDS_WITH_LAST_READING,
            id="trends",
        ),
    ],
)
def test_stream_handles_late_data_and_replays_batches_idempotently(
    spark, awkward_dir, tmp_path, output, define, dataset, statement
):
    (rows,) = (
        rows for candidate, rows in awkward_data.tables() if candidate is dataset
    )
    shuffled = random.Random(3).sample(rows, len(rows))
    inbox = tmp_path / "inbox"

    def write_and_process(*parts):
        for part in parts:
            awkward_data.write_parquet_file(
                inbox / f"{part}.parquet", dataset, shuffled[part::3]
            )
        return define(
            read_stream(spark, str(inbox), dataset, files_per_batch=1), output
        ).catch_up()

    write_and_process(0)
    # Simulate a crash after the table write but before the checkpoint commit.
    for commit in Path(output).glob("checkpoints/*/commits/*"):
        commit.unlink()
    assert_tables_equal(
        write_and_process(1, 2).toArrow(), run_sql(awkward_dir, statement)
    )


def test_stream_resumes_after_failed_write(spark, awkward_dir, output):
    readings = read_stream(
        spark, f"{awkward_dir}/air_readings.parquet", schemas.AIR_READINGS
    )
    job = air.daily_risk(readings, output)
    with expect_failure_before_publish("daily_risk"):
        job.catch_up()
    assert job.read().isEmpty()
    query = job.start(every="1 second")
    query.processAllAvailable()
    query.stop()
    assert_tables_equal(job.read().toArrow(), run_sql(awkward_dir, air_sql.DAILY_RISK))


def test_ingest_stream_quarantines_invalid_rows_with_reason(spark, awkward_dir, output):
    lines = read_stream(
        spark, f"{awkward_dir}/traffic_csv_lines.parquet", schemas.TRAFFIC_CSV_LINES
    )
    valid_count = traffic.ingest_lines(lines, output).catch_up().count()
    quarantined = (
        spark.read.parquet(f"{output}/ingested")
        .where("outcome = 'quarantined'")
        .collect()
    )
    assert (valid_count, len(quarantined)) == (4, 17) and all(
        row.line_text for row in quarantined
    )
    assert {"broken quoting", "unreadable speed", "unlisted vehicle_type"} <= {
        row.reason for row in quarantined
    }
