"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from gridlark.plans.air import queries as air
from gridlark.plans.passengers import queries as passengers
from gridlark.plans.traffic import density_model
from gridlark.plans.traffic import queries as traffic
from gridlark.plans.traffic.cleaning import clean_observations
from gridlark.sources import schemas
from gridlark.sources.readers import read_table
from tests.compare import get_physical_plan


def count_shuffles(plan):
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


def test_congested_cells_uses_predicate_pushdown_and_partial_aggregation(
    spark, small_dir
):
    plan = get_physical_plan(traffic.congested_cells(spark, small_dir))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert (
        "In(vehicle_type" in pushed_filters
        and "LessThan(speed,Infinity)" in pushed_filters
        and "obs_id" not in read_schema
    )
    assert count_shuffles(plan) == 1 and "partial_count" in plan


@pytest.mark.parametrize(
    "query",
    [
        traffic.observation_features,
        traffic.severity,
        traffic.holdout_split,
        air.weather_index,
        passengers.filled_ages,
        passengers.filled_fares,
    ],
)
def test_row_wise_queries_avoid_shuffles_nested_loop_joins_and_python_udfs(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert count_shuffles(plan) == 0 and not re.search(
        "NestedLoop|Cartesian|Python", plan
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Record the physical plan and columns of every Parquet write during a test."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        writes.append(
            (
                writer._df._jdf.queryExecution().executedPlan().toString(),
                writer._df.columns,
            )
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


def test_dbscan_scans_input_once_to_cluster_and_once_to_label(
    spark, awkward_dir, written_plans
):
    labelling_plan = get_physical_plan(air.hotspot_members(spark, awkward_dir))
    assert sum(plan.count("air_readings.parquet") for plan, _ in written_plans) == 1
    assert (
        labelling_plan.count("air_readings.parquet") == 1
        and count_shuffles(labelling_plan) == 0
    )


def test_density_model_materializes_only_required_columns(
    spark, small_dir, output, written_plans
):
    density_model.train(
        clean_observations(read_table(spark, small_dir, schemas.TRAFFIC_OBSERVATIONS)),
        output,
        trees=1,
    )
    _, (write_plan, columns) = (
        write for write in written_plans if "traffic_observations.parquet" in write[0]
    )
    assert count_shuffles(write_plan) == 0 and columns == [
        *density_model.NUMERIC_INPUTS,
        "vehicle_type",
        "traffic_density",
    ]
