"""End-to-end tests for CLI commands and their outputs. All CSV files are synthetic."""

import pytest

from gridlark.cli import main
from gridlark.plans.air import sql as air_sql
from gridlark.plans.traffic import sql as traffic_sql
from gridlark.sources.outputs import read_output_table
from gridlark.sources.readers import read_input
from gridlark.sources.schemas import AIR_READINGS
from tests import laws
from tests.awkward_data import TRAFFIC_FILES
from tests.compare import assert_tables_equal, run_sql


@pytest.fixture
def run(spark, awkward_dir, output, tmp_path):
    """Return a CLI runner that expands ``{data}`` to the data directory and ``{inbox}`` to the traffic CSV directory."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for index, lines in enumerate(TRAFFIC_FILES):
        (inbox / f"{index}.csv").write_text("\n".join(line or "" for line in lines))
    return lambda command, output_dir=output: main(
        [*command.format(data=awkward_dir, inbox=inbox).split(), "--output", output_dir]
    )


def test_line_ids_are_unique_across_loads(spark, run, output):
    run("load-csv traffic --deliveries {inbox}/0.csv")
    run("load-csv traffic --deliveries {inbox}/1.csv")
    assert (
        read_output_table(spark, output, "rows").select("line_id").distinct().count()
        == 6
    )


def test_new_file_with_reused_name_is_loaded_once(spark, run, tmp_path, output):
    run("load-csv traffic --deliveries {inbox}/0.csv")
    (tmp_path / "inbox/0.csv").write_bytes((tmp_path / "inbox/1.csv").read_bytes())
    for _ in range(2):
        run("load-csv traffic --deliveries {inbox}/0.csv")
    assert spark.read.parquet(f"{output}/rows").count() == 6


def test_scoring_training_readings_reproduces_fitted_hotspots(
    spark, run, awkward_dir, output
):
    run("fit-hotspots --readings {data}/air_readings.parquet")
    run(f"score-readings --readings {{data}}/air_readings.parquet --model {output}")
    scored = (
        read_output_table(spark, output, "scored_readings")
        .select("reading_id", "cluster_id")
        .dropna()
    )
    laws.check_hotspots_match_reference_dbscan(
        scored.toArrow().to_pandas(), awkward_dir
    )


def test_infer_schemas(spark, run, output):
    run("infer-schemas --deliveries {inbox}/1.csv")
    inferred = (
        read_output_table(spark, output, "file_schemas").orderBy("column_no").collect()
    )
    assert [row.inferred_type for row in inferred] == [
        "string",
        "double",
        "double",
        "string",
        "bigint",
        "string",
    ]


def test_refresh_cells(spark, run, awkward_dir, output):
    run(
        "refresh-cells --history {data}/traffic_observations.parquet --deliveries {inbox}/0.csv"
    )
    run("refresh-cells --history no-longer-there --deliveries {inbox}")
    cell_stats = read_output_table(spark, output, "cell_figures").toArrow()
    assert_tables_equal(cell_stats, run_sql(awkward_dir, traffic_sql.REFRESHED_CELLS))


def test_revise_air(spark, run, awkward_dir, output):
    run(
        "revise-air --readings {data}/air_readings.parquet --revisions {data}/air_revisions.parquet"
    )
    assert_tables_equal(
        read_output_table(spark, output, "trends").toArrow(),
        run_sql(awkward_dir, air_sql.REVISED_TRENDS),
    )
    revised_readings = read_input(spark, f"{output}/readings", AIR_READINGS).toArrow()
    assert_tables_equal(
        revised_readings,
        run_sql(awkward_dir, air_sql.REVISED_READINGS).drop_columns("revision"),
    )


def test_stream_uses_saved_imputation_values(spark, run, awkward_dir, output):
    run("fit-preparation --labelled {data}/passengers_labelled.parquet")
    for _ in range(2):
        run(
            "stream passenger-preparation --source {data}/passengers_unlabelled.parquet"
        )
    prepared = spark.read.parquet(f"{output}/prepared_passengers").select(
        "passenger_id", "age", "fare", "embarked"
    )
    laws.check_stream_imputed_from_labelled_data(
        prepared.toArrow().to_pandas(), awkward_dir
    )


def test_command_fails_without_required_input(run, capsys):
    with pytest.raises(SystemExit):
        run("traffic")
    assert "--observations" in capsys.readouterr().err
