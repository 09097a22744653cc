"""Command-line interface. Run ``python -m gridlark COMMAND --help`` for details on each job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridlark.plans.air import job as air_job
from gridlark.plans.air import scoring
from gridlark.plans.air.forecast import LEARNERS, publish_next_readings
from gridlark.plans.air.revisions import ReadingsStore, TrendsStore
from gridlark.plans.passengers import job as passenger_job
from gridlark.plans.passengers import survival_model
from gridlark.plans.passengers.preparation import publish_preprocessor
from gridlark.plans.passengers.survival_model import Sampling
from gridlark.plans.traffic import density_model
from gridlark.plans.traffic import job as traffic_job
from gridlark.plans.traffic.cleaning import clean_observations
from gridlark.plans.traffic.refresh import CellStatsStore
from gridlark.session import build_session
from gridlark.sources import schemas
from gridlark.sources.csv_files import export_csv, read_lines
from gridlark.sources.csv_lines import (
    infer_file_schemas,
    last_line_id,
    load_parsed,
    parse_by_header,
)
from gridlark.sources.outputs import read_output, write_table
from gridlark.sources.readers import is_csv, read_input, read_stream
from gridlark.streaming import air, passengers, traffic

_CSV_SCHEMAS = {
    "traffic": schemas.TRAFFIC_OBSERVATIONS,
    "air": schemas.AIR_READINGS,
    "passengers": schemas.PASSENGERS_LABELLED,
}
_STREAMING_JOBS = {
    "traffic-ingest": (schemas.TRAFFIC_CSV_LINES, traffic.ingest_lines),
    "congestion-map": (schemas.TRAFFIC_OBSERVATIONS, traffic.stream_congestion_map),
    "hourly-report": (schemas.TRAFFIC_OBSERVATIONS, traffic.stream_hourly_report),
    "daily-risk": (schemas.AIR_READINGS, air.daily_risk),
    "location-trends": (schemas.AIR_READINGS, air.stream_location_trends),
}
_MODEL_STREAMING_JOBS = {
    "density-scores": (schemas.TRAFFIC_CSV_LINES, traffic.score_lines),
    "passenger-preparation": (
        schemas.PASSENGERS_UNLABELLED,
        passengers.prepare_passengers,
    ),
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def _read_csv_lines(spark: SparkSession, location: str, after_id: int = 0) -> DataFrame:
    if is_csv(spark, location):
        return read_lines(spark, location, after_id)
    return read_input(spark, location, schemas.CSV_LINES)


def _run_traffic_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the traffic job end to end."""
    traffic_job.run(spark, args.observations, args.output)


def _run_air_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the air-quality job end to end."""
    air_job.run(spark, args.readings, args.output, args.forecaster, args.per_location)


def _run_passenger_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the passenger job end to end."""
    passenger_job.run(
        spark,
        args.labelled,
        args.unlabelled,
        args.output,
        sampling=Sampling(max_rows=args.max_rows),
    )


def _fit_density(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save the traffic density model."""
    observations = clean_observations(
        read_input(spark, args.observations, schemas.TRAFFIC_OBSERVATIONS)
    )
    density_model.train(observations, args.output, bins=args.bins)


def _score_points(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score planning scenarios with a saved density model."""
    density_model.score_new_points(
        read_input(spark, args.points, schemas.TRAFFIC_NEW_POINTS),
        args.model,
        args.output,
    )


def _fit_survival(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save the survival model and its preprocessor."""
    labelled = read_input(spark, args.labelled, schemas.PASSENGERS_LABELLED)
    survival_model.train(
        labelled, args.output, sampling=Sampling(max_rows=args.max_rows)
    )


def _score_survival(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score passengers with a saved survival model."""
    unlabelled = read_input(spark, args.unlabelled, schemas.PASSENGERS_UNLABELLED)
    survival_model.score_passengers(unlabelled, args.model, args.output)


def _fit_preprocessing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save the imputation values used by the passenger stream."""
    publish_preprocessor(
        read_input(spark, args.labelled, schemas.PASSENGERS_LABELLED), args.output
    )


def _fit_hotspots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Detect and save the hotspots used to score new readings."""
    scoring.publish_scoring_artifacts(
        read_input(spark, args.readings, schemas.AIR_READINGS), args.output
    )


def _score_readings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Assign new readings to saved hotspots and add the hotspot risk and weather index."""
    scoring.score_readings(
        read_input(spark, args.readings, schemas.AIR_READINGS), args.model, args.output
    )


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast the next six pm25 readings for each location."""
    readings = read_input(spark, args.readings, schemas.AIR_READINGS)
    publish_next_readings(readings, args.output, LEARNERS[args.forecaster])


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append incoming CSV files to a typed table and quarantine malformed lines."""
    lines = _read_csv_lines(spark, args.deliveries, last_line_id(spark, args.output))
    load_parsed(parse_by_header(lines, _CSV_SCHEMAS[args.kind]), args.output)


def _infer_schemas(spark: SparkSession, args: argparse.Namespace) -> None:
    """Infer the schema of each incoming CSV file."""
    write_table(
        infer_file_schemas(_read_csv_lines(spark, args.deliveries)),
        args.output,
        "file_schemas",
    )


def _export_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a job's output table to CSV files."""
    export_csv(read_output(spark, args.table), args.output)


def _refresh_congestion_cells(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge incoming CSV files into the stored congestion statistics; history is read only on the first run."""
    stats_store = CellStatsStore(spark, f"{args.output}/cell_sums")
    if not stats_store.exists():
        stats_store.start_from(
            read_input(spark, args.history, schemas.TRAFFIC_OBSERVATIONS)
        )
    stats_store.merge(_read_csv_lines(spark, args.deliveries))
    write_table(stats_store.read(), args.output, "cell_figures")


def _apply_air_revisions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply revisions to the stored air readings and location trends."""
    readings = read_input(spark, args.readings, schemas.AIR_READINGS)
    revisions = read_input(spark, args.revisions, schemas.AIR_REVISIONS)
    readings_store = ReadingsStore(spark, f"{args.output}/readings")
    trends_store = TrendsStore(readings, args.output)
    readings_store.start_from(readings)
    readings_store.apply(revisions)
    trends_store.start()
    trends_store.apply(revisions)


def _run_streaming_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a directory of incoming Parquet files."""
    dataset, build_job = (_STREAMING_JOBS | _MODEL_STREAMING_JOBS)[args.job]
    model_args = (
        [args.model or args.output] if args.job in _MODEL_STREAMING_JOBS else []
    )
    job = build_job(
        read_stream(spark, args.source, dataset, args.files_per_batch),
        *model_args,
        args.output,
    )
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridlark",
        description="Inputs are Parquet files, headed CSV files, stored tables or table:NAME.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in (*locations, "output"):
            subparser.add_argument(f"--{location}", required=True, metavar="LOCATION")
        return subparser

    add_command("traffic", _run_traffic_job, "observations")
    air_parser = add_command("air", _run_air_job, "readings")
    air_parser.add_argument(
        "--per-location",
        action="store_true",
        help="forecast each location's own series",
    )
    passengers_parser = add_command(
        "passengers", _run_passenger_job, "labelled", "unlabelled"
    )
    add_command("fit-density", _fit_density, "observations").add_argument(
        "--bins",
        type=int,
        default=density_model.NUM_BINS,
        metavar="N",
        help="quantile bins per continuous input",
    )
    add_command("score-points", _score_points, "points", "model")
    for training_parser in (
        passengers_parser,
        add_command("fit-survival", _fit_survival, "labelled"),
    ):
        training_parser.add_argument(
            "--max-rows",
            type=int,
            default=Sampling.max_rows,
            metavar="N",
            help="most rows that a forest learns from",
        )
    add_command("score-survival", _score_survival, "unlabelled", "model")
    add_command("fit-preparation", _fit_preprocessing, "labelled")
    add_command("fit-hotspots", _fit_hotspots, "readings")
    add_command("score-readings", _score_readings, "readings", "model")
    for forecast_parser in (
        air_parser,
        add_command("forecast", _run_forecast, "readings"),
    ):
        forecast_parser.add_argument("--forecaster", choices=LEARNERS, default="linear")
    add_command("load-csv", _load_csv, "deliveries").add_argument(
        "kind", choices=_CSV_SCHEMAS
    )
    add_command("infer-schemas", _infer_schemas, "deliveries")
    add_command("export-csv", _export_csv, "table")
    add_command("refresh-cells", _refresh_congestion_cells, "history", "deliveries")
    add_command("revise-air", _apply_air_revisions, "readings", "revisions")
    stream_parser = add_command("stream", _run_streaming_job, "source")
    stream_parser.add_argument("job", choices=_STREAMING_JOBS | _MODEL_STREAMING_JOBS)
    stream_parser.add_argument(
        "--model",
        metavar="LOCATION",
        help="where the model was saved, if not in the output",
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, catch up and stop",
    )
    stream_parser.add_argument("--files-per-batch", type=int, metavar="N")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
