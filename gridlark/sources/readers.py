"""Batch and streaming readers that apply each input table's declared schema."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlark.functions.csv_fields import EXPORTED
from gridlark.sources.csv_files import read_lines
from gridlark.sources.csv_lines import OK, files_lacking_columns, parse_by_header
from gridlark.sources.filesystem import HadoopPath
from gridlark.sources.outputs import read_output
from gridlark.sources.schemas import Dataset
from gridlark.sources.scratch import scratch_scope

CATALOG_PREFIX = "table:"


class InvalidInputError(ValueError):
    """Raised when an input does not conform to its declared schema."""


def table_path(data_dir: str, dataset: Dataset) -> str:
    """Return the Parquet path of an input table in ``data_dir``."""
    return f"{data_dir}/{dataset.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return spark.read.schema(dataset.schema).parquet(table_path(data_dir, dataset))


def read_stream(
    spark: SparkSession, path: str, dataset: Dataset, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single Parquet file, as a stream."""
    reader = spark.readStream.schema(dataset.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopPath(spark, path).is_file():
        # The file source only accepts directories and globs, so build a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def read_table_stream(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    """Read an input table from ``data_dir`` as a stream."""
    return read_stream(spark, table_path(data_dir, dataset), dataset)


def is_csv(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` refers to CSV files (optionally compressed) or a directory containing them."""
    return bool(
        re.search(r"\.csv(\.\w+)?/?$", location)
        or HadoopPath(spark, location).names("*.csv*")
    )


def read_input(spark: SparkSession, location: str, dataset: Dataset) -> DataFrame:
    """Read a job's input and validate it against the declared schema.

    ``location`` can be CSV files with headers, Parquet files, another job's output or export,
    or a catalog table given as ``table:NAME``. Malformed input raises instead of being skipped.
    CSV rows use their line IDs as row IDs unless every file includes the ID column.
    """
    if location.startswith(CATALOG_PREFIX):
        df = spark.read.table(location.removeprefix(CATALOG_PREFIX))
    elif is_csv(spark, location):
        df = _read_csv(spark, location, dataset)
    else:
        df = read_output(spark, location)
    id_column = dataset.schema.names[0]
    if id_column not in df.columns:
        df = df.withColumnRenamed("line_id", id_column)
    missing_columns = [name for name in dataset.schema.names if name not in df.columns]
    if missing_columns:
        raise InvalidInputError(
            f"{location} lacks the columns {', '.join(missing_columns)}"
        )
    return df.to(dataset.schema)


def _read_csv(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    with scratch_scope() as scope:
        lines_df = read_lines(spark, path)

        def get_file_path(file_id: int) -> str:
            return lines_df.where(F.col("file_id") == file_id).first()["file_path"]

        if invalid_file := files_lacking_columns(lines_df, dataset).first():
            raise InvalidInputError(
                f"{get_file_path(invalid_file.file_id)} lacks the columns {', '.join(invalid_file.absent)}"
            )
        id_column = dataset.schema.names[0]
        dataset_with_ids = replace(
            dataset, csv_headers={id_column: id_column, **dataset.csv_headers}
        )
        has_ids = files_lacking_columns(lines_df, dataset_with_ids).isEmpty()
        parsed_df = scope.keep(
            parse_by_header(
                lines_df, dataset_with_ids if has_ids else dataset, EXPORTED
            ).drop("line_text")
        )
        is_invalid = (F.col("status") != OK) | F.col(
            id_column if has_ids else "line_id"
        ).isNull()
        if invalid_row := parsed_df.where(is_invalid).orderBy("line_id").first():
            raise InvalidInputError(
                f"{get_file_path(invalid_row.file_id)}, line {invalid_row.line_no}: {invalid_row.reason or f'no {id_column}'}"
            )
        return parsed_df
