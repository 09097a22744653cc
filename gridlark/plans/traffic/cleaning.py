"""Validation and cleaning of traffic observations. All traffic analysis starts from :func:`clean_observations`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlark.functions.categories import recode
from gridlark.operators.cleaning import (
    drop_incomplete,
    audit_missing_values,
    incomplete_reason,
)
from gridlark.sources.outputs import read_output_table, write_tables
from gridlark.sources.schemas import TRAFFIC_OBSERVATIONS

# Allowed categories, mapped to the Vietnamese labels used in the published clean table.
VEHICLE_NAMES = {"Car": "o_to", "Motorcycle": "xe_may", "Bus": "xe_buyt"}
DENSITY_NAMES = {"Low": "thap", "Medium": "trung_binh", "High": "cao"}
# Ordinal encoding of the density levels.
DENSITY_CODES = {"Low": 0, "Medium": 1, "High": 2}

DENSITIES = list(DENSITY_CODES)
VALUE_COLUMNS = [field.name for field in TRAFFIC_OBSERVATIONS.csv_fields]

_ALLOWED_CATEGORIES = {"vehicle_type": VEHICLE_NAMES, "traffic_density": DENSITY_NAMES}


def clean_observations(observations: DataFrame) -> DataFrame:
    """Drop observations with missing values or invalid categories."""
    return drop_incomplete(observations, VALUE_COLUMNS, _ALLOWED_CATEGORIES)


def rejection_reason(observations: DataFrame) -> Column:
    """Return the reason :func:`clean_observations` drops a row, or null for valid rows."""
    return incomplete_reason(observations, VALUE_COLUMNS, _ALLOWED_CATEGORIES)


def audit(observations: DataFrame) -> DataFrame:
    """Count missing and invalid values per column, and the rows that :func:`clean_observations` drops."""
    return audit_missing_values(observations, VALUE_COLUMNS, _ALLOWED_CATEGORIES)


def density_code() -> Column:
    """Encode ``traffic_density`` as the ordinal 0, 1 or 2."""
    return recode("traffic_density", DENSITY_CODES, default=0)


def publish_clean_table(observations: DataFrame, output_dir: str) -> DataFrame:
    """Write the renamed and recoded ``clean`` table and its ``missing_audit``; return the clean table."""
    clean_df = clean_observations(observations).select(
        "obs_id",
        F.col("ts").alias("observed_at"),
        "x_coord",
        "y_coord",
        recode("vehicle_type", VEHICLE_NAMES).alias("vehicle"),
        "speed",
        recode("traffic_density", DENSITY_NAMES).alias("density"),
        density_code().alias("density_code"),
    )
    spark = observations.sparkSession
    write_tables(
        spark, {"clean": clean_df, "missing_audit": audit(observations)}, output_dir
    )
    return read_output_table(spark, output_dir, "clean")
