"""Schema definitions for the input tables and their CSV source files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Dataset:
    """An input table definition: its name, schema and optional mapping of columns to CSV headers.

    A column with no CSV header is the row ID, which is generated at load time.
    """

    name: str
    schema: StructType
    csv_headers: Mapping[str, str] | None = None

    @property
    def csv_fields(self) -> list[StructField]:
        """The schema fields present in the CSV files."""
        if self.csv_headers is None:
            raise ValueError(f"{self.name} is not delivered as CSV")
        return [field for field in self.schema if field.name in self.csv_headers]


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_TIME_AND_LOCATION_TYPES = {
    "ts": TimestampNTZType(),
    "x_coord": DoubleType(),
    "y_coord": DoubleType(),
}
_TRAFFIC_COLUMN_TYPES = {
    **_TIME_AND_LOCATION_TYPES,
    "vehicle_type": StringType(),
    "speed": DoubleType(),
    "traffic_density": StringType(),
}
_AIR_COLUMN_TYPES = {
    **_TIME_AND_LOCATION_TYPES,
    "pm25": DoubleType(),
    "temperature": DoubleType(),
    "humidity": DoubleType(),
    "wind_speed": DoubleType(),
}
_PASSENGER_SCHEMA = _build_schema(
    passenger_id=LongType(),
    survived=IntegerType(),
    pclass=IntegerType(),
    full_name=StringType(),
    sex=StringType(),
    age=DoubleType(),
    sibsp=LongType(),
    parch=LongType(),
    fare=DoubleType(),
    cabin=StringType(),
    embarked=StringType(),
)

# Maps each passenger column name to its CSV header.
PASSENGER_HEADERS = {
    "passenger_id": "PassengerId",
    "survived": "Survived",
    "pclass": "Pclass",
    "full_name": "Name",
    "sex": "Sex",
    "age": "Age",
    "sibsp": "SibSp",
    "parch": "Parch",
    "fare": "Fare",
    "cabin": "Cabin",
    "embarked": "Embarked",
}

TRAFFIC_OBSERVATIONS = Dataset(
    "traffic_observations",
    _build_schema(obs_id=LongType(), **_TRAFFIC_COLUMN_TYPES),
    {name: name for name in _TRAFFIC_COLUMN_TYPES} | {"ts": "timestamp"},
)
TRAFFIC_NEW_POINTS = Dataset(
    "traffic_new_points",
    _build_schema(
        point_id=LongType(),
        x_coord=DoubleType(),
        y_coord=DoubleType(),
        hour_of_day=IntegerType(),
        day_of_week=IntegerType(),
        assumed_rush=IntegerType(),
        assumed_large_ratio=DoubleType(),
        vehicle_type=StringType(),
    ),
)
AIR_READINGS = Dataset(
    "air_readings",
    _build_schema(reading_id=LongType(), **_AIR_COLUMN_TYPES),
    {name: name for name in _AIR_COLUMN_TYPES} | {"ts": "timestamp"},
)
AIR_REVISIONS = Dataset(
    "air_revisions",
    _build_schema(reading_id=LongType(), revision=IntegerType(), **_AIR_COLUMN_TYPES),
)
PASSENGERS_LABELLED = Dataset(
    "passengers_labelled", _PASSENGER_SCHEMA, PASSENGER_HEADERS
)
PASSENGERS_UNLABELLED = Dataset(
    "passengers_unlabelled",
    StructType([field for field in _PASSENGER_SCHEMA if field.name != "survived"]),
    PASSENGER_HEADERS,
)
CSV_LINES = Dataset(
    "csv_lines",
    _build_schema(
        line_id=LongType(),
        file_id=LongType(),
        line_no=IntegerType(),
        line_text=StringType(),
    ),
)
TRAFFIC_CSV_LINES = Dataset("traffic_csv_lines", CSV_LINES.schema)
AIR_CSV_LINES = Dataset("air_csv_lines", CSV_LINES.schema)
PASSENGER_CSV_LINES = Dataset("passenger_csv_lines", CSV_LINES.schema)
