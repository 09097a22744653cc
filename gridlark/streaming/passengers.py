"""Streaming preprocessing of passenger records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlark.plans.passengers.preparation import load_preprocessor
from gridlark.streaming.jobs import StreamJob, append_to_table


def prepare_passengers(passengers: DataFrame, model_dir: str, output: str) -> StreamJob:
    """Append each passenger to ``prepared_passengers``, with features and the saved fills applied."""
    prepared_df = load_preprocessor(passengers.sparkSession, model_dir).transform(
        passengers
    )
    return append_to_table(prepared_df, output, "prepared_passengers")
