"""Base classes for this library's ``pyspark.ml`` pipeline stages."""

from __future__ import annotations

from abc import abstractmethod
from typing import Any

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame


def param(name: str, doc: str) -> Param:
    """Declare a stage parameter. Its value must be JSON-serializable."""
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that keeps all its state in parameters, so that it is persisted with its ``Pipeline``."""

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)

    def get(self, name: str) -> Any:
        """Return the value of a parameter, or its default."""
        return self.getOrDefault(name)


class ColumnStage(Stage, Transformer):
    """A stage that derives columns row by row, so it works on both batch and streaming DataFrames.

    Subclass it to add a custom step to a ``Pipeline``.
    """

    @abstractmethod
    def columns(self) -> dict[str, Column]:
        """Return the derived column expressions, keyed by column name."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(self.columns())
