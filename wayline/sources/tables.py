"""Reading the raw source tables of one export folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wayline.plans.contracts import SOURCE_TABLES


class Sources:
    """The raw tables of one export folder, read lazily as Parquet.

    ``folder`` holds one ``<table>.parquet`` dataset per table. A table that
    does not exist is reported as absent rather than raising, so the quality
    checks can say which tables are missing.
    """

    def __init__(self, spark: SparkSession, folder: str, tables=SOURCE_TABLES):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.expected = tuple(tables)
        self._frames: dict[str, DataFrame | None] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def get(self, name: str) -> DataFrame | None:
        if name not in self._frames:
            try:
                self._frames[name] = self.spark.read.parquet(self.path(name))
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._frames[name] = None
        return self._frames[name]

    def has(self, name: str) -> bool:
        return self.get(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        frame = self.get(name)
        if frame is None:
            raise KeyError(f"source table {name!r} is absent from {self.folder}")
        return frame

    @cached_property
    def present(self) -> tuple[str, ...]:
        return tuple(t for t in self.expected if self.has(t))

    def replace(self, name: str, frame: DataFrame) -> None:
        """Use ``frame`` in place of a stored table (edited copies, fixtures)."""
        self._frames[name] = frame
        self.__dict__.pop("present", None)


class FrameSources(Sources):
    """Sources given as DataFrames, for tests and for edited copies."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame], tables=SOURCE_TABLES):
        super().__init__(spark, "<frames>", tables)
        self._frames = {t: frames.get(t) for t in self.expected}
        for name, frame in frames.items():
            self._frames[name] = frame

    def get(self, name: str) -> DataFrame | None:
        return self._frames.get(name)
