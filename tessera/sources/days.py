"""A stored table whose days are replaced as wholes while others read it.

Every write goes to a folder of its own.  A version file then names, for each day, the folder that
holds its rows, and the loads that the table contains.  It appears in one step, so a reader sees a day
as it was or as it is, never a part of it, and a day can also end up with no rows at all.  Files that
a version names are never changed; one job at a time may write.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = "days MAP<STRING, BIGINT>, loads ARRAY<STRING>"


class DayTable:
    """Rows by day under ``root``.  ``schema`` has all columns; ``day`` names the date that parts them."""

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType, day: str = "trade_dt"):
        self.spark, self.root, self.day = spark, root.rstrip("/"), day
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.version, self.folders, self.loads = 0, {}, []
        self._open()

    def _open(self) -> None:
        try:
            names = (self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{self.root}/versions")
                     .select(F.regexp_extract("path", "/version=([0-9]+)/[^/]*$", 1).cast("long").alias("version")))
            self.version = names.agg(F.max("version")).first()[0] or 0
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        if self.version:
            row = self.spark.read.schema(_VERSION).json(f"{self.root}/versions/version={self.version}").first()
            self.folders = {dt.date.fromisoformat(d): n for d, n in (row["days"] or {}).items()}
            self.loads = list(row["loads"] or [])

    @property
    def days(self) -> list[dt.date]:
        """The days that have rows."""
        return sorted(self.folders)

    def paths(self, days: Iterable[dt.date] | None = None) -> list[str]:
        """The folders of the chosen days that have rows."""
        chosen = self.folders if days is None else sorted(set(days) & self.folders.keys())
        return [f"{self.root}/data/write={self.folders[d]}/{self.day}={d}" for d in chosen]

    def read(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        """The rows of all days or the chosen ones, as of the version that this object has opened or written."""
        paths = self.paths(days)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        files = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/data").parquet(*paths)
        return files.select(*self.schema.names)

    def replace(self, rows: DataFrame, days: Iterable[dt.date] | None = None, part: Column | None = None,
                loads: Iterable[str] = ()) -> None:
        """Put ``rows`` in place of the given days, or of all days; a day without rows goes.

        ``rows`` may read this table and must hold no other days.  ``part`` gives each of its values files of
        their own within a day.  ``loads`` are noted as contained from now on.
        """
        number = self.version + 1
        out = f"{self.root}/data/write={number}"
        # no version names what a run that failed has left here
        (rows.select(*self.schema.names, (F.lit("all") if part is None else part.cast("string")).alias("part"))
         .write.mode("overwrite").partitionBy(self.day, "part").parquet(out))
        written = {r[0] for r in self.spark.read.schema(self.schema).parquet(out).select(self.day).distinct().collect()}
        kept = {} if days is None else {d: n for d, n in self.folders.items() if d not in set(days)}
        if written & kept.keys():
            raise ValueError(f"rows of days that are not to be replaced: {sorted(written & kept.keys())}")
        self._publish(number, kept | dict.fromkeys(written, number), [*self.loads, *loads])

    def _publish(self, number: int, folders: dict[dt.date, int], loads: list[str]) -> None:
        row = ({d.isoformat(): n for d, n in folders.items()}, loads)
        self.spark.createDataFrame([row], _VERSION).coalesce(1).write.json(f"{self.root}/versions/version={number}")
        self.version, self.folders, self.loads = number, folders, loads

    def files(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        """``<day>, path, length`` of every data file of the days."""
        paths = self.paths(days)
        if not paths:
            return self.spark.createDataFrame([], f"{self.day} DATE, path STRING, length BIGINT")
        found = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(paths)
        return found.select(F.regexp_extract("path", f"/{self.day}=([^/]*)/", 1).cast("date").alias(self.day), "path", "length")
