"""A table that a stream keeps as a snapshot and a log of the batches not yet folded into it."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.sources import versions
from salesframe.sources.tables import delete_own_path, path_exists

LOG = "_log"


class LoggedTable:
    """``merge`` turns a snapshot and the rows of later batches into a new snapshot.

    Snapshots are cut into folders by those of the columns ``partition_by`` that they have.

    The log of batches lies within the version of the snapshot that it continues, so both are
    replaced in one step.  A batch that runs again overwrites its own part of the log.
    Only batches that a stream has committed may be folded: then a restarted stream never runs one again
    whose rows are in the snapshot already.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame, DataFrame], DataFrame], partition_by: tuple[str, ...] = ()):
        self.spark, self.path, self.merge, self.partition_by = spark, path, merge, partition_by
        self._written: list[str] = []

    @property
    def folder(self) -> str | None:
        return versions.published_folder(self.spark, self.path)

    def replace(self, snapshot: DataFrame) -> None:
        partition_by = tuple(c for c in self.partition_by if c in snapshot.columns)
        versions.publish(self.spark, self.path, versions.stage(snapshot, self.path, partition_by))

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Log what a batch adds; returns the stored rows."""
        path = os.path.join(self.folder, LOG, f"batch={batch_id}")
        rows.write.mode("overwrite").parquet(path)
        self._written.append(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def snapshot(self) -> DataFrame:
        return self.spark.read.parquet(self.folder)

    def logged(self, before: int | None = None) -> DataFrame | None:
        """Rows of the logged batches, or only of those below ``before``; None without any."""
        log = os.path.join(self.folder, LOG)
        if not path_exists(self.spark, log):
            return None
        schema = T.StructType([*self.snapshot().schema.fields, T.StructField("batch", T.IntegerType())])
        rows = self.spark.read.schema(schema).option("basePath", log).parquet(log)
        return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")

    def rows(self, before: int | None = None) -> DataFrame:
        """The snapshot's rows and the logged ones, not merged."""
        logged = self.logged(before)
        return self.snapshot() if logged is None else self.snapshot().unionByName(logged)

    def fold(self, share: float = 0.0, before: int | None = None) -> int:
        """Fold the batches below ``before`` if they have more than ``share`` of the snapshot's rows.

        Returns the number of rows folded.  The batches that this object logged are removed at once, those of an
        earlier run when their version's folder is written again.
        """
        logged = self.logged(before)
        n = 0 if logged is None else logged.count()
        if n == 0 or n <= share * self.snapshot().count():
            return 0
        self.replace(self.merge(self.snapshot(), logged))
        while self._written:
            delete_own_path(self.spark, self._written.pop())
        return n
