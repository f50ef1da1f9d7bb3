"""Stored tables that are replaced by switching versions.

A table's folder holds two version folders.  A new version is written to the one that isn't published,
and counts once a marker file says so, which is a single step of the file system.  So readers find
the last complete version whenever a writer stops, data is written once, and at most two copies are kept.
A query that began on the old version can finish unless the table is replaced twice meanwhile.
One writer at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salesframe.sources.tables import path_exists

FOLDERS = ("a", "b")
MARKER = "_published_"


def _published(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the newest published version; 0 and None without one."""
    jvm = spark.sparkContext._jvm
    newest: tuple[int, str | None] = (0, None)
    for folder in (os.path.join(path, name) for name in FOLDERS):
        hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
            name = status.getPath().getName()
            if name.startswith(MARKER):
                newest = max(newest, (int(name[len(MARKER):]), folder))
    return newest


def published_folder(spark: SparkSession, path: str) -> str | None:
    """Where the files of the stored table at ``path`` are; None if there is none.

    A plain folder of Parquet files, without versions, is a table too.
    """
    folder = _published(spark, path)[1]
    return folder or (path if path_exists(spark, os.path.join(path, "_SUCCESS")) else None)


def stage(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version of the table at ``path``; returns its folder, which readers don't see yet."""
    current = _published(df.sparkSession, path)[1]
    folder = next(f for f in (os.path.join(path, name) for name in FOLDERS) if f != current)
    df.write.mode("overwrite").parquet(folder, partitionBy=list(partition_by) or None)
    return folder


def publish(spark: SparkSession, path: str, folder: str) -> None:
    """Make a staged version the one that readers find."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f"{MARKER}{_published(spark, path)[0] + 1}"))
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
