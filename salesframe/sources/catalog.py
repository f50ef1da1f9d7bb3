"""Publishing tables: Parquet files, catalog tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from salesframe.sources import versions


def replace_catalog_table(df: DataFrame, name: str, path: str,
                          partition_by: tuple[str, ...] = ()) -> None:
    """Replace the table stored at ``path`` and the catalog table ``name`` over it.

    A table without partitions switches to a new version once that is complete.  A partitioned one
    is overwritten in place, as the catalog keeps the place of each partition.
    """
    if not partition_by:
        folder = stage_catalog_table(df, name, path)
        return publish_catalog_table(df.sparkSession, name, path, folder)
    (df.write.mode("overwrite").format("parquet").option("path", path).partitionBy(*partition_by).saveAsTable(name))


def stage_catalog_table(df: DataFrame, name: str, path: str) -> str:
    """Write the next version of a catalog table without showing it; returns its folder."""
    spark = df.sparkSession
    current = versions.published_folder(spark, path)
    if current and spark.catalog.tableExists(name):
        # A run that stopped between its last two steps left the catalog at the version now to be replaced.
        _point_to(spark, name, current)
    return versions.stage(df, path)


def publish_catalog_table(spark: SparkSession, name: str, path: str, folder: str) -> None:
    """Show a staged version to those who read the stored table or the catalog's."""
    versions.publish(spark, path, folder)
    _point_to(spark, name, folder)


def _point_to(spark: SparkSession, name: str, folder: str) -> None:
    """Let the catalog table ``name`` read the files in ``folder``."""
    columns = spark.read.parquet(folder).schema
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == columns:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            return spark.catalog.refreshTable(name)
        # The catalog forgets the table; its files stay.
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=folder, source="parquet", schema=columns)


def replace_bucketed_table(df: DataFrame, name: str, path: str, key: str, buckets: int,
                           files: int = 4) -> None:
    """Replace ``name`` as a table bucketed and sorted on ``key``.

    Two tables bucketed the same way on the join key join without an
    exchange.  Rows are first brought together by bucket and part, so a bucket has at
    most ``files`` files however many tasks write, and a common key is written by
    several tasks.
    """
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    part = F.pmod(F.xxhash64(*df.columns), F.lit(files))
    (df.repartition(buckets * files, bucket, part).write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))


def register_view(spark: SparkSession, name: str, df: DataFrame, shared: bool = False) -> None:
    """Expose ``df`` to SQL under ``name``.

    A session view by default; with ``shared`` a global view, visible to
    every session of the application as ``global_temp.<name>``.
    """
    if shared:
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createOrReplaceTempView(name)
