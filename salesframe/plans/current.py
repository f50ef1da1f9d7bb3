"""Batch application of the change feed: current lines, quarantine, gated refresh.

Applying the feed is deterministic and idempotent (see
:mod:`salesframe.operators.changes`), so a rerun after a stop rewrites the same
tables: no change is lost or applied twice.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from salesframe.operators import changes, quality
from salesframe.sources import versions
from salesframe.sources.tables import delete_own_path

log = logging.getLogger(__name__)

CURRENT_TABLE = "current_lines"
QUARANTINE_TABLE = "quarantined_changes"


def apply_change_feed(spark: SparkSession, base_lines: DataFrame, feed: DataFrame,
                      out_dir: str) -> DataFrame:
    """Write the current lines (one per row_id) and the quarantined changes
    under ``out_dir``; returns the stored current lines."""
    classified = changes.classify_changes(feed)
    changes.quarantined_changes(classified).write.mode("overwrite").parquet(
        os.path.join(out_dir, QUARANTINE_TABLE))
    current = changes.current_lines(base_lines, feed)
    path = os.path.join(out_dir, CURRENT_TABLE)
    # Unchanged lines keep the order of the extract, so files of an ordered one have tight row_id statistics.
    folder = versions.stage(current, path)
    versions.publish(spark, path, folder)
    return spark.read.parquet(folder)


def quarantine_table(spark: SparkSession, feed: DataFrame, out_dir: str) -> DataFrame:
    """Write the changes that cannot be applied to their own table; returns it."""
    path = os.path.join(out_dir, QUARANTINE_TABLE)
    changes.quarantined_changes(changes.classify_changes(feed)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def incremental_refresh(spark: SparkSession, base_lines: DataFrame, feed: DataFrame, out_dir: str,
                        min_rows: int = quality.DEFAULT_MIN_ROWS,
                        raise_on_failure: bool = True) -> DataFrame:
    """Apply the feed, check the current lines, publish them only if every
    check passes; returns the quality report.

    The current lines are written once, as a version that readers see after the checks.  A failed
    check leaves the published table as it was, removes the new version and raises
    :class:`salesframe.operators.quality.QualityGateError` naming the checks;
    with ``raise_on_failure=False`` the failure is logged instead and the
    report (``passed`` false) is returned.
    """
    path = os.path.join(out_dir, CURRENT_TABLE)
    staging = versions.stage(changes.current_lines(base_lines, feed), path)
    staged = spark.read.parquet(staging)
    report = quality.quality_report(staged, min_rows).cache()
    rows = report.collect()
    try:
        quality.gate(report)
        versions.publish(spark, path, staging)
    except quality.QualityGateError as err:
        delete_own_path(spark, staging)
        if raise_on_failure:
            raise
        log.error("incremental refresh not published: %s", err)
    finally:
        report.unpersist()
    return spark.createDataFrame(rows, report.schema)
