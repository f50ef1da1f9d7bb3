"""Display labels: recoding stored values through the label dictionary.

The dictionary is a small fixed table (dimension, stored_value,
display_label).  Lookups are left joins against one dimension of it; the
dictionary side is broadcast after its size is checked, so the order lines are
never shuffled for a relabelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dictionary slice that is shipped to every executor.
BROADCAST_LIMIT_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_LIMIT_ROWS) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows.

    Larger inputs are returned unchanged and left to adaptive execution,
    which picks a shuffle join with skew splitting.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def label_slice(dictionary: DataFrame, dimension: str) -> DataFrame:
    """stored_value → display_label of one dimension, one row per stored value."""
    return (dictionary.filter(F.col("dimension") == dimension)
            .groupBy("stored_value").agg(F.min("display_label").alias("display_label")))


def stored_slice(dictionary: DataFrame, dimension: str) -> DataFrame:
    """display_label → stored_value of one dimension, one row per label."""
    return (dictionary.filter(F.col("dimension") == dimension)
            .groupBy("display_label").agg(F.min("stored_value").alias("stored_value")))


def relabel(df: DataFrame, column: str, dictionary: DataFrame, dimension: str,
            output: str | None = None) -> DataFrame:
    """Replace ``column`` (or add ``output``) with its display label.

    Values without a dictionary row, NULL included, are kept unchanged.
    """
    alias = f"_lbl_{column}"
    lookup = bounded_broadcast(label_slice(dictionary, dimension)).select(
        F.col("stored_value").alias(f"{alias}_key"), F.col("display_label").alias(alias))
    joined = df.join(lookup, df[column] == lookup[f"{alias}_key"], "left")
    target = output or column
    return joined.withColumn(target, F.coalesce(F.col(alias), F.col(column))).drop(alias, f"{alias}_key")


def resolve_labels(dictionary: DataFrame, dimension: str, labels: list[str]) -> list[str]:
    """Stored values for display labels; an unknown label is used as is.

    Only the few labels a caller passes are resolved, so the result is
    small by construction.
    """
    if not labels:
        return []
    found = {r["display_label"]: r["stored_value"] for r in
             stored_slice(dictionary, dimension).filter(F.col("display_label").isin(*labels)).collect()}
    return [found.get(label, label) for label in labels]
