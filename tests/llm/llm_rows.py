"""Small documents built inside the tests; all of them are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Nulls, empty and blank texts, repeated rows, and a very long text.
ODD = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \n\t ", "en", "a", 4),
    (4, "one two three", "en", None, 13),
    (4, "one two three", "en", None, 13),
    (5, "12 34 !?", None, "b", 8),
    (6, "long " * 50_000, "en", "b", 250_000),
    (None, "no id but a text", "en", "b", 16),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text[, lang[, source]])."""
    full = [(r[0], r[1], *(r[2:] + (None, None))[:2], None if r[1] is None else len(r[1])) if len(r) < 5 else r
            for r in rows]
    return spark.createDataFrame(full, SCHEMA)
