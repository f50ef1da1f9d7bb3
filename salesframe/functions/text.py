"""Text vectors for similarity search: hashed word and character-trigram counts.

Features are built with Spark's array functions and hashed with
``xxhash64``; counting and normalisation are aggregations and array
functions, so the whole embedding runs in the JVM.  The vectors match
spelling, not meaning: two texts are close when they share words and
fragments of words, in any language or script.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_DIMENSIONS = 256


def normalized_text(text: Column) -> Column:
    """Lower-cased text with every run of non-letters/digits turned into one blank."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))


def text_features(text: Column) -> Column:
    """Words (prefixed ``w:``) and boundary-marked character trigrams of words."""
    words = F.filter(F.split(normalized_text(text), " "), lambda w: w != "")
    marked = F.transform(words, lambda w: F.concat(F.lit("#"), w, F.lit("#")))
    grams = F.flatten(F.transform(marked, lambda m: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(m) - 2, F.lit(1))),
        lambda i: F.substring(m, i, 3))))
    return F.concat(F.transform(words, lambda w: F.concat(F.lit("w:"), w)), grams)


def hashed_indices(text: Column, dimensions: int = DEFAULT_DIMENSIONS) -> Column:
    """Feature hashes folded into ``[0, dimensions)``, one per feature."""
    return F.transform(text_features(text), lambda f: F.pmod(F.xxhash64(f), F.lit(dimensions)))


def with_embedding(df: DataFrame, text: str, key: str, output: str = "embedding",
                   dimensions: int = DEFAULT_DIMENSIONS) -> DataFrame:
    """``df`` plus a unit-length vector (array<float>) of column ``text``.

    ``key`` must identify rows.  Feature hashes are exploded and counted per
    (key, index) with partial aggregation, folded back into one sparse map
    per key (at most ``dimensions`` entries) and expanded to a dense unit
    vector with array functions; a text without words gets all zeros.
    """
    feats = df.select(key, F.explode(hashed_indices(F.col(text), dimensions)).alias("_i"))
    counts = feats.groupBy(key, "_i").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    sparse = counts.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("_i", "_n"))).alias("_m"),
        F.sqrt(F.sum(F.col("_n") * F.col("_n"))).alias("_norm"))
    unit = F.transform(F.sequence(F.lit(0), F.lit(dimensions - 1)), lambda i: (
        F.coalesce(F.try_element_at(F.col("_m"), i.cast("bigint")), F.lit(0.0)) / F.col("_norm")
    ).cast("float"))
    vectors = sparse.select(key, unit.alias(output))
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dimensions)
    return (df.join(vectors, key, "left")
            .withColumn(output, F.coalesce(F.col(output), zeros)))
