"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words.  A document's expected number of
copies is its source's target over its source's size; walking through the source,
the expected copies are summed up from one random offset, and the document is
emitted once for every whole number that its own step crosses.  The walk goes from
short to long documents, so that the words taken follow the target closely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from salesframe.functions.labels import bounded_broadcast
from salesframe.llm.text import cut_lineage, n_words

SOURCE_WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2.0
# Size classes per doubling of the document size.
CLASSES_PER_DOUBLING = 8

_GROUP = ["_source", "_class", "_part"]


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, share=SHARE, most=MOST_COPIES) -> DataFrame:
    """Targets for ``(_source, source_size)``, one row per source.

    The sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  A target stops at ``most`` times its source's size and
    the excess goes to the others by weight.  The common words per unit of weight is
    the largest level that is reached when the sources that fill up first are set
    aside one after the other, so one pass over the sorted sources settles it.
    """
    in_order = Window.orderBy(F.col("_source").asc_nulls_last())
    fullest = Window.orderBy("_full_at", "_rank")
    everything = Window.partitionBy()
    weight = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.withColumn("_rank", F.row_number().over(in_order))
        .withColumn("_weight", F.element_at(weight, ((F.col("_rank") - 1) % len(weights) + 1).cast("int")))
        .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_set_aside", F.coalesce(
            F.sum("_limit").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_open_weight", F.sum("_weight").over(fullest.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_all", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_level", F.max((F.col("_all") - F.col("_set_aside")) / F.col("_open_weight")).over(everything))
        .select("_source", "source_size",
                F.least(F.col("_limit"), F.col("_level") * F.col("_weight")).alias("target"))
    )


def mix(docs: DataFrame, weights=SOURCE_WEIGHTS, share=SHARE, most=MOST_COPIES, seed: int = 7) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to documents.

    ``docs`` has ``doc_id``, ``text`` and ``source``; its other columns are kept, and
    columns that bear one of the added names are replaced.  A null text has size 0, null is
    a source of its own, repeated rows count as documents of their own, and an empty
    table gives an empty result.  No document gets more than ``most`` copies, rounded up.  The result
    depends on the rows and ``seed`` only, not on their order or partitions.

    A source is cut into size classes and hashed parts, whose number follows the
    table's size, so that no task ranks a whole source; the expected copies before each
    group come from the groups' row counts.
    """
    docs = docs.drop("source_size", "target", "copies", "taken")
    parts = max(1, int(docs.count() ** 0.5 / 50))
    keyed = docs.withColumns({
        "size": n_words(F.col("text")),
        "_source": F.col("source"),
        "_key": F.xxhash64(F.lit(seed), F.col("doc_id")),
    }).withColumns({
        "_class": F.floor(F.log2(F.col("size") + 1.0) * CLASSES_PER_DOUBLING).cast("int"),
        "_part": F.pmod(F.col("_key"), F.lit(parts)).cast("int"),
    })
    groups = cut_lineage(keyed.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_words")))
    targets = source_targets(groups.groupBy("_source").agg(F.sum("_words").alias("source_size")), weights, share, most)
    before = Window.partitionBy("_source").orderBy("_class", "_part").rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        groups.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .join(targets.withColumnRenamed("_source", "_target_source"),
              F.col("_source").eqNullSafe(F.col("_target_source")))
        .select(*[F.col(c).alias(f"{c}_of") for c in _GROUP], "_before", "source_size", "target",
                F.when(F.col("source_size") > 0,
                       F.least(F.lit(float(most)), F.col("target") / F.col("source_size")))
                .otherwise(0.0).alias("_rate"))
    )
    same_group = F.lit(True)
    for c in _GROUP:
        same_group = same_group & F.col(c).eqNullSafe(F.col(f"{c}_of"))
    within = Window.partitionBy(*_GROUP).orderBy("size", "_key", F.xxhash64("text"))
    offset = (F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), F.col("_source")), F.lit(1 << 30)) + 0.5) / (1 << 30)
    # Whole copies that everyone in the source gets are set apart, so that only the
    # fraction is summed up and rounding can't add a copy.
    whole, part = F.floor(F.col("_rate")), F.col("_rate") - F.floor(F.col("_rate"))
    crossed = F.floor(part * F.col("_at") + offset) - F.floor(part * (F.col("_at") - 1) + offset)
    return (
        keyed.join(bounded_broadcast(steps), same_group)
        .withColumn("_at", F.col("_before") + F.row_number().over(within))
        .withColumn("copies", (whole + crossed).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("_source", "_key", "_class", "_part", *[f"{c}_of" for c in _GROUP], "_before", "_rate", "_at")
    )


def emit_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes of a document."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy")
