"""Quality rules as a ledger: every rule is evaluated once and kept as one bit.

``ledger`` stores each document's measurements and the bits of the rules it fails.
A policy is a set of rules; applying one, comparing versions, or asking what a rule
costs then needs no text, only bit operations on the stored numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from salesframe.llm.text import WORD_CHAR, words

WINDOW = 5

# Rules in bit order.  Each is a condition on the measurements that a bad text meets.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}
BASE_RULES = ("few_words", "repeated_words")

# What each version of the policy rejects.
POLICIES = {
    1: BASE_RULES,
    2: (*BASE_RULES, "symbols", "repeated_lines"),
    3: tuple(RULES),
}
CURRENT_POLICY = 3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def mask(rules) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in rules)


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(tokens: Column, width: int = WINDOW) -> Column:
    """Words covered by ``width``-word windows that occur more than once in the text.

    The windows' hashes are compared inside the row.  Only if some repeat are they
    sorted; equal neighbours then give the start positions, and each covers the
    words up to the next start, ``width`` at most.
    """

    def covered(sorted_windows: Column) -> Column:
        def repeats(x: Column, i: Column) -> Column:
            return (F.get(sorted_windows, i - 1)["h"].eqNullSafe(x["h"])
                    | F.get(sorted_windows, i + 1)["h"].eqNullSafe(x["h"]))

        starts = F.array_sort(F.transform(F.filter(sorted_windows, repeats), lambda x: x["i"]))
        return _with(starts, lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - x, F.lit(width)))),
            F.lit(0), lambda total, x: total + x))

    def count(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_with(pairs, covered))

    windows = F.transform(F.sequence(F.lit(0), F.size(tokens) - width),
                          lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(width)]))
    return F.when(F.size(tokens) <= width, 0).otherwise(_with(windows, count)).cast("long")


def ledger(docs: DataFrame) -> DataFrame:
    """Add the measurements and ``failed_rules``, the bits of the failed rules.

    ``docs`` has ``text``; other columns are kept, and columns that bear the name of a
    measurement are replaced.  A null or empty text has no words and fails
    ``few_words``.  Repeated rows are measured alike; an empty table stays empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = (
        docs.drop(*MEASURES, "failed_rules")
        .withColumn("_words", words(F.col("text")))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR)))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")),
            "n_lines": F.size("_lines").cast("long"),
            "n_capitals": (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long"),
        })
        .drop("_words", "_lines")
    )
    bits = F.lit(0).cast("long")
    for place, rule in enumerate(RULES.values()):
        bits = bits + F.when(F.expr(rule), 1 << place).otherwise(0)
    return measured.withColumn("failed_rules", bits)


def apply_policy(measured: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Add ``base_failed`` and ``kept`` under a policy version to a ledger."""
    failed = F.col("failed_rules")
    return measured.withColumns({
        "base_failed": failed.bitwiseAND(F.lit(mask(BASE_RULES))) != 0,
        "kept": failed.bitwiseAND(F.lit(mask(POLICIES[version]) | mask(BASE_RULES))) == 0,
    })


def ablations(measured: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents failing it, and documents that only it rejects.

    The ledger is first counted by its bits, so at most one row for each combination of rules
    goes on.  ``measured`` may be such counts already (``failed_rules``, ``count``).
    """
    documents = F.sum("count") if "count" in measured.columns else F.count(F.lit(1))
    rules = [name for name in RULES if name in POLICIES[version]]
    counts = measured.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(rules))).alias("bits")).agg(documents.alias("count"))
    rule = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(mask([n])).cast("long").alias("bit")) for n in rules]))
    return (
        counts.withColumn("_rule", rule)
        .groupBy("_rule.rule")
        .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("_rule.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
             F.sum(F.when(F.col("bits") == F.col("_rule.bit"), F.col("count")).otherwise(0)).alias("n_only"))
    )
