"""Exact percentiles with bounded memory per task.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
buffer, so a group holding a large share of the rows exhausts a single task.
Here each requested order statistic is found by bracketing instead:

1. one aggregation counts each group's values per bucket of a fixed,
   data-independent scale: equal widths of sign(v) * log(1 + |v|) across the
   whole double range, so heavy tails and any magnitude spread over many
   buckets.  The counts give each group's size, hence the wanted ranks, and
   the bucket holding each rank;
2. only the values inside those buckets are kept (a second and last pass over
   the input) and persisted;
3. each later round splits an open bracket into equal-width buckets and
   counts values per bucket over the kept values, keeping the bucket that
   holds the rank; a bracket whose values are all equal is solved, one with
   few values left is solved by fetching them.

Every bucket map is monotone in the value, so a bucket is a contiguous range
of values and the rank bookkeeping is exact.  The counting is a partial
aggregation (only bucket counts are shuffled) and only histograms and
bounded candidate lists reach the driver.  Percentiles interpolate linearly
between the order statistics at position (n - 1) * q.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKETS = 4096
DEFAULT_FETCH_LIMIT = 50_000
MAX_ROUNDS = 64
# Buckets of the first, fixed scale; sign(v) * log(1 + |v|) of any finite
# double lies within +-STRETCH_LIMIT.
FIRST_BUCKETS = 1 << 16
STRETCH_LIMIT = 710.0


def _stretch(v):
    return F.signum(v) * F.log1p(F.abs(v))


def _first_bucket(v):
    width = 2 * STRETCH_LIMIT / FIRST_BUCKETS
    raw = F.floor((_stretch(v) + F.lit(STRETCH_LIMIT)) / F.lit(width))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(FIRST_BUCKETS - 1)).cast("int")


def _in_bracket(left: DataFrame, right: DataFrame, keys: list[str]):
    """Join condition: same group (NULL keys equal) and value inside the bracket."""
    cond = left["_v"].between(right["_lo"], right["_hi"])
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[f"_b_{k}"])
    return cond


def _ranks(n: int, probs: list[float]) -> list[int]:
    """0-based order statistics needed to interpolate ``probs`` over n values."""
    ranks = set()
    for q in probs:
        pos = (n - 1) * q
        k = int(math.floor(pos))
        ranks.add(k)
        if pos > k and k + 1 < n:
            ranks.add(k + 1)
    return sorted(ranks)


def _assign(g, cells, below, ranks):
    """Brackets (group, lo, hi, below, count, ranks) for the cells that hold
    the ranks; ``cells`` are (bucket, count, min, max), any order."""
    out = []
    seen = below
    pending = sorted(ranks)
    for _b, c, mn, mx in sorted(cells):
        inside = [r for r in pending if r < seen + c]
        if inside:
            out.append((g, mn, mx, seen, c, inside))
            pending = [r for r in pending if r >= seen + c]
        seen += c
        if not pending:
            break
    return out


def exact_percentiles(df: DataFrame, value_col: str, probs: list[float],
                      group_cols: tuple[str, ...] | list[str] = (),
                      buckets: int = DEFAULT_BUCKETS,
                      fetch_limit: int = DEFAULT_FETCH_LIMIT) -> DataFrame:
    """Exact percentiles of ``value_col`` per group, NULL and NaN values ignored.

    Returns one row per group present with at least one value: the group
    columns and one double column ``p<i>`` per entry of ``probs``.
    """
    spark: SparkSession = df.sparkSession
    keys = list(group_cols)
    values = (df.select(*[F.col(k) for k in keys], F.col(value_col).cast("double").alias("_v"))
              .filter(F.col("_v").isNotNull() & ~F.isnan("_v")))
    hist = (values.groupBy(*keys, _first_bucket(F.col("_v")).alias("_bucket"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("_v").alias("mn"), F.max("_v").alias("mx"))
            .collect())
    cells = defaultdict(list)
    for row in hist:
        cells[tuple(row[k] for k in keys)].append((row["_bucket"], row["c"], row["mn"], row["mx"]))
    sizes = {g: sum(c for _b, c, _mn, _mx in cs) for g, cs in cells.items()}
    wanted: dict[tuple, dict[int, float | None]] = {}
    brackets = []
    for g, cs in cells.items():
        ranks = _ranks(sizes[g], probs)
        wanted[g] = {r: None for r in ranks}
        brackets += _assign(g, cs, 0, ranks)
    _solve(spark, values, keys, wanted, dict(enumerate(brackets)), buckets, fetch_limit)

    out = []
    for g, n in sizes.items():
        vals = []
        for q in probs:
            pos = (n - 1) * q
            k = int(math.floor(pos))
            frac = pos - k
            v = wanted[g][k]
            if frac > 0 and k + 1 < n:
                v = v + (wanted[g][k + 1] - v) * frac
            vals.append(float(v))
        out.append(tuple(g) + tuple(vals))
    fields = [f for f in df.select(*keys).schema.fields] if keys else []
    schema = T.StructType(fields + [T.StructField(f"p{i}", T.DoubleType()) for i in range(len(probs))])
    return spark.createDataFrame(out, schema)


def _solve(spark, values, keys, wanted, brackets, buckets, fetch_limit):
    """Refine brackets until every wanted rank is solved.

    Before the first refinement only the values inside the open brackets are
    kept and persisted (one pass over the input); all later rounds read them.
    """
    source, narrowed = values, None
    rounds = 0
    try:
        while brackets:
            rounds += 1
            # Brackets whose values are all equal are solved without a pass.
            open_ = {}
            for bid, (g, lo, hi, below, n, ranks) in brackets.items():
                if lo == hi:
                    for r in ranks:
                        wanted[g][r] = lo
                else:
                    open_[bid] = (g, lo, hi, below, n, ranks)
            if not open_:
                return
            if narrowed is None:
                frame = _bracket_frame(spark, keys, open_, source)
                narrowed = (source.join(frame, _in_bracket(source, frame, keys))
                            .select(*[source[k] for k in keys], source["_v"])
                            .persist(StorageLevel.MEMORY_AND_DISK))
                source = narrowed
            fetch = {b: v for b, v in open_.items() if v[4] <= fetch_limit or rounds > MAX_ROUNDS}
            split = {b: v for b, v in open_.items() if b not in fetch}
            if fetch:
                _fetch_values(spark, source, keys, wanted, fetch)
            if not split:
                return
            brackets = dict(enumerate(_split(spark, source, keys, split, buckets)))
    finally:
        if narrowed is not None:
            narrowed.unpersist()


def _bracket_frame(spark, keys, brackets, values):
    fields = [T.StructField(f"_b_{f.name}", f.dataType) for f in values.select(*keys).schema.fields]
    schema = T.StructType(fields + [T.StructField("_bid", T.LongType()),
                                    T.StructField("_lo", T.DoubleType()),
                                    T.StructField("_hi", T.DoubleType())])
    rows = [tuple(g) + (bid, float(lo), float(hi)) for bid, (g, lo, hi, *_rest) in brackets.items()]
    return F.broadcast(spark.createDataFrame(rows, schema))


def _fetch_values(spark, values, keys, wanted, brackets):
    frame = _bracket_frame(spark, keys, brackets, values)
    joined = values.join(frame, _in_bracket(values, frame, keys))
    per_bracket = defaultdict(list)
    for row in joined.select("_bid", "_v").collect():
        per_bracket[row["_bid"]].append(row["_v"])
    for bid, (g, _lo, _hi, below, _n, ranks) in brackets.items():
        vals = sorted(per_bracket[bid])
        for r in ranks:
            wanted[g][r] = vals[r - below]


def _split(spark, values, keys, brackets, buckets):
    frame = _bracket_frame(spark, keys, brackets, values)
    width = (frame["_hi"] - frame["_lo"]) / F.lit(float(buckets))
    bucket = F.least(F.floor((values["_v"] - frame["_lo"]) / width), F.lit(buckets - 1)).cast("int")
    joined = values.join(frame, _in_bracket(values, frame, keys))
    hist = (joined.groupBy("_bid", bucket.alias("_bucket"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("_v").alias("mn"), F.max("_v").alias("mx"))
            .collect())
    per_bracket = defaultdict(list)
    for row in hist:
        per_bracket[row["_bid"]].append((row["_bucket"], row["c"], row["mn"], row["mx"]))
    nxt = []
    for bid, (g, _lo, _hi, below, _n, ranks) in brackets.items():
        nxt += _assign(g, per_bracket[bid], below, ranks)
    return nxt


# Values whose logarithms to base 2 agree to this fraction share a bucket.
MEDIAN_BUCKETS = 64


def group_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and the exact ``median`` of its positive values, for any number of groups.

    Equal values are counted first.  A histogram of a group tells which bucket holds its middle, and only
    that bucket's values are put in order, so a group with very many values is never sorted in one
    task.
    """
    bucket = F.coalesce(F.floor(F.log2(value) * MEDIAN_BUCKETS), F.lit(-(1 << 20)).cast("long"))
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_bucket", bucket)
    whole = Window.partitionBy(key)
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The two middle ranks, from 0; they are equal if the number of values is odd.
    middle = (counts.groupBy(key, "_bucket").agg(F.sum("_n").alias("_n"))
              .select(key, "_bucket", "_n", before.alias("_before"), F.sum("_n").over(whole).alias("_all"))
              .selectExpr(f"`{key}`", "_bucket", "_n", "_before", "(_all - 1) div 2 as _low", "_all div 2 as _high")
              .filter("_before <= _high and _before + _n > _low").drop("_n"))
    inside = Window.partitionBy(key, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_before") + F.sum("_n").over(inside)
    placed = counts.join(middle, [key, "_bucket"]).withColumn("_end", end)

    def at(rank: str):
        return F.max(F.when((F.col("_end") > F.col(rank)) & (F.col("_end") - F.col("_n") <= F.col(rank)), F.col(value)))

    return placed.groupBy(key).agg(((at("_low") + at("_high")) / 2).alias("median"))
