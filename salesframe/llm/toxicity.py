"""Toxic passages in texts, and how likely each document is to be toxic.

Words score by the log-odds of occurring in toxic rather than clean documents.  One linear scan finds every
passage that scores higher than any stretch it overlaps.  Long clean texts
hold such passages by chance too, so a passage counts by how rarely chance gives one as high.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

# The model learns from so many toxic and as many clean documents at most, those whose hashes are the smallest.
SAMPLE_DOCUMENTS = 100_000
# One in so many of them is kept to calibrate with.
CALIBRATION = 4
BUCKET_BITS = 20
PREFIXES = (3, 4, 5, 6, 8, 10)
# Strength of the Dirichlet prior: a longer beginning counts as if it had been seen so often
# with the toxic share of the next shorter one.
PRIOR = 5.0
# What each word costs a passage, so that passages end where their evidence does.
COST = 0.3
# A passage is significant if chance gives fewer than so many of its score in a text of this length.
MOST_BY_CHANCE = 0.05
CACHE_WORDS = 1_000_000

PASSAGES = "n_words long, passages array<struct<start: long, length: long, score: double>>"


def _buckets(word: str) -> list[int]:
    """Hashed beginnings of a word's letters, then the whole word; none if it has no letter."""
    letters = word if word.isalpha() else "".join(filter(str.isalpha, word))
    if not letters:
        return []
    return [crc32(letters[:n].encode()) & (1 << BUCKET_BITS) - 1 for n in PREFIXES if n < len(letters)] + [
        crc32(b"=" + letters.encode()) & (1 << BUCKET_BITS) - 1]


@dataclass(frozen=True)
class WordOdds:
    """Occurrences of hashed beginnings in toxic and in all documents, and the overall toxic share."""

    toxic: np.ndarray
    seen: np.ndarray
    share: float

    def score(self, word: str) -> float:
        """Log-odds of toxic against clean; each beginning's share is shrunk towards the shorter one's."""
        share = self.share
        for at in _buckets(word):
            seen = float(self.seen[at])
            if not seen:
                break
            share = (float(self.toxic[at]) + PRIOR * share) / (seen + PRIOR)
        return math.log(share / (1 - share)) - math.log(self.share / (1 - self.share))


class Scores(dict):
    """What each word adds to a passage, remembered."""

    def __init__(self, odds: WordOdds):
        self.odds = odds

    def __missing__(self, word: str) -> float:
        self[word] = found = self.odds.score(word) - COST
        return found


def best_passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal scoring passage as start, length and score, in order.

    The highest passage counts, then the highest to its left and right, and so on.  Neighbouring words of the
    same sign are taken together.  A found passage is joined to an earlier one if both together
    score more than each alone; each remembers the next earlier one that begins lower, so the scan is linear.
    """
    positive = scores > 0
    if not positive.any():
        return []
    edges = np.flatnonzero(np.diff(np.concatenate([[False], positive, [False]])))
    total = np.concatenate([[0.0], np.cumsum(scores)])
    # Start, end, sum before and up to the end, and the place of the next earlier one that begins lower.
    found: list[tuple[int, int, float, float, int]] = []
    for start, end in edges.reshape(-1, 2).tolist():
        low, high = float(total[start]), float(total[end])
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                break
            start, low = found[at][0], found[at][2]
            del found[at:]
            at -= 1
        found.append((start, end, low, high, at))
    return [(start, end - start, high - low) for start, end, low, high, _ in found]


@dataclass(frozen=True)
class Model:
    """Word odds, the extreme-value law of clean texts, and the step from evidence to probability."""

    odds: WordOdds
    decay: float
    log_rate: float
    intercept: float
    slope: float

    def evidence(self, n_words: int, scores: np.ndarray) -> float:
        """Sum over significant passages of minus the log of how many chance gives; the best one's if none is.

        Large sums are compressed, since more of the same adds little certainty.
        """
        by_chance = self.log_rate + math.log(max(n_words, 1)) - self.decay * (scores if len(scores) else np.zeros(1))
        significant = by_chance < math.log(MOST_BY_CHANCE)
        return math.asinh(-float(by_chance[significant].sum() if significant.any() else by_chance.min()))

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.intercept + self.slope * evidence))))


def passages(text: Column, odds: WordOdds) -> Column:
    """Number of words and maximal scoring passages of each text; no words for null."""

    @pandas_udf(PASSAGES)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Scores(odds)
        for texts in batches:
            rows = []
            for text in texts:
                words = (text or "").lower().split()
                found = best_passages(np.fromiter(map(known.__getitem__, words), dtype=np.float64, count=len(words)))
                rows.append((len(words), [{"start": s, "length": n, "score": x} for s, n, x in found]))
                if len(known) > CACHE_WORDS:
                    known.clear()
            yield pd.DataFrame(rows, columns=["n_words", "passages"])

    return find(text)


def count_words(labelled: DataFrame) -> WordOdds:
    """Count the words of ``text`` by ``toxic``; the driver receives two numbers a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(*(column.to_pylist() for column in batch.columns)):
                words[toxic].update(text.lower().split())
        sums = np.zeros((2, 1 << BUCKET_BITS))
        total = [0, 0]
        for toxic in (0, 1):
            for word, n in words[toxic].items():
                if buckets := _buckets(word):
                    total[toxic] += n
                    for at in buckets:
                        sums[toxic, at] += n
        at = np.flatnonzero(sums.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(sums[1, at], total[1])),
                                          pa.array(np.append(sums.sum(axis=0)[at], sum(total)))], ["at", "toxic", "seen"])

    sums = (labelled.where("text is not null").select("text", F.col("toxic").cast("int"))
            .mapInArrow(count, "at long, toxic double, seen double")
            .groupBy("at").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")).toArrow())
    # The last place of each table, at -1, holds the total.
    tables = np.zeros((2, (1 << BUCKET_BITS) + 1), dtype=np.float32)
    for table, name in zip(tables, ("toxic", "seen")):
        table[sums["at"].to_numpy()] = sums[name].to_numpy()
    toxic, seen = tables[:, -1].tolist()
    # With one kind of label only, words tell nothing apart and the share stays inside 0 to 1.
    return WordOdds(tables[0, :-1], tables[1, :-1], (toxic + 1) / (seen + 2))


def law_of_chance(n_words: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """Decay and log rate of the extreme-value law that the best scores of clean texts follow.

    The chance that a text of m words has no passage above x is exp(-rate * m * exp(-decay * x)); both
    are those of greatest likelihood.
    """
    if not len(best) or best.max() <= 0:
        return 1.0, 0.0
    low, high = 1e-3, 1e3
    for _ in range(60):
        decay = math.sqrt(low * high)
        weights = np.log(n_words) - decay * best
        weights = np.exp(weights - weights.max())
        if 1 / decay - best.mean() + (weights * best).sum() / weights.sum() > 0:
            low = decay
        else:
            high = decay
    exponents = np.log(n_words) - decay * best
    return decay, -float(np.logaddexp.reduce(exponents) - math.log(len(best)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a slightly penalised logistic regression, by Newton's steps."""
    design, weights = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2),
                               design.T @ (y - p) - 1e-2 * weights)
        weights = weights + np.clip(step, -2, 2)
    return float(weights[0]), float(weights[1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Model:
    """Learn from the documents whose ``toxic`` in ``labels`` is 0 or 1.

    At most ``sample`` documents of each label are used.  A document labelled more than once is toxic if
    one label says so.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(sample) for label in (0, 1)]
    # Two numbers for each of a bounded number of documents.
    chosen = F.broadcast(chosen[0].union(chosen[1]))
    labelled = docs.select("doc_id", "text").join(chosen, "doc_id")
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(CALIBRATION)) == 0
    odds = count_words(labelled.where(~calibrates))
    found = (labelled.where(calibrates).select("toxic", passages(F.col("text"), odds).alias("p"))
             .select("toxic", "p.n_words", "p.passages.score").toArrow())
    toxic, n_words = (found[name].to_numpy().astype(float) for name in ("toxic", "n_words"))
    scores = [s.values.to_numpy(zero_copy_only=False) for s in found["score"]]
    best = np.array([s.max(initial=0.0) for s in scores])
    clean = (toxic == 0) & (n_words > 0)
    model = Model(odds, *law_of_chance(n_words[clean], best[clean]), 0.0, 0.0)
    evidence = np.array([model.evidence(int(n), s) for n, s in zip(n_words, scores)])
    return Model(odds, model.decay, model.log_rate, *(_logistic(evidence, toxic) if len(toxic) else (0.0, 0.0)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (probability of being toxic), ``n_words`` and the significant ``passages`` of each row.

    Passages have start and length in words, and a score.  Null, empty and blank texts have no
    passage and the score of a text without evidence; repeated rows score alike.  Texts of any
    length are scanned whole.  Other columns are left out.
    """
    significant = math.log(MOST_BY_CHANCE)

    @pandas_udf("double")
    def rate(n_words: pd.Series, scores: pd.Series) -> pd.Series:
        return pd.Series([model.probability(model.evidence(n, np.asarray(s, dtype=float))) for n, s in zip(n_words, scores)],
                         dtype=float)

    found = docs.select("doc_id", passages(F.col("text"), model.odds).alias("p"))
    by_chance = F.lit(model.log_rate) + F.log(F.greatest(F.col("p.n_words"), F.lit(1)))
    return found.select("doc_id", rate("p.n_words", "p.passages.score").alias("score"), "p.n_words",
                        F.filter("p.passages", lambda x: by_chance - F.lit(model.decay) * x.score < significant).alias("passages"))
