"""Stretches of text that repeat the same words over and over, as looping generators and broken exports leave them.

A run is a stretch of consecutive words in which words one period apart are the same.  Every
word of a run occurs at least twice in it, so a word that occurs once within a segment of a text splits it.
That goes on until no segment splits, which leaves little of ordinary prose; only what survives is
searched for each possible period.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from salesframe.llm.text import blocks

LEAST_WORDS = 12
LEAST_REPEATS = 2
BLOCK_CHARS = 2_000_000
# Places compared at a time.
MOST_PLACES = 1_000_000
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def surviving_segments(words: np.ndarray, texts: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may belong to a run, and the number of the segment of each.

    ``words`` are numbers that stand for words, ``texts`` tells which text each belongs to.
    """
    places, segments = np.arange(len(words)), texts
    while len(places):
        order = np.lexsort((words[places], segments))
        word, segment = words[places[order]], segments[order]
        same = (word[1:] == word[:-1]) & (segment[1:] == segment[:-1])
        often = np.zeros(len(places), dtype=bool)
        often[order] = np.append(same, False) | np.insert(same, 0, False)
        kept, of = places[often], segments[often]
        segments = np.cumsum(np.insert((np.diff(kept) > 1) | (np.diff(of) != 0), 0, True)[:len(kept)]) - 1
        long = np.bincount(segments, minlength=1)[segments] >= least
        kept, segments = kept[long], segments[long]
        if len(kept) == len(places):
            break
        places = kept
    return places, segments


class SharedLengths:
    """How far the words after, or before, two places are the same.

    For each power of two, windows of so many words are numbered, equal ones alike.
    """

    def __init__(self, words: np.ndarray, longest: int):
        self.windows = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
        while 2 << len(self.windows) - 1 <= longest:
            half, last = 1 << len(self.windows) - 1, self.windows[-1]
            pairs = (last[:len(last) - half] << 32) | last[half:]
            self.windows.append(np.unique(pairs, return_inverse=True)[1])

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from the places ``a`` and ``b`` on, where a < b."""
        return self._shared(a, b, forward=True)

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words that end just before the places ``a`` and ``b``, where a < b."""
        return self._shared(a, b, forward=False)

    def _shared(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        shared = np.zeros(len(a), dtype=np.int64)
        # Lengths may exceed the largest window once.
        for level in [len(self.windows) - 1, *range(len(self.windows) - 1, -1, -1)]:
            windows, size = self.windows[level], 1 << level
            x, y = (a + shared, b + shared) if forward else (a - shared - size, b - shared - size)
            inside = np.flatnonzero((x >= 0) & (y < len(windows)))
            same = windows[x[inside]] == windows[y[inside]]
            shared[inside[same]] += size
        return shared


def scan_lags(words: np.ndarray, segments: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Runs as rows of first place, end and smallest period, for consecutive segments.

    A run of period q holds two words that are q apart, the first of which is a multiple of q from the
    segment's beginning.  So each lag is tried at such places only, and a match is extended both ways.
    """
    if not len(words):
        return np.zeros((0, 3), dtype=np.int64)
    begins = np.flatnonzero(np.insert(np.diff(segments) != 0, 0, True))
    sizes = np.diff(np.append(begins, len(words)))
    # A mark of its own ends each segment, so that matches stay inside.
    shift = np.arange(len(begins))
    apart = np.insert(words, begins[1:], -1 - shift[1:])
    begins = begins + shift
    shared = SharedLengths(apart, int(sizes.max()))
    found = []
    for lags, of in _lags(sizes // LEAST_REPEATS):
        counts = (sizes[of] - 1) // lags
        lag, begin = np.repeat(lags, counts), np.repeat(begins[of], counts)
        number = np.arange(len(lag)) - np.repeat(np.cumsum(counts) - counts, counts)
        place = begin + number * lag
        same = apart[place] == apart[place + lag]
        place, lag = place[same], lag[same]
        start, end = place - shared.before(place, place + lag), place + lag + shared.after(place, place + lag)
        long = end - start >= np.maximum(least, LEAST_REPEATS * lag)
        found.append(np.stack([start[long], end[long], lag[long]], axis=1))
    runs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), dtype=np.int64)
    # Multiples of a period give the same stretch; the smallest comes first.
    runs = runs[np.insert((np.diff(runs[:, :2], axis=0) != 0).any(axis=1), 0, True)[:len(runs)]]
    marks = np.searchsorted(begins, runs[:, 0], side="right") - 1
    return runs - np.stack([marks, marks, np.zeros_like(marks)], axis=1)


def _lags(most: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lags from 1 to ``most`` of each segment with the segment's number, in portions of bounded work."""
    order = np.argsort(-most)
    lag = 1
    while (wide := int(np.count_nonzero(most >= lag))):
        # Segments have about 2 * most / lag places for each lag.
        work = 1 + int(2 * most[order[:wide]].sum()) // lag
        many = max(1, MOST_PLACES // work)
        lags = np.arange(lag, min(lag + many, int(most.max()) + 1))
        fits = np.array([np.count_nonzero(most >= x) for x in lags]) if len(lags) < 64 else np.searchsorted(
            -most[order], -lags, side="right")
        of = np.concatenate([order[:n] for n in fits])
        yield np.repeat(lags, fits), of
        lag += len(lags)


def runs_in(texts: list[bytes], least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Runs of all texts (text, start, length, period), and each text without the repetitions."""
    split = [text.split() for text in texts]
    sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for w in chain.from_iterable(split)),
                        dtype=np.int64, count=int(sizes.sum()))
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes)
    places, segments = surviving_segments(words, text, least)
    runs = scan_lags(words[places], segments, least)
    start, length, period = places[runs[:, 0]] if len(runs) else runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]
    # Words after a run's first period are repetitions.
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, start + length, -1)
    repeated = np.cumsum(steps)[:-1] > 0
    of = text[start]
    collapsed = [b" ".join(found) for found in split]
    for i in np.unique(of).tolist():
        begin = ends[i] - sizes[i]
        collapsed[i] = b" ".join([split[i][k] for k in np.flatnonzero(~repeated[begin:ends[i]]).tolist()])
    start = start - (ends - sizes)[of]
    order = np.lexsort((period, start, of))
    return of[order], np.stack([start, length, period], axis=1)[order], collapsed


def find_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for each row of ``docs``.

    ``runs`` holds start, length and period, in words, of every longest possible stretch of at least
    ``least`` words and two periods, by start, then period.  ``collapsed`` is the text without the repetitions:
    of each run the first period stays, and words are joined by one space.

    Null, empty and blank texts have no runs and collapse to an empty text; repeated rows are searched
    each for itself.  Texts of any length are searched whole, one text at a time if they are very long, in time
    that grows little faster than their length.  Other columns are left out.
    """
    names = ["doc_id", "runs", "collapsed"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for rows in blocks(texts, BLOCK_CHARS):
                of, runs, collapsed = runs_in([texts[i] for i in rows], least)
                offsets = np.searchsorted(of, np.arange(len(rows) + 1)).astype(np.int32)
                found = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], fields=list(RUNS.value_type))
                yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(rows)), pa.ListArray.from_arrays(pa.array(offsets), found),
                                                  pa.array(collapsed, pa.binary()).cast(pa.string())], names)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", text).mapInArrow(
        search, f"doc_id {doc_id}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarise(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text, for each row of ``find_runs``."""
    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))

    # The greatest length comes first, then the smallest start and period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start.alias("start"), r.period.alias("period"))))
    return found.withColumn("_l", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_l.start", (-F.col("_l.less")).alias("length"), "_l.period",
        F.expr("-1000 * _l.less div _l.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
