"""Removal of long passages that occur more than once, within a document or across documents.

A passage counts as repeated if it is WINDOW words long and starts anywhere else too.
From each such window the word run (k-mer) with the smallest hash is taken as an anchor.
Equal windows have equal anchors, so windows around an anchor that occurs once are unique and need no
more work.

The anchors are the edges of a sparse de Bruijn graph, and each leads to the next one in its text.
Where all occurrences of an anchor go on alike, and the next one has no other occurrences, the
path doesn't branch, and the two are joined into one longer repeated path.  What lies
on a path is repeated as a whole; only windows that stick out at a path's ends are compared
one by one, at the places they come from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from salesframe.llm.text import blocks

WINDOW = 35
ANCHOR = 12

_BASE = 0x9E3779B97F4A7C15 | 1
_BACK = pow(_BASE, -1, 1 << 64)
_KEY = ["_doc", "_text_key"]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


# Arbitrary numbers for the 256 byte values, and which of them part words.
_BYTES = _mixed(np.arange(1, 257, dtype=np.uint64))
_PARTS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class _Runs:
    """Hashes of runs of numbers that don't depend on where a run stands."""

    def __init__(self, numbers: np.ndarray):
        self._back = _powers(_BACK, len(numbers) + 1)
        self._sums = np.zeros(len(numbers) + 1, dtype=np.uint64)
        np.cumsum(numbers * _powers(_BASE, len(numbers)), out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[ends] - self._sums[starts]) * self._back[starts] + (ends - starts).astype(np.uint64))


class Block:
    """Several texts as one row of words.

    Text i has the words ``begins[i]`` up to ``begins[i + 1]``, ``owner`` tells each word's text,
    and ``runs`` hashes runs of words.
    """

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        inside = np.concatenate([[False], ~_PARTS[data], [False]])
        starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
        borders = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.begins = np.searchsorted(starts, borders)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.begins))
        self.numbers = _Runs(_BYTES[data])(starts, ends)
        self.runs = _Runs(self.numbers)

    def windows(self, width: int) -> np.ndarray:
        """Starts of the windows that lie within a text."""
        last = len(self.owner) - width + 1
        return np.flatnonzero(self.owner[:last] == self.owner[width - 1:]) if last > 0 else np.zeros(0, dtype=np.int64)

    def anchors(self, starts: np.ndarray, window: int, anchor: int) -> np.ndarray:
        """For each window the start of its anchor; they never go back."""
        if not len(starts):
            return starts
        at = np.arange(len(self.owner) - anchor + 1)
        views = np.lib.stride_tricks.sliding_window_view(self.runs(at, at + anchor), window - anchor + 1)
        return np.concatenate([views[part].argmin(axis=1) + part for part in np.array_split(starts, len(starts) // 50_000 + 1)])


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _text_blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Block]]:
    """The batch's texts in blocks, with their places in the batch."""
    texts = batch.column(2).cast(pa.binary()).to_pylist()
    for rows in blocks(texts):
        yield np.array(rows), Block([texts[i] for i in rows])


def _rows(batch: pa.RecordBatch, owners: np.ndarray, columns: list[pa.Array], names: list[str]) -> pa.RecordBatch:
    """Rows found in texts, each with the key columns of the text it comes from."""
    keys = [batch.column(i).take(pa.array(owners)) for i in range(len(_KEY))]
    return pa.RecordBatch.from_arrays(keys + columns, [*_KEY, *names])


def _find_anchors(window: int, anchor: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in _text_blocks(batch):
                at = block.anchors(block.windows(window), window, anchor)
                if not len(at):
                    continue
                at = at[np.append(True, at[1:] != at[:-1])]
                owner = block.owner[at]
                # The words up to the end of the next anchor; 0 where the text has none.
                steps = np.where(owner[1:] == owner[:-1], block.runs(at[:-1], at[1:] + anchor), np.uint64(0))
                yield _rows(batch, rows[owner],
                            [pa.array((at - block.begins[owner]).astype(np.int32)), _signed(block.runs(at, at + anchor)),
                             _signed(np.append(steps, np.uint64(0)))],
                            ["at", "anchor", "next"])

    return find


def _find_spans(window: int, anchor: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_marks = batch.column(3).to_pylist()
            for rows, block in _text_blocks(batch):
                marks = [np.unique(np.array(all_marks[i], dtype=np.int64)) for i in rows]
                owner = np.repeat(np.arange(len(rows)), [len(m) for m in marks])
                marks = np.concatenate(marks)
                at, times, goes_on = (marks >> 33) + block.begins[owner], marks & 0xFFFFFFFF, marks >> 32 & 1 != 0
                # A path ends where the next anchor isn't joined to it.
                joined = goes_on[:-1] & (times[1:] == times[:-1]) & (owner[1:] == owner[:-1])
                starts = at[np.append(True, ~joined)]
                ends = at[np.append(~joined, True)] + anchor
                starts, ends = starts[ends - starts >= window], ends[ends - starts >= window]
                # Windows around repeated anchors that no path holds as a whole.
                repeated = np.zeros(len(block.owner) + 1, dtype=bool)
                repeated[at] = True
                held = np.zeros(len(block.owner) + 2, dtype=np.int64)
                np.add.at(held, starts, 1)
                np.add.at(held, ends - window + 1, -1)
                windows = block.windows(window)
                windows = windows[held.cumsum()[windows] == 0]
                windows = windows[repeated[block.anchors(windows, window, anchor)]]
                none = np.zeros(len(starts), dtype=np.uint64)
                first = np.append(none, block.runs(windows, windows + window))
                # A second hash, independent of the first, makes chance matches out of the question.
                second = np.append(none, _Runs(_mixed(block.numbers))(windows, windows + window))
                starts, ends = np.append(starts, windows), np.append(ends, windows + window)
                owner = block.owner[starts]
                yield _rows(batch, rows[owner],
                            [pa.array(x.astype(np.int32)) for x in (starts - block.begins[owner], ends - starts)]
                            + [_signed(first), _signed(second)], ["start", "size", "first", "second"])

    return find


def repeated_spans(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``start`` and ``size`` of repeated spans in words, for keyed texts; spans may overlap.

    ``docs`` has the key columns ``_doc`` and ``_text_key``, ``text`` and ``doc_id``.
    """
    key = f"_doc {docs.schema['_doc'].dataType.simpleString()}, _text_key int"
    anchors = docs.select(*_KEY, "text").mapInArrow(_find_anchors(window, anchor), f"{key}, at int, anchor long, next long")
    repeated = (
        anchors.groupBy("anchor").agg(
            F.count(F.lit(1)).alias("n"), F.min("next").alias("next"), F.max("next").alias("_next"))
        .where("n > 1")
        # A key that the rows aren't dealt by yet: a very common anchor's side of the join can then be split.
        .select(F.bitwise_not("anchor").alias("_anchor"),
                F.expr("n % 4294967296 + if(next = _next and next <> 0, 4294967296, 0)").alias("_path"))
    )
    marks = (anchors.select(*_KEY, "at", F.bitwise_not("anchor").alias("_anchor")).join(repeated, "_anchor")
             .groupBy(*_KEY).agg(F.collect_list(F.shiftleft(F.col("at").cast("long"), 33) + F.col("_path")).alias("marks")))
    # All joins with the texts take the same columns, so that the texts are shuffled once.
    spans = (docs.join(marks, _KEY).select(*_KEY, "text", "marks", "doc_id")
             .mapInArrow(_find_spans(window, anchor), f"{key}, start int, size int, first long, second long"))
    on_paths = (F.col("first") == 0) & (F.col("second") == 0)
    again = spans.where(~on_paths).groupBy("first", "second").count().where("count > 1").select("first", "second")
    # What lies on a path needs no partner.
    known = again.unionByName(docs.sparkSession.createDataFrame([(0, 0)], "first long, second long"))
    return spans.join(known, ["first", "second"]).select(*_KEY, "start", "size")


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the text without words in repeated windows.

    Kept words are joined by one space.  All copies of a passage go, also the first.  A null or
    empty text has no words; texts shorter than ``window`` stay.  Repeated rows are copies of each
    other.  Other columns are left out.
    """
    # A missing id gets a value, as nulls don't join; the text's hash keeps such rows apart.
    known_id = F.coalesce("doc_id", F.lit(-1).cast(docs.schema["doc_id"].dataType))
    keyed = docs.select("doc_id", known_id.alias("_doc"), F.hash("text").alias("_text_key"), "text")
    spans = (repeated_spans(keyed, window, anchor).groupBy(*_KEY)
             .agg(F.collect_set(F.shiftleft(F.col("start").cast("long"), 32) + F.col("size")).alias("spans")))

    @pandas_udf("n_words long, n_removed long, kept string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            words = (text or "").encode().split()
            n = len(words)
            if found is not None and len(found):
                found = np.asarray(found, dtype=np.int64)
                inside = np.zeros(n + 1, dtype=np.int64)
                np.add.at(inside, found >> 32, 1)
                np.add.at(inside, (found >> 32) + (found & 0xFFFFFFFF), -1)
                words = [words[i] for i in np.flatnonzero(inside.cumsum()[:n] == 0).tolist()]
            out.append((n, n - len(words), b" ".join(words).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return (keyed.join(spans, _KEY, "left").select("doc_id", without("text", "spans").alias("_left"))
            .select("doc_id", "_left.*"))
