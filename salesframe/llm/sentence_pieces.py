"""SentencePiece encoding with seeded merge dropout, and exact decoding.

Merges are taken from an agenda in order of rank.  Each candidate is skipped with a
given probability, decided by a keyed hash of the document and the word's place in it, so
that every occurrence of a word is cut in its own way and a rerun repeats it.  Whatever is
skipped, the pieces spell the same text.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from salesframe.llm.piece_model import SPACE, PieceModel, pretokens
from salesframe.llm.text import blocks

DROPOUT = 0.1
# Words remembered by a task before it forgets those that it doesn't need at the moment.
CACHE_WORDS = 120_000

# Words above this length are merged one by one.
LONG_WORD = 64
BLOCK_WORDS = 5_000
BLOCK_CHARS = 2_000_000
NOTHING = (1 << 31) - 1
NO_MERGE = 1 << 40

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers for distinct ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Tables:
    """Symbols and merges of a model, as arrays."""

    def __init__(self, model: PieceModel):
        # Symbols are piece ids; characters without a piece follow as ``own`` + code point.
        self.own = max(model.ids.values()) + 1
        self.symbols = np.arange(0x110000, dtype=np.int64) + self.own
        for piece, i in model.ids.items():
            if len(piece) == 1 and piece != SPACE:
                self.symbols[ord(piece)] = i
        self.symbols[ord(" ")] = model.ids[SPACE]
        # Candidate merges by pair of symbols.  Pieces of spaces alone come after all others.
        self.late = np.zeros(self.own, dtype=np.int64)
        self.pairs: dict[int, int] = {}
        for piece, i in model.ids.items():
            self.late[i] = (1 << 30) * (len(piece) > 1 and not piece.strip(SPACE))
            for k in range(1, len(piece)):
                left, right = model.ids.get(piece[:k]), model.ids.get(piece[k:])
                if left is not None and right is not None:
                    self.pairs[left << 32 | right] = i
        self.pair_keys = np.array(sorted(self.pairs), dtype=np.int64)
        self.pair_ranks = np.array([self.rank(self.pairs[k]) for k in self.pair_keys.tolist()], dtype=np.int64)

    def rank(self, piece: int) -> int:
        return piece + int(self.late[piece])


class Encoder:
    """Cuts words into ids, packed as 32-bit numbers, and remembers how they are cut without dropout.

    Many words are encoded side by side: each row of the agenda holds the ranks of a
    word's candidate merges, and every step takes the best one of each row.  Words longer
    than LONG_WORD have an agenda of their own, a heap.  Both make the same choices.

    Instead of a draw for each candidate, one draw tells how many are merged before the next is
    skipped.  An occurrence whose first skip lies beyond the word's last candidate is cut as without dropout.
    """

    def __init__(self, model: PieceModel, dropout: float):
        self.first_byte, self.dropout, self.tables = model.first_byte, dropout, Tables(model)
        self.own, self.symbols = self.tables.own, self.tables.symbols
        self.pairs, self.pair_keys, self.pair_ranks = self.tables.pairs, self.tables.pair_keys, self.tables.pair_ranks
        # A 32-bit draw below the k-th of these bounds, from the highest on, means k merges or more.
        bounds, bound = [], (1 - dropout) * 2.0 ** 32
        while dropout and bound >= 1:
            bounds.append(int(bound))
            bound *= 1 - dropout
        self.bounds = np.array(bounds[::-1], dtype=np.uint64)
        # Known words by number, with their ids and how many candidates each has.
        self.numbers: dict[str, int] = {}
        self.packed: list[bytes] = []
        self.candidates = np.zeros(0, dtype=np.int64)

    def learn(self, words: set[str]) -> None:
        """Remember the words; others are forgotten if they are too many together."""
        new = list(words.difference(self.numbers))
        if len(self.numbers) + len(new) > CACHE_WORDS:
            kept = [word for word in words if word in self.numbers]
            places = [self.numbers[word] for word in kept]
            self.packed, self.candidates = [self.packed[i] for i in places], self.candidates[places]
            self.numbers = dict(zip(kept, range(len(kept))))
        packed, candidates = self.cut(new)
        self.numbers.update(zip(new, range(len(self.packed), len(self.packed) + len(new))))
        self.packed += packed
        self.candidates = np.append(self.candidates, candidates)

    def merged_before_skip(self, keys: np.ndarray, skips: np.ndarray | int) -> np.ndarray:
        """How many candidates are merged after so many skips until the next one."""
        drawn = _mixed(keys + np.asarray(skips + 1).astype(np.uint64) * _MIX) >> np.uint64(32)
        return len(self.bounds) - np.searchsorted(self.bounds, drawn, side="right")

    def cut(self, words: list[str], keys: np.ndarray | None = None) -> tuple[list[bytes], np.ndarray]:
        """Ids of each word and its number of candidates; with ``keys``, one for each word, there is dropout."""
        packed, candidates = [b""] * len(words), np.zeros(len(words), dtype=np.int64)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        order = np.argsort(lengths, kind="stable")
        lengths = lengths[order]
        at = 0
        while at < len(words):
            # Words of similar length share a block, so little of it is padding.
            short = lengths[at] <= LONG_WORD
            end = min(at + BLOCK_WORDS, int(np.searchsorted(lengths, min(lengths[at] + 2, LONG_WORD), side="right"))
                      ) if short else at + 1
            rows = order[at:end]
            block, own = [words[i] for i in rows.tolist()], None if keys is None else keys[rows]
            ids, counts, candidates[rows] = self._merge_block(block, own) if short else self._merge_long(block[0], own)
            for i, found in zip(rows.tolist(), self._pack(ids, counts)):
                packed[i] = found
            at = end
        return packed, candidates

    def _characters(self, words: list[str]) -> np.ndarray:
        return self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_MERGE)

    def _merge_block(self, words: list[str], keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n, lengths = len(words), np.array([len(w) for w in words])
        width = int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        # One column more on the right, where nothing can be merged.
        parts = np.full((n, width + 1), NOTHING, dtype=np.int64)
        parts[:, :width][inside] = self._characters(words)
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        agenda = np.full((n, width + 1), NO_MERGE, dtype=np.int64)
        agenda[:, :width] = self._ranks(parts[:, :-1], parts[:, 1:])
        rows, step, candidates = np.arange(n), 0, np.zeros(n, dtype=np.int64)
        if keys is not None:
            skips, skip_at = np.zeros(n, dtype=np.int64), self.merged_before_skip(keys, 0)
        while len(rows):
            i = agenda[rows].argmin(axis=1) if len(rows) < n else agenda.argmin(axis=1)
            rank = agenda[rows, i]
            going = rank < NO_MERGE
            rows, i, rank = rows[going], i[going], rank[going]
            agenda[rows, i] = NO_MERGE
            candidates[rows] += 1
            take = slice(None)
            if keys is not None:
                take = skip_at[rows] != step
                skipped = rows[~take]
                skips[skipped] += 1
                skip_at[skipped] = step + 1 + self.merged_before_skip(keys[skipped], skips[skipped])
            step += 1
            r, i, piece = rows[take], i[take], rank[take] & ((1 << 30) - 1)
            j = after[r, i]
            k = after[r, j]
            parts[r, i], parts[r, j] = piece, NOTHING
            agenda[r, j] = NO_MERGE
            after[r, i] = k
            before[r, np.minimum(k, width)] = i
            agenda[r, i] = self._ranks(piece, parts[r, np.minimum(k, width)])
            h = before[r, i]
            r, h, piece = r[h >= 0], h[h >= 0], piece[h >= 0]
            agenda[r, h] = self._ranks(parts[r, h], piece)
        left = parts != NOTHING
        return parts[left], left.sum(axis=1), candidates

    def _merge_long(self, word: str, keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = self._characters([word]).tolist()
        n, step, skips = len(word), 0, 0
        skip_at = -1 if keys is None else int(self.merged_before_skip(keys, 0)[0])
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda: list[tuple[int, int, int, int]] = []

        def add(i: int, j: int) -> None:
            piece = self.pairs.get(parts[i] << 32 | parts[j])
            if piece is not None:
                heapq.heappush(agenda, (self.tables.rank(piece), i, parts[i], parts[j]))

        for i in range(n - 1):
            add(i, i + 1)
        while agenda:
            rank, i, left, right = heapq.heappop(agenda)
            j = after[i]
            # The entry is stale if either of its parts has been merged since.
            if j >= n or parts[i] != left or parts[j] != right:
                continue
            step += 1
            if skip_at == step - 1:
                skips += 1
                skip_at = step + int(self.merged_before_skip(keys, skips)[0])
                continue
            parts[i], parts[j] = rank & ((1 << 30) - 1), NOTHING
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                add(i, k)
            if before[i] >= 0:
                add(before[i], i)
        out = np.array([p for p in parts if p != NOTHING], dtype=np.int64)
        return out, np.array([len(out)]), np.array([step])

    def _pack(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The ids of each word; characters without a piece are spelled in bytes."""
        joined, ends = ids.astype(np.int32).tobytes(), counts.cumsum()
        packed = [joined[start:end] for start, end in zip(((ends - counts) * 4).tolist(), (ends * 4).tolist())]
        for word in np.unique(np.searchsorted(ends, np.flatnonzero(ids >= self.own), side="right")).tolist():
            out: list[int] = []
            for i in np.frombuffer(packed[word], dtype=np.int32).tolist():
                out.extend([i] if i < self.own else [self.first_byte + b for b in chr(i - self.own).encode()])
            packed[word] = np.array(out, dtype=np.int32).tobytes()
        return packed


def encode_texts(encoder: Encoder, texts: list[str], keys: list[int]) -> list[np.ndarray]:
    """Ids of several texts; a text's key and a word's place in it decide which merges are skipped."""
    cut = [pretokens(text) for text in texts]
    sizes = np.array([len(found) for found in cut], dtype=np.int64)
    ends = sizes.cumsum()
    words = list(itertools.chain.from_iterable(cut))
    encoder.learn(set(words))
    numbers = np.fromiter(map(encoder.numbers.__getitem__, words), dtype=np.int64, count=len(words))
    packed = list(map(encoder.packed.__getitem__, numbers.tolist()))
    if encoder.dropout:
        places = np.arange(len(words)) - np.repeat(ends - sizes, sizes)
        own = _mixed(np.repeat(np.array(keys, dtype=np.int64).astype(np.uint64), sizes) + places.astype(np.uint64) * _MIX)
        varied = np.flatnonzero(encoder.merged_before_skip(own, 0) < encoder.candidates[numbers])
        found, _ = encoder.cut([words[i] for i in varied.tolist()], own[varied])
        for i, ids in zip(varied.tolist(), found):
            packed[i] = ids
    return [np.frombuffer(b"".join(packed[end - size:end]), dtype=np.int32)
            for size, end in zip(sizes.tolist(), ends.tolist())]


class Decoder:
    """Spells out ids."""

    def __init__(self, model: PieceModel):
        pieces = model.pieces()
        spelled = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.bytes = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.sizes = np.array([len(s) for s in spelled])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def spell(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of ids, without the leading space that encoding puts before it."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.bytes[places].tobytes()[1:]


def encode(docs: DataFrame, model: PieceModel, dropout: float = DROPOUT, seed: int = 11) -> DataFrame:
    """``doc_id``, ``ids``, ``n_ids`` and ``lossless`` for each row of ``docs``.

    ``lossless`` says whether decoding the ids gives the text back.  A null text has nulls in all three, an
    empty one no ids.  Equal rows are cut alike.  With ``dropout`` 0 the ids are those of the plain
    model.  Other columns are left out.
    """

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(model, dropout), Decoder(model)
        for batch in batches:
            doc_ids, texts, keys = batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()
            # Results leave block by block, so a task never holds those of a whole batch.
            for rows in blocks(texts, BLOCK_CHARS):
                block = [texts[i] for i in rows]
                ids = encode_texts(encoder, block, [keys[i] for i in rows])
                lossless = [decoder.spell(found) == text.encode() for found, text in zip(ids, block)]
                sizes = np.array([len(found) for found in ids], dtype=np.int32)
                lists = pa.ListArray.from_arrays(np.append(np.int32(0), sizes.cumsum(dtype=np.int32)), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(rows)), lists, pa.array(sizes), pa.array(lossless)], names)
            if none := [i for i, text in enumerate(texts) if text is None]:
                nulls = [pa.nulls(len(none), kind) for kind in (pa.list_(pa.int32()), pa.int32(), pa.bool_())]
                yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(none)), *nulls], names)

    names = ["doc_id", "ids", "n_ids", "lossless"]
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", F.xxhash64(F.lit(seed), F.col("doc_id")))
            .mapInArrow(to_ids, f"doc_id {doc_id}, ids array<int>, n_ids int, lossless boolean"))


def decode(ids: Column, model: PieceModel) -> Column:
    """The texts that a column of ids spells; null for null."""

    @pandas_udf("string")
    def to_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = Decoder(model)
        for column in batches:
            yield pd.Series([None if x is None else decoder.spell(np.asarray(x, dtype=np.int64)).decode()
                             for x in column], dtype=object)

    return to_text(ids)
