"""Phrases whose words occur together far more often than apart, mined from all documents.

Phrases are counted in tasks under a shallow trie of word ids whose leaves are hash
tables.  A phrase can only be frequent if all word pairs in it are.  So a pass over the texts first counts
hashes of pairs, which are small, and another one the phrases of pairs whose hashes are frequent.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from salesframe.llm.text import blocks, cut_lineage

LEAST_COUNT = 30
LONGEST = 4
PER_LANGUAGE = 2_000
# A phrase goes if a longer one that holds it is at least this share (in percent) as frequent.
ABSORBED = 80
UNKNOWN_LANGUAGE = "und"

# Pieces end at these characters; every other run of characters without space and tab is a word.
BREAKS = b".,;:!?\n\x0b\x0c\r"
TO_BREAK = bytes.maketrans(BREAKS, b"." * len(BREAKS))

# A hash table of the trie bursts at this size; a task spills its largest subtrees beyond the second.
BURST = 100_000
MOST_PHRASES = 600_000
# Word ids that a task hands out before it spills everything and starts afresh.
MOST_WORDS = 1_000_000
BLOCK_CHARS = 2_000_000
# Frequent pairs are known to tasks by bits of a table of fixed size.  Pairs that
# share a bit by chance are counted in vain and dropped with the rare ones.
SIEVE_BITS = 26
# Pairs that a task hashes before it passes them on.
MOST_HASHES = 4_000_000
# Each language's list is first cut to length in so many parts.
PARTS = 64


class PhraseTrie:
    """Counts of phrases, each a number whose upper 32 bits are a prefix and whose lower ones the rest.

    The trie is kept as the sorted prefixes where its hash tables begin.  A table that outgrows
    ``burst`` becomes two, cut between two first words or, if all its phrases begin alike, within them.
    """

    def __init__(self, burst: int = BURST):
        self.burst = burst
        self.begins = np.zeros(1, dtype=np.int64)
        self.tables: list[Counter] = [Counter()]

    def __len__(self) -> int:
        return sum(map(len, self.tables))

    def add(self, phrases: np.ndarray) -> None:
        phrases = np.sort(phrases)
        cuts = np.searchsorted(phrases, self.begins[1:])
        for table, found in zip(self.tables, np.split(phrases, cuts)):
            table.update(found.tolist())
        while len(self.tables[self._largest()]) > self.burst:
            self._burst(self._largest())

    def _largest(self) -> int:
        return max(range(len(self.tables)), key=lambda i: len(self.tables[i]))

    def _burst(self, at: int) -> None:
        phrases = np.sort(np.fromiter(self.tables[at], dtype=np.int64, count=len(self.tables[at])))
        middle = phrases[len(phrases) // 2]
        first = middle >> 32 << 32
        begin = first if first > phrases[0] else middle
        upper = Counter({k: n for k, n in self.tables[at].items() if k >= begin})
        self.tables[at] = Counter({k: n for k, n in self.tables[at].items() if k < begin})
        self.tables.insert(at + 1, upper)
        self.begins = np.insert(self.begins, at + 1, begin)

    def spill(self) -> tuple[np.ndarray, np.ndarray]:
        """Remove the largest subtree and return it as a sorted run of phrases and counts."""
        at = self._largest()
        table, self.tables[at] = self.tables[at], Counter()
        phrases = np.fromiter(table.keys(), dtype=np.int64, count=len(table))
        counts = np.fromiter(table.values(), dtype=np.int64, count=len(table))
        order = np.argsort(phrases)
        return phrases[order], counts[order]


class Ids(dict):
    """Numbers for words or word pairs in the order of their first appearance."""

    def __missing__(self, key):
        self[key] = found = len(self)
        return found


def _hash(value: bytes) -> int:
    return xxhash.xxh64_intdigest(value)


class Tokens:
    """Numbers texts' words, 0 being the end of a piece, and hashes them."""

    def __init__(self):
        self.words = Ids({b".": 0})
        self.hashes = np.zeros(1, dtype=np.uint64)

    def number(self, texts: list[bytes]) -> np.ndarray:
        tokens = b".".join(texts).lower().translate(TO_BREAK).replace(b".", b" . ").split()
        return np.fromiter(map(self.words.__getitem__, tokens), dtype=np.int64, count=len(tokens))

    def pair_hashes(self, language: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places where two words follow each other within a piece, and the hash of each such pair."""
        new = len(self.words) - len(self.hashes)
        self.hashes = np.append(self.hashes, np.fromiter(map(_hash, islice(self.words, len(self.hashes), None)), np.uint64, new))
        at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        mixed = (self.hashes[ids[at]] ^ np.uint64(_hash(language.encode()))) * np.uint64(0x9E3779B97F4A7C15) + self.hashes[ids[at + 1]]
        return at, (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


class PhraseCounter:
    """Counts the single words that a task's texts hold or, given the frequent pairs' bits, phrases of them."""

    def __init__(self, frequent: np.ndarray | None, burst: int = BURST, most: int = MOST_PHRASES):
        self.frequent, self.burst, self.most = frequent, burst, most
        self._clear()

    def _clear(self) -> None:
        self.tries: dict[str, PhraseTrie] = defaultdict(lambda: PhraseTrie(self.burst))
        self.tokens, self.pairs = Tokens(), Ids()

    def add(self, language: str, texts: list[bytes]) -> None:
        ids = self.tokens.number(texts)
        if self.frequent is None:
            return self.tries[language].add(ids[ids > 0] << 32)
        at, hashes = self.tokens.pair_hashes(language, ids)
        place = _place(hashes)
        at = at[self.frequent[place >> 5] >> (place & 31).astype(np.uint32) & np.uint32(1) == 1]
        pairs = np.zeros(len(ids), dtype=np.int64)
        pairs[at] = np.fromiter(map(self.pairs.__getitem__, (ids[at] << 32 | ids[at + 1]).tolist()), dtype=np.int64, count=len(at))
        three = at[:-1][np.diff(at) == 1]
        four = three[:-1][np.diff(three) == 1]
        # A pair alone, with one more word, or with one more pair; the last two bits tell which.
        self.tries[language].add(np.concatenate([
            pairs[at] << 32, pairs[three] << 32 | ids[three + 2] << 2 | 1, pairs[four] << 32 | pairs[four + 2] << 2 | 2]))

    def spilled(self, everything: bool = False) -> Iterator[pa.RecordBatch]:
        """What has to leave memory: the largest subtrees, or all if the word ids run out."""
        everything |= len(self.tokens.words) > MOST_WORDS or len(self.pairs) > MOST_WORDS
        size = sum(map(len, self.tries.values()))
        spell = None
        while size and (everything or size > self.most):
            language, trie = max(self.tries.items(), key=lambda x: max(map(len, x[1].tables)))
            phrases, counts = trie.spill()
            size -= len(phrases)
            spell = spell or self._speller()
            yield pa.RecordBatch.from_arrays([pa.array([language]).take(pa.array(np.zeros(len(phrases), dtype=np.int32))),
                                              spell(phrases), pa.array(counts)], ["lang", "phrase", "n"])
        if everything:
            self._clear()

    def _speller(self) -> Callable[[np.ndarray], pa.Array]:
        """A function that turns packed phrases into text."""
        words = pa.array(list(self.tokens.words), pa.binary()).cast(pa.string())
        if self.frequent is None:
            return lambda phrases: words.take(pa.array(phrases >> 32))
        packed = np.fromiter(self.pairs, dtype=np.int64, count=len(self.pairs))
        pairs = pc.binary_join_element_wise(words.take(pa.array(packed >> 32)), words.take(pa.array(packed & 0xFFFFFFFF)), " ")
        # What may follow a pair: nothing, a word or a pair.
        rests = pa.concat_arrays([pa.array([""]), pc.binary_join_element_wise("", words, " "), pc.binary_join_element_wise("", pairs, " ")])
        begins = np.array([0, 1, 1 + len(words)])

        def spell(phrases: np.ndarray) -> pa.Array:
            rest = phrases & 0xFFFFFFFF
            return pc.binary_join_element_wise(pairs.take(pa.array(phrases >> 32)), rests.take(pa.array(begins[rest & 3] + (rest >> 2))), "")

        return spell


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language at a time, in blocks."""
    for batch in batches:
        languages, texts = (column.to_pylist() for column in batch.columns)
        for rows in blocks(texts, BLOCK_CHARS):
            by_language = defaultdict(list)
            for i in rows:
                by_language[languages[i]].append(texts[i])
            yield from by_language.items()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("binary"))


def count_phrases(docs: DataFrame, frequent: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for all words or, given the bits of frequent pairs, for phrases of two to four."""
    shared = None if frequent is None else docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(None if shared is None else shared.value)
        for language, texts in _blocks(batches):
            counter.add(language, texts)
            yield from counter.spilled()
        yield from counter.spilled(everything=True)

    return _texts(docs).mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """A bit for each pair of words that occurs ``least`` times or more, and for few others.

    Tasks pass on sorted runs of hashes with their counts, dealt into as many parts as the texts have
    tasks, so each part is about as large as what one task read.
    """
    parts = max(2, docs.rdd.getNumPartitions())

    def runs(hashes: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(hashes), return_counts=True)
        part = (found & np.uint64(0xFFFFFFFF)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(1, parts))
        rest, counts = (found[order] >> np.uint64(32)).astype(np.uint32), counts[order].astype(np.uint32)
        return pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), *(
            pa.array([x.tobytes() for x in np.split(column, cuts)], pa.binary()) for column in (rest, counts))], ["part", "hashes", "counts"])

    def hash_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, hashes = Tokens(), []
        for language, texts in _blocks(batches):
            hashes.append(tokens.pair_hashes(language, tokens.number(texts))[1])
            if sum(map(len, hashes)) > MOST_HASHES:
                yield runs(hashes)
                hashes = []
            if len(tokens.words) > MOST_WORDS:
                tokens = Tokens()
        if hashes:
            yield runs(hashes)

    def merge(part: pa.Table) -> pa.Table:
        hashes, counts = (np.frombuffer(b"".join(part[name].to_pylist()), dtype=np.uint32) for name in ("hashes", "counts"))
        order = np.argsort(hashes)
        hashes = hashes[order]
        begins = np.flatnonzero(np.insert(np.diff(hashes) != 0, 0, True)[:len(hashes)])
        sums = np.add.reduceat(counts[order].astype(np.int64), begins) if len(begins) else begins
        place = _place(hashes[begins][sums >= least].astype(np.uint64) << np.uint64(32))
        return pa.table({"at": place >> 5, "bit": 1 << (place & 31)})

    rows = (_texts(docs).mapInArrow(hash_pairs, "part int, hashes binary, counts binary")
            .groupBy("part").applyInArrow(merge, "at long, bit long")
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(1 << SIEVE_BITS - 5, dtype=np.uint32)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint32)
    return bits


def _place(hashes: np.ndarray) -> np.ndarray:
    """The bit that stands for a hash, from its upper half."""
    return (hashes >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = PER_LANGUAGE) -> DataFrame:
    """The ``top`` phrases of each language with how often they and their halves occur.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (occurrences of the phrase), ``l`` and ``r`` (of its parts, cut
    where the score is lowest), ``n`` (words of the language) and ``score``, twice a million times a / (l + r).

    Documents without a language count as ``und``; null and blank texts have no words, and
    repeated rows count each time.  Texts of any length are counted whole.  Equal scores rank by a, then by phrase.  Columns
    other than ``text`` and ``lang`` are not read.
    """
    words = cut_lineage(count_phrases(docs))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("size"))
    phrases = cut_lineage(count_phrases(docs, frequent_pairs(docs, least)).where(F.col("n") >= least))
    ranked = best(words.where(F.col("n") >= least).union(phrases), top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("size").alias("n"), "score")


def best(frequent: DataFrame, top: int) -> DataFrame:
    """Score, thin out and rank phrases, given all frequent ones of one word and more."""
    split = F.split("phrase", " ")
    phrases = frequent.withColumn("words", split)
    candidates = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")

    def part(begin: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", begin, length), " ")

    cut, size = F.col("cut"), F.size("words")
    halves = (candidates.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
              .select("lang", "phrase", "a", "cut", part(F.lit(1), cut).alias("left"), part(cut + 1, size - cut).alias("right")))
    left = frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = (halves.join(left, ["lang", "left"]).join(right, ["lang", "right"])
              .withColumn("l+r", _exact("l") + _exact("r")).withColumn("a*2m", _exact("a") * F.lit(2_000_000).cast("decimal(7,0)"))
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(F.expr("`a*2m` div `l+r`").alias("score"), "cut", "l", "r")).alias("lowest")))

    begin, length = F.col("begin"), F.col("length")
    inner = (candidates.where(size > 2)
             .select("lang", "words", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
             .select("lang", "words", "a", "length", F.explode(F.sequence(F.lit(1), size - length + 1)).alias("begin"))
             .groupBy("lang", part(begin, length).alias("phrase")).agg(F.max("a").alias("longer")))
    absorbed = _exact("longer") * 100 >= _exact("a") * ABSORBED
    kept = (scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~absorbed)
            .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    of_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    return (kept.withColumn("rank", F.row_number().over(of_part)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top))
