"""Language identification with a linear-chain conditional random field over words.

Each word is scored for each language by its letter n-grams, its beginning and end, and
the languages whose lexicon holds it.  Learned transitions say how often writers change
languages, and forward-backward turns both into the probability of each language for each
word, so a text that switches languages is labelled word by word.  A document's language
is the one with the largest share of its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.functions import pandas_udf

from salesframe.functions.labels import bounded_broadcast
from salesframe.llm.text import blocks, cut_lineage, words

UNDETERMINED = "und"
# The model is fitted on this many documents of each language at most, and this many words of each.
SAMPLE_DOCUMENTS = 400
SAMPLE_WORDS = 300
BUCKET_BITS = 16
LEXICON_WORDS = 2_000
# Training sequences are stitched together from stretches of different languages.
SEQUENCE = 32
STRETCHES = (4, 20)
EPOCHS = 5
BATCH = 256
RATE = 0.3
# A word of which this share of n-grams occurs in the sample is familiar.
FAMILIAR_GRAMS = 0.9
# Words remembered by a task before it starts afresh.
CACHE_WORDS = 1_000_000


@dataclass(frozen=True)
class Model:
    """``grams`` scores hashed n-grams, ``in_lexicon`` the membership in each language's lexicon.

    ``seen`` tells which n-grams the sample holds.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    in_lexicon: np.ndarray
    lexicon: dict[str, np.ndarray]
    transitions: np.ndarray
    seen: np.ndarray


def gram_features(found: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of words, one after the other, and where each word's begin.

    Words are put between marks.  All runs of two and three characters count, and
    at the marks also runs of four, which are beginnings and ends of three letters.
    """
    text = "".join([f"\x02{w}\x03" for w in found]).lower()
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    # Lower-casing may change a word's length, so its borders are read from the marks.
    word = np.cumsum(codes == 2) - 1
    # A row for each character with the runs that begin there; what crosses a border is left out.
    padded, owner = np.append(codes, [0, 0, 0]).astype(np.uint64), np.append(word, [-1, -1, -1])
    n = len(codes)
    hashes, inside = np.empty((n, 3), dtype=np.int64), np.empty((n, 3), dtype=bool)
    value = padded[:n].copy()
    for k in (1, 2, 3):
        value = (value ^ (value >> np.uint64(29)) ^ padded[k:n + k]) * np.uint64(0x9E3779B97F4A7C15)
        hashes[:, k - 1] = value >> np.uint64(64 - BUCKET_BITS)
        inside[:, k - 1] = owner[k:n + k] == word
    inside[:, 2] &= (codes == 2) | (padded[3:] == 3)
    counts = np.bincount(word, inside.sum(axis=1), len(found)).astype(np.int64)
    return hashes[inside], np.cumsum(counts) - counts


def forward_backward(scores: np.ndarray, transitions: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Probability of each label for each word of several sequences.

    ``scores`` holds the words of step 0 of all sequences, then those of step 1, and so on;
    ``active[t]`` sequences have a step t, always the first ones.
    """
    move = np.exp(transitions)
    likely = np.exp(scores - scores.max(axis=1, keepdims=True))
    ahead, back = likely.copy(), np.ones_like(likely)
    ends = np.cumsum(active)
    begins = ends - active
    steps = list(zip(begins.tolist(), ends.tolist(), active.tolist()))
    ahead[:ends[0]] /= ahead[:ends[0]].sum(axis=1, keepdims=True)
    for (last, _, _), (begin, end, n) in zip(steps, steps[1:]):
        now = ahead[begin:end]
        now *= ahead[last:last + n] @ move
        now /= now.sum(axis=1, keepdims=True)
    for (last, _, _), (begin, end, n) in zip(steps[-2::-1], steps[:0:-1]):
        before = (likely[begin:end] * back[begin:end]) @ move.T
        before /= before.sum(axis=1, keepdims=True)
        back[last:last + n] = before
    ahead *= back
    return ahead / ahead.sum(axis=1, keepdims=True)


def _gram_scores(grams: np.ndarray, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    counts = np.diff(np.append(starts, len(features)))
    return np.add.reduceat(grams[features], starts, axis=0) / np.sqrt(counts)[:, None]


def _familiar(model: Model, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each word looks like those of the model's languages."""
    counts = np.diff(np.append(starts, len(features)))
    return np.add.reduceat(model.seen[features], starts, dtype=np.int64) >= FAMILIAR_GRAMS * counts


def word_scores(model: Model, found: list[str], grams: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Score of each word for each language; ``grams`` are the words' features if they are at hand."""
    scores = _gram_scores(model.grams, *(grams or gram_features(found)))
    known = [(i, model.lexicon[w]) for i, w in enumerate(found) if w in model.lexicon]
    if known:
        rows, member = [i for i, _ in known], np.array([m for _, m in known])
        scores[rows] += member @ model.in_lexicon
    return scores


def fit(samples: list[tuple[str, list[str]]], seed: int = 3) -> Model:
    """Fit the field on ``(language, words)`` samples by stochastic gradient ascent."""
    random = np.random.default_rng(seed)
    languages = tuple(sorted({lang for lang, found in samples if found}))
    n = len(languages)
    by_language: list[list[list[str]]] = [[f for lang, f in samples if lang == name and f] for name in languages]
    lexicon: dict[str, np.ndarray] = {}
    for i, documents in enumerate(by_language):
        for word, times in Counter(w for d in documents for w in d).most_common(LEXICON_WORDS):
            if times > 1:
                lexicon.setdefault(word, np.zeros(n))[i] = 1.0
    vocabulary = sorted({w for documents in by_language for d in documents for w in d})
    number = {w: i for i, w in enumerate(vocabulary)}
    grams, in_lexicon, transitions = np.zeros((1 << BUCKET_BITS, n)), np.zeros((n, n)), np.zeros((n, n))
    seen = np.zeros(1 << BUCKET_BITS, dtype=bool)
    model = Model(languages, grams, in_lexicon, lexicon, transitions, seen)
    if not n:
        return model
    features, starts = gram_features(vocabulary)
    seen[features] = True
    ends = np.append(starts[1:], len(features))
    members = np.array([lexicon.get(w, np.zeros(n)) for w in vocabulary])

    # Stitched sequences, each a row of word numbers with the languages they come from.
    total = sum(len(d) for documents in by_language for d in documents)
    sequences = np.zeros((max(1, total // SEQUENCE), SEQUENCE), dtype=np.int64)
    labels = np.zeros_like(sequences)
    for row in range(len(sequences)):
        at, label = 0, int(random.integers(n))
        while at < SEQUENCE:
            document = by_language[label][int(random.integers(len(by_language[label])))]
            length = min(int(random.integers(*STRETCHES)), SEQUENCE - at, len(document))
            start = int(random.integers(len(document) - length + 1))
            sequences[row, at:at + length] = [number[w] for w in document[start:start + length]]
            labels[row, at:at + length] = label
            at, label = at + length, int(random.integers(n))

    squares = [np.full_like(x, 1e-2) for x in (grams, in_lexicon, transitions)]
    for _ in range(EPOCHS):
        for rows in np.array_split(random.permutation(len(sequences)), max(1, len(sequences) // BATCH)):
            found, gold = sequences[rows].T.ravel(), np.eye(n)[labels[rows].T.ravel()]
            distinct, where = np.unique(found, return_inverse=True)
            own = np.concatenate([np.arange(starts[i], ends[i]) for i in distinct])
            counts = ends[distinct] - starts[distinct]
            borders = np.cumsum(counts) - counts
            scores = _gram_scores(grams, features[own], borders) + members[distinct] @ in_lexicon
            chance = forward_backward(scores[where], transitions, np.full(SEQUENCE, len(rows)))
            error = gold - chance
            pull = np.zeros((len(distinct), n))
            np.add.at(pull, where, error)
            changes = [np.zeros_like(grams), members[distinct].T @ pull, np.zeros((n, n))]
            np.add.at(changes[0], features[own], np.repeat(pull / np.sqrt(counts)[:, None], counts, axis=0))
            # Expected changes of language, taken as independent given each word's chances.
            changes[2] = gold[:-len(rows)].T @ gold[len(rows):] - chance[:-len(rows)].T @ chance[len(rows):]
            for value, change, square in zip((grams, in_lexicon, transitions), changes, squares):
                change /= len(rows)
                square += change ** 2
                value += RATE * change / np.sqrt(square)
    return model


def sample(labelled: DataFrame) -> list[tuple[str, list[str]]]:
    """A bounded sample of ``labelled`` (doc_id, text, lang) for ``fit``.

    From each language come the SAMPLE_DOCUMENTS documents with the smallest hashes,
    and from each of them SAMPLE_WORDS words in a row, from a hashed place on.
    """
    first = Window.partitionBy("lang").orderBy("_hash", "doc_id")
    known = (labelled.where("lang is not null and text is not null")
             .select("doc_id", "lang", F.xxhash64(F.lit("sample"), F.col("doc_id")).alias("_hash")))
    # Hashes are even, so the smallest ones lie below a bound that few others do, and a common
    # language brings no more rows to its task than any other.
    place = F.col("_hash") / 2.0 ** 64 + 0.5
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("_size"))
    chosen = (
        known.join(bounded_broadcast(cut_lineage(sizes)), "lang").where(place * F.col("_size") <= 4 * SAMPLE_DOCUMENTS)
        .withColumn("_place", F.row_number().over(first))
        .where(F.col("_place") <= SAMPLE_DOCUMENTS)
        .select("doc_id", "lang", "_hash")
    )
    found = words(F.col("text"))
    start = F.pmod(F.col("_hash"), F.greatest(F.size("_words") - SAMPLE_WORDS, F.lit(0)) + 1).cast("int") + 1
    rows = (
        labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
        .select("lang", "_hash", found.alias("_words"))
        .select("lang", "_hash", F.slice("_words", start, SAMPLE_WORDS).alias("_words"))
        .collect()
    )
    return [(r[0], r[2]) for r in sorted(rows, key=lambda r: (r[0], r[1], r[2]))]


def label_texts(model: Model, texts: list[str], known: dict[str, int], scores: list[np.ndarray]) -> list[tuple[str, float, float]]:
    """Language, its share and the share of familiar words of each text.

    ``known`` and ``scores`` keep the words seen before; the last column says which are familiar.
    """
    cut = [t.split() for t in texts]
    new = set().union(*cut).difference(known)
    if len(known) + len(new) > CACHE_WORDS:
        known.clear()
        scores[0] = scores[0][:0]
        new = set().union(*cut)
    if new:
        found = sorted(new)
        known.update(zip(found, range(len(known), len(known) + len(found))))
        grams = gram_features(found)
        rows = np.column_stack([word_scores(model, found, grams), _familiar(model, *grams)])
        scores[0] = np.concatenate([scores[0], rows.astype(np.float32)])
    lengths = np.array([len(w) for w in cut])
    longest_first = np.argsort(-lengths, kind="stable")
    cut = [cut[i] for i in longest_first]
    numbers = np.fromiter((i for w in cut for i in map(known.__getitem__, w)), dtype=np.int64, count=lengths.sum())
    sizes = lengths[longest_first]
    begins = np.cumsum(sizes) - sizes
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    step = np.repeat(np.arange(len(active)), active)
    owner = np.arange(len(step)) - np.repeat(np.cumsum(active) - active, active)
    found_scores = scores[0][numbers[begins[owner] + step]]
    chance = forward_backward(found_scores[:, :-1], model.transitions.astype(np.float32), active)
    familiar = np.bincount(owner, found_scores[:, -1], len(cut)) / sizes
    share = np.stack([np.bincount(owner, chance[:, k], len(cut)) for k in range(chance.shape[1])], axis=1)
    share /= share.sum(axis=1, keepdims=True)
    out: list[tuple[str, float, float]] = [("", 0.0, 0.0)] * len(cut)
    for place, row, own in zip(longest_first.tolist(), share, familiar.tolist()):
        best = int(row.argmax())
        out[place] = (model.languages[best], min(1.0, float(row[best])), own)
    return out


def predict(text: Column, model: Model) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``familiar`` for a text column.

    ``familiar`` is the share of words that look like those of any language of the model.

    Texts that are null or hold no letter, and all texts if the model knows no language, are
    undetermined with score 0.
    """

    model = replace(model, grams=model.grams.astype(np.float32))

    @pandas_udf("lang_pred string, score double, familiar double")
    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        scores = [np.zeros((0, len(model.languages) + 1), dtype=np.float32)]
        for texts in batches:
            out: list[tuple[str, float, float]] = [(UNDETERMINED, 0.0, 0.0)] * len(texts)
            lettered = texts.where(texts.map(lambda t: t is not None and any(map(str.isalpha, t))), None)
            for rows in blocks(lettered, 4_000_000 // max(4, len(model.languages))) if model.languages else ():
                for i, found in zip(rows, label_texts(model, [texts[i] for i in rows], known, scores)):
                    out[i] = found
            yield pd.DataFrame(out, columns=["lang_pred", "score", "familiar"])

    return labelled(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart to measure accuracy; a third of them are."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_on(labelled: DataFrame) -> Model:
    """The model of a table of ``doc_id``, ``text`` and ``lang``."""
    return fit(sample(labelled))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs``.

    Repeated rows are labelled alike; other columns are neither used nor returned.
    """
    return docs.select("doc_id", predict(F.col("text"), model).alias("_found")).select(
        "doc_id", "_found.lang_pred", "_found.score")
