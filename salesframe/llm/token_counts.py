"""Unigram token counts with the work of equal word beginnings shared.

A text's token count is that of its most likely segmentation into vocabulary pieces.
The distinct words of a block are visited in sorted order, which is a walk through
their trie: the best scores up to the end of a shared beginning are computed once and
kept on the way down.  Each word's count is stored at its end, and a text's count is the
sum over its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from salesframe.llm.piece_model import SPACE, PieceModel, pretokens
from salesframe.llm.text import blocks

# Words remembered by a task before it starts afresh.
CACHE_WORDS = 1_000_000


def piece_scores(model: PieceModel) -> dict[str, float]:
    """Log-likelihoods by Zipf's law: the piece of rank r is taken to be 1/r as likely as the first."""
    order = sorted(model.ids, key=lambda p: (len(p) > 1 and not p.strip(SPACE), model.ids[p]))
    scores = {piece.replace(SPACE, " "): -math.log(rank) for rank, piece in enumerate(order, 1)}
    total = math.log(sum(math.exp(s) for s in scores.values()))
    return {piece: score - total for piece, score in scores.items()}


def count_words(words: list[str], scores: dict[str, float]) -> Iterator[tuple[str, int]]:
    """Each word with its token count; ``words`` are distinct and sorted.

    ``best`` and ``counts`` hold, for each character of the current path through the trie, the
    score and the number of tokens of the best segmentation that ends there; of
    segmentations that score alike, the one with the longer last piece counts.  A character without a
    piece costs more than any piece and takes one token for each byte.
    """
    unknown = min(scores.values()) - 10.0
    # Every ending of a piece is listed, so the search for last pieces stops where none is longer.
    endings: dict[str, float] = {piece[k:]: -math.inf for piece in scores for k in range(1, len(piece))}
    score_of = (endings | scores).get
    best, counts = [0.0], [0]
    previous = ""
    for word in words:
        shared = 0
        for a, b in zip(previous, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], counts[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, count = -math.inf, 0
            for start in range(end - 1, -1, -1):
                score = score_of(word[start:end])
                if score is None:
                    break
                if (score := score + best[start]) >= top and score > -math.inf:
                    top, count = score, counts[start] + 1
            if count == 0:
                size = len(word[end - 1].encode())
                top, count = best[end - 1] + unknown * size, counts[end - 1] + size
            best.append(top)
            counts.append(count)
        previous = word
        yield word, counts[-1]


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id`` and ``n_tokens`` for each row of ``docs``.

    A null text has a null count, an empty one 0.  Repeated rows are counted alike; other
    columns are left out.
    """
    scores = piece_scores(model)

    @pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for texts in batches:
            out = pd.Series([None] * len(texts), dtype="Int64")
            for rows in blocks(texts):
                cut = [pretokens(texts[i]) for i in rows]
                new = set().union(*cut)
                new.difference_update(known)
                if len(known) + len(new) > CACHE_WORDS:
                    known.clear()
                    new = set().union(*cut)
                known.update(count_words(sorted(new), scores))
                out[rows] = [sum(map(known.__getitem__, words)) for words in cut]
            yield out

    return docs.select("doc_id", count("text").alias("n_tokens"))
