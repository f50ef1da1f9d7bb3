"""Words, word counts and small storage helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, functions as F

from salesframe.session import work_dir

# A word is a run of characters other than space, tab and the ASCII line breaks.
# In Python, bytes.split() cuts UTF-8 text at exactly these characters.
SPACES = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def n_words(text: Column) -> Column:
    """Number of words of a text as a long; 0 for null."""
    return F.size(words(text)).cast("long")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def blocks(texts: Iterable[str | None], most_chars: int = 4_000_000) -> Iterator[list[int]]:
    """Positions of the texts that aren't null, in blocks of about ``most_chars`` characters.

    A longer text has a block of its own, so memory is bounded by the longest text.
    """
    rows, chars = [], 0
    for i, text in enumerate(texts):
        if text is None:
            continue
        if rows and chars + len(text) > most_chars:
            yield rows
            rows, chars = [], 0
        rows.append(i)
        chars += len(text)
    if rows:
        yield rows
