"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its shingles' hashes have
it set, so similar documents get fingerprints that differ in few bits.  ``linked`` finds
all pairs within a bit distance through signatures with one bit deleted.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from salesframe.llm.graph import connected_components
from salesframe.llm.text import cut_lineage

SHINGLE = 4
HASH_SEED = 42
MOST_BITS = 4
# In place of a deleted bit's position where none is deleted.
WHOLE = 64
# From this many fingerprints on, pairs of segments are indexed.
PAIRS_FROM = 1_000_000_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of a text; 0 if it has no word.

    A-Z is lower-cased.  A text with fewer words than a shingle is one shingle.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(found) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:n].tolist(), ends[-n:].tolist())], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """Fingerprints of a text column as signed longs."""

    @pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).astype(np.int64))

    return of_texts(text)


def deletion_masks(n: int, bits: int) -> list[int]:
    """Groups of bit positions, one of which holds at most one of ``bits`` differing bits.

    Cut into more than half as many segments as bits may differ, a fingerprint has
    such a segment.  For very many fingerprints single segments are too common: then the
    groups are pairs of segments, of which there are ``bits`` + 1, so that two of them hold at most one
    differing bit.
    """
    segments = bits // 2 + 1 if n < PAIRS_FROM else bits + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    single = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return single if n < PAIRS_FROM else [a | b for a, b in combinations(single, 2)]


def linked(prints: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of ids whose fingerprints differ in 1 to ``bits`` bits, each once.

    ``prints`` has distinct ``fingerprint`` values with an ``id``.  Each fingerprint is indexed
    under every group of bits as it is, and once more for each bit of the group with
    that bit deleted.  Under a deleted bit, fingerprints that have it clear only meet those that have it
    set.  Pairs that meet are verified within the join, and count under the first group where they
    meet.
    """
    masks = deletion_masks(prints.count(), bits)

    def signed(value: int) -> int:
        return value - (1 << 64) if value >> 63 else value

    # (number of the signature, deleted bit or 0, bits that remain); constants, so folded into one value.
    kinds = [(g * 128 + p, 1 << p if p < 64 else 0, mask & ~(1 << p)) for g, mask in enumerate(masks)
             for p in (*(p for p in range(64) if mask >> p & 1), WHOLE)]
    kinds = F.array(*[F.struct(F.lit(at).alias("at"), F.lit(signed(bit)).cast("long").alias("bit"),
                               F.lit(signed(rest)).cast("long").alias("rest")) for at, bit, rest in kinds])

    def signatures(bit_set: bool, names: list[str]) -> DataFrame:
        deleted = F.col("fingerprint").bitwiseAND(F.col("_k.bit"))
        fits = (F.col("_k.bit") == 0) | ((deleted != 0) if bit_set else (deleted == 0))
        return (prints.select("id", "fingerprint", F.explode(kinds).alias("_k")).where(fits)
                .select(F.col("id").alias(names[0]), F.col("fingerprint").alias(names[1]),
                        F.xxhash64("_k.at", F.col("fingerprint").bitwiseAND(F.col("_k.rest"))).alias("_key"),
                        F.col("_k.at").cast("short").alias(names[2])))

    clear, found = signatures(False, ["a", "_fa", "_at"]), signatures(True, ["b", "_fb", "_bt"])
    differ = F.col("_fa").bitwiseXOR(F.col("_fb"))
    # Exact groups hold both orders of a pair.
    meets = (F.col("_at") == F.col("_bt")) & (F.bit_count(differ) <= bits) & (
        (F.col("_at") % 128 != WHOLE) | (F.col("_fa") < F.col("_fb")))
    for g, mask in enumerate(masks[:-1]):
        meets = meets & ((F.col("_at") < (g + 1) * 128) | (F.bit_count(differ.bitwiseAND(F.lit(signed(mask)))) > 1))
    return clear.join(found, "_key").where(meets).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` in hexadecimal and ``component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``bits`` bits, and ``component_id`` is the
    smallest doc_id reachable.  Texts that are null or have no word share the fingerprint 0.
    Equal fingerprints are one node of the graph, so groups of copies, of whatever size, aren't
    expanded.  Rows without doc_id are labelled but lend no id.  Other columns are left out.
    """
    prints = cut_lineage(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    components = connected_components(linked(distinct.where("id is not null"), bits))
    labels = (distinct.join(components, F.col("id") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = SHINGLE, bits: int = MOST_BITS) -> DataFrame:
    """The documents without those that a near duplicate with a smaller doc_id stands for.

    Repeated rows are kept once; all columns stay as they are.
    """
    found = near_duplicates(docs, shingle, bits)
    gone = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)
