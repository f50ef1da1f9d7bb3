"""Near-duplicate vectors through an inverted multi-index.

The two halves of a vector are quantised with a codebook each, and the pairs of codewords
form a grid of cells.  Every vector lies in its nearest cell and visits the nearest cells
in order of distance, as many as the wanted recall takes; what it meets there is
verified by cosine in double precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from salesframe.functions.labels import bounded_broadcast
from salesframe.llm.graph import connected_components
from salesframe.llm.text import cut_lineage

LEAST_COSINE = 0.93
RECALL = 0.98
# The codebooks are fitted on this many vectors at most.
SAMPLE_VECTORS = 10_000
# Wanted vectors per cell, and the most codewords for a half.
CELL_VECTORS = 100
MOST_CODEWORDS = 1_024
# Cells with more residents or visitors than this are worked on in several tasks.
MOST_IN_TASK = 4_000


@dataclass(frozen=True)
class Index:
    """Codebooks for the halves of unit vectors, and how many cells each vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cells of each row of unit vectors by distance, the first ``visits`` ones.

        The codewords of each half are sorted by distance.  The pair of the i-th and the j-th has
        (i + 1) * (j + 1) - 1 pairs before it that are no farther, so only pairs with few enough are
        looked at.
        """
        half = self.first.shape[1]
        near, far = (((vectors[:, part][:, None] - book[None]) ** 2).sum(axis=2) for part, book in
                     ((slice(half), self.first), (slice(half, None), self.second)))
        a, b = near.argsort(axis=1, kind="stable"), far.argsort(axis=1, kind="stable")
        pairs = [(i, j) for i in range(len(self.first)) for j in range(min(len(self.second), self.visits // (i + 1)))]
        i, j = np.array(pairs).T
        rows = np.arange(len(vectors))[:, None]
        total = near[rows, a[:, i]] + far[rows, b[:, j]]
        order = total.argsort(axis=1, kind="stable")[:, :self.visits]
        return (a[:, i] * len(self.second) + b[:, j])[rows, order]


def units(vectors, width: int | None = None) -> np.ndarray:
    """Unit vectors as rows of doubles, cut or filled with zeros to ``width``."""
    width = width or max(map(len, vectors))
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:min(width, len(vector))] = vector[:width]
    # Scaling by the largest part first keeps the squares in range.
    out /= np.maximum(np.abs(out).max(axis=1, keepdims=True), 1e-300)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def _codebook(points: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    words = points[random.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(10):
        nearest = np.concatenate([((words ** 2).sum(axis=1) - 2 * block @ words.T).argmin(axis=1)
                                  for block in np.array_split(points, len(points) // 1000 + 1)])
        sums, counts = np.zeros_like(words), np.bincount(nearest, minlength=len(words))
        np.add.at(sums, nearest, points)
        words[counts > 0] = sums[counts > 0] / counts[counts > 0][:, None]
    return words


def fit_index(sample: list, n: int, least: float = LEAST_COSINE, recall: float = RECALL, seed: int = 5) -> Index:
    """Fit codebooks on a sample of ``n`` vectors and find out how many cells to visit.

    Each sampled vector is turned by the widest angle that still links, in a random direction.
    The cell where it ends up must be among the first ``visits`` ones for ``recall`` of them.  Real
    neighbours are closer, so more of them are met.
    """
    random = np.random.default_rng(seed)
    vectors = units(sample)
    half = max(1, vectors.shape[1] // 2)
    k = int(min(MOST_CODEWORDS, max(2, (n / CELL_VECTORS) ** 0.5)))
    first, second = _codebook(vectors[:, :half], k, random), _codebook(vectors[:, half:], k, random)
    probes = vectors[random.choice(len(vectors), min(2_000, len(vectors)), replace=False)]
    aside = random.normal(size=probes.shape)
    aside -= (aside * probes).sum(axis=1, keepdims=True) * probes
    turned = least * probes + (1 - least ** 2) ** 0.5 * aside / np.maximum(
        np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    home = Index(first, second, 1).nearest_cells(turned)
    visits = 1
    while True:
        met = (Index(first, second, visits).nearest_cells(probes) == home).any(axis=1).mean()
        if met >= recall or visits >= len(first) * len(second):
            return Index(first, second, visits)
        visits = min(visits + max(1, visits // 4), len(first) * len(second))


def link_block(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between the visitors and the residents of a cell: a row for each vector that has any.

    ``n_links`` counts the vector's links, copies included.  A resident counts a link itself only if it
    doesn't visit the visitor's cell, where it would count it as a visitor.  ``tied`` is the smallest id that links lead to
    within the cell, which keeps what is connected together without listing all pairs.
    """
    here, there = rows[rows.resident], rows[~rows.resident]
    empty = pd.DataFrame({"id": [], "n_links": [], "tied": []}).astype("int64")
    if here.empty or there.empty:
        return empty
    residents, visitors = units(list(here.embedding)), units(list(there.embedding))
    blocks = [slice(at, at + 500) for at in range(0, len(visitors), 500)]
    near = [visitors[block] @ residents.T >= least for block in blocks]
    ids = np.union1d(here.id, there.id)
    at_home, away = np.searchsorted(ids, here.id), np.searchsorted(ids, there.id)

    tied, top = np.arange(len(ids)), len(ids)
    while True:
        before = tied.copy()
        for block, met in zip(blocks, near):
            np.minimum.at(tied, away[block], np.where(met, tied[at_home], top).min(axis=1))
            np.minimum.at(tied, at_home, np.where(met, tied[away[block]][:, None], top).min(axis=0))
        tied = tied[tied]
        if (tied == before).all():
            break

    # Which residents visit the home of which visitor.
    homes, home = np.unique(there.home, return_inverse=True)
    cells = np.stack(here.cells.values)
    place = np.searchsorted(homes, cells).clip(max=len(homes) - 1)
    resident, visit = np.nonzero(homes[place] == cells)
    returns = np.zeros((len(homes), len(residents)), dtype=bool)
    returns[place[resident, visit], resident] = True

    links, linked = np.zeros(len(ids)), np.zeros(len(ids), dtype=bool)
    for block, met in zip(blocks, near):
        linked[away[block][met.any(axis=1)]] = linked[at_home[met.any(axis=0)]] = True
        met &= away[block][:, None] != at_home
        np.add.at(links, away[block], met @ here.copies.values.astype(float))
        np.add.at(links, at_home, there.copies.values[block].astype(float) @ (met & ~returns[home[block]]))
    return pd.DataFrame({"id": ids, "n_links": links.astype(np.int64), "tied": ids[tied]})[linked]


def near_duplicates(vectors: DataFrame, least: float = LEAST_COSINE, recall: float = RECALL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Vectors are linked if their labels are equal and their cosine is at least ``least``.
    ``component_id`` is the smallest vec_id reachable by links, and ``kept`` says whether it is the row's
    own.  Vectors that are null, zero or of another length, or hold null or non-finite parts, and
    vectors without label link with nothing.  Equal vectors are compared as one, and repeated rows
    count as vectors of their own.  Other columns are left out.
    """
    # Floats stay as short as they came; cosines are computed in double precision all the same.
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast(kind).alias("embedding"))
    sound = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
             & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
             & F.exists("embedding", lambda x: x != 0))
    classes = cut_lineage(vectors.where(sound).groupBy("label", "embedding")
                          .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    n = classes.count()
    alone = F.lit(0).cast("long")
    if not n:
        return vectors.select("vec_id", alone.alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = classes.select("embedding").orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).collect()
    index = fit_index([r[0] for r in sample], n, least, recall)
    width = index.first.shape[1] + index.second.shape[1]

    @pandas_udf("array<int>")
    def cells(embeddings: pd.Series) -> pd.Series:
        found = [index.nearest_cells(units(list(part), width)) for part in
                 (embeddings[at:at + 500] for at in range(0, len(embeddings), 500)) if len(part)]
        return pd.Series([row for part in found for row in part.astype(np.int32)], dtype=object)

    placed = cut_lineage(classes.withColumn("cells", cells("embedding")).withColumn("home", F.get("cells", F.lit(0))))
    key = ["label", "width", "cell"]
    placed = placed.withColumn("width", F.size("embedding"))
    visitors = placed.withColumn("cell", F.explode("cells")).withColumn("cells", F.lit(None).cast("array<int>"))
    both = placed.withColumns({"cell": F.col("home"), "resident": F.lit(True)}).unionByName(
        visitors.withColumn("resident", F.lit(False)))
    # Crowded cells are cut: each part of the residents meets each part of the visitors.
    crowded = (both.groupBy(*key).agg(F.count_if("resident").alias("_r"), F.count_if(~F.col("resident")).alias("_v"))
               .where(F.greatest("_r", "_v") > MOST_IN_TASK)
               .select(*key, F.ceil(F.col("_r") / MOST_IN_TASK).cast("int").alias("_r"),
                       F.ceil(F.col("_v") / MOST_IN_TASK).cast("int").alias("_v")))
    parts_r, parts_v = F.greatest(F.coalesce("_r", F.lit(1)), F.lit(1)), F.greatest(F.coalesce("_v", F.lit(1)), F.lit(1))
    own = F.when(F.col("resident"), F.pmod(F.xxhash64("id"), parts_r)).otherwise(F.pmod(F.xxhash64("id"), parts_v))
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("resident"), parts_v).otherwise(parts_r) - 1))
    dealt = (both.join(bounded_broadcast(crowded), key, "left").withColumns({"_own": own, "_other": other})
             .withColumn("_part", F.when(F.col("resident"), F.struct(F.col("_own").cast("int").alias("r"), F.col("_other").alias("v")))
                         .otherwise(F.struct(F.col("_other").alias("r"), F.col("_own").cast("int").alias("v"))))
             .select(*key, "_part", "id", "copies", "home", "cells", "resident", "embedding"))
    found = cut_lineage(dealt.groupBy(*key, "_part").applyInPandas(
        lambda rows: link_block(rows, least), "id long, n_links long, tied long"))
    components = connected_components(found.select("id", "tied"))
    labels = (placed.select("label", "embedding", "id", "copies")
              .join(found.groupBy("id").agg(F.sum("n_links").alias("_links")), "id", "left")
              .join(components, F.col("id") == F.col("node"), "left")
              .select(F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
                      (F.coalesce("_links", alone) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    matches = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    return (vectors.join(labels, matches, "left")
            .select("vec_id", F.coalesce("n_links", alone).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
