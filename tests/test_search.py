"""Product search: exact ranking against brute force, ties, reuse, approximate recall."""

from __future__ import annotations

import os

import numpy as np
import pytest

from salesframe.functions.text import with_embedding
from salesframe.operators import search


def test_top_k_distances_and_id_ties():
    ids = np.array(["a", "b", "c", "d"], dtype=object)
    mat = np.array([[1, 0], [0.70710678, 0.70710678], [0, 1], [1, 0]], dtype=np.float32)
    out = search._top_k(["q"], [np.array([1, 0], dtype=np.float32)], [4], ids, mat)
    assert list(out["id"]) == ["a", "d", "b", "c"]
    assert list(out["distance"]) == pytest.approx([0.0, 0.0, 0.292893, 1.0], abs=1e-6)


def _docs(spark):
    # Made-up catalog lines in the extract's "name | category / sub-category" form.
    names = ["Oak desk large", "Oak desk small", "Steel chair", "Printer paper white",
             "Printer paper recycled", "Wireless phone", "Phone case", "Binder red",
             "Binder blue", "Labels pack", "Oak desk large"]
    return spark.createDataFrame([(f"P-{i:02d}", f"{n} | Cat / Sub", "Cat", "Sub") for i, n in enumerate(names)],
                                 "id string, document string, category string, sub_category string")


def _requests(spark):
    texts = ["oak desk", "PRINTER   paper", "printer paper", "", None, "zzz", "phone"]
    return spark.createDataFrame([(i, None, t, n) for i, (t, n) in
                                  enumerate(zip(texts, [3, None, 2, 5, 5, 2, 0]))],
                                 "request_id bigint, asked_at timestamp_ntz, query_text string, n_results int")


def test_vectors_are_unit_length_and_repeatable(spark):
    vecs = search.embed_documents(_docs(spark)).collect()
    for r in vecs:
        assert float(np.linalg.norm(np.array(r["embedding"]))) == pytest.approx(1.0, abs=1e-5)
    by_id = {r["id"]: np.array(r["embedding"]) for r in vecs}
    assert np.allclose(by_id["P-00"], by_id["P-10"])


def test_exact_search_matches_brute_force(spark):
    vectors = search.embed_documents(_docs(spark)).cache()
    got = search.product_search_requests(_requests(spark), vectors).collect()
    vec = {r["id"]: np.array(r["embedding"], dtype=np.float64) for r in vectors.collect()}
    ids = sorted(vec)
    queries = with_embedding(spark.createDataFrame([("oak desk",), ("printer paper",), ("zzz",)], "q string"),
                             "q", "q", "v").collect()
    qv = {r["q"]: np.array(r["v"], dtype=np.float64) for r in queries}
    per_request = {}
    for r in got:
        per_request.setdefault(r["request_id"], []).append((r["rank"], r["product_id"], r["distance"]))
    assert set(per_request) == {0, 1, 2, 5}
    for rid, text, k in [(0, "oak desk", 3), (1, "printer paper", 5), (2, "printer paper", 2), (5, "zzz", 2)]:
        dist = {i: 1.0 - float(qv[text] @ vec[i]) for i in ids}
        expected = sorted(ids, key=lambda i: (round(dist[i], 6), i))[:k]
        rows = sorted(per_request[rid])
        assert [p for _, p, _ in rows] == expected
        assert [d for _, _, d in rows] == pytest.approx([dist[i] for i in expected], abs=1e-5)


def test_vector_table_reuses_a_stored_collection(spark, tmp_path):
    path = os.path.join(str(tmp_path), "vectors")
    first = search.product_vector_table(spark, _docs(spark), path)
    assert first.count() == 11
    other = _docs(spark).limit(2)
    assert search.product_vector_table(spark, other, path).count() == 11
    assert search.product_vector_table(spark, other, path, rebuild=True).count() == 2


def test_exact_search_is_complete_over_many_blocks(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3500, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[3400:] = points[:100]
    vectors = spark.createDataFrame([(f"P{i:04d}", [float(x) for x in p]) for i, p in enumerate(points)],
                                    "id string, embedding array<double>")
    queries = spark.createDataFrame([(f"q{i}", k, [float(x) for x in points[i]]) for i, k in enumerate([1, 2, 7, 3500])],
                                    "qkey string, k int, qvec array<double>")
    got = search.exact_search(queries, vectors, group_queries=2, group_products=300).collect()
    for i, k in enumerate([1, 2, 7, 3500]):
        dist = np.round(1 - points @ points[i], 9)
        expected = [f"P{j:04d}" for j in np.lexsort((np.arange(3500), dist))[:k]]
        assert [r.id for r in sorted((r for r in got if r.qkey == f"q{i}"), key=lambda r: r["rank"])] == expected


def test_approximate_search_fills_up_from_further_clusters(spark):
    vectors = spark.createDataFrame([(f"P{i}", i % 4, [float(i % 4 == c) + 0.01 * i for c in range(4)]) for i in range(20)],
                                    "id string, cluster int, embedding array<double>")
    queries = spark.createDataFrame([("q", 12, [1.0, 0.0, 0.0, 0.0]), ("r", 50, [0.0, 1.0, 0.0, 0.0])],
                                    "qkey string, k int, qvec array<double>")
    got = search.approximate_search(queries, vectors, np.eye(4), probes=1).groupBy("qkey").count().collect()
    assert dict(map(tuple, got)) == {"q": 12, "r": 20}


def test_approximate_search_recall(spark):
    rng = np.random.default_rng(9)
    centers = rng.normal(size=(6, 16))
    pts = np.concatenate([c + 0.1 * rng.normal(size=(40, 16)) for c in centers])
    pts = pts / np.linalg.norm(pts, axis=1, keepdims=True)
    vectors = spark.createDataFrame(
        [(f"P{i:03d}", "doc", "c", "s", [float(x) for x in p]) for i, p in enumerate(pts)],
        "id string, document string, category string, sub_category string, embedding array<float>")
    qs = pts[rng.choice(len(pts), 30, replace=False)] + 0.05 * rng.normal(size=(30, 16))
    qs = qs / np.linalg.norm(qs, axis=1, keepdims=True)
    queries = spark.createDataFrame([(f"q{i}", 5, [float(x) for x in q]) for i, q in enumerate(qs)],
                                    "qkey string, k int, qvec array<float>")
    exact = {(r["qkey"], r["id"]) for r in search.exact_search(queries, vectors).collect()}
    assigned, centroids = search.build_index(vectors, clusters=6)
    assigned = assigned.cache()
    approx = {(r["qkey"], r["id"]) for r in
              search.approximate_search(queries, assigned, centroids, probes=2).collect()}
    assert len(approx & exact) / len(exact) >= 0.9
    # Cutting clusters into small parts and salts changes the work split, not the answer.
    split = {(r["qkey"], r["id"]) for r in search.approximate_search(
        queries, assigned, centroids, probes=2, group_queries=3, group_products=7).collect()}
    assert split == approx


def _meaning(log_path):
    """A small made-up model: one axis for furniture, one for paper, one for the rest."""
    kinds = [("desk", "chair", "mesa"), ("paper", "labels", "papel"), ("",)]

    def load():
        with open(log_path, "a") as log:
            log.write("loaded\n")

        def encode(texts):
            with open(log_path, "a") as log:
                log.writelines(f"text {t}\n" for t in texts)
            return np.array([[3.0 * any(w in t.lower() for w in kind) for kind in kinds] for t in texts])

        return encode

    return load


def test_a_caller_s_encoder_decides_what_is_near(spark, tmp_path):
    encoder = _meaning(str(tmp_path / "log"))
    vectors = search.product_vector_table(spark, _docs(spark), str(tmp_path / "v"), encoder=encoder)
    assert {len(r.embedding) for r in vectors.collect()} == {3}
    requests = spark.createDataFrame([(1, None, "mesa", 4), (2, None, "papel", 3)],
                                     "request_id bigint, asked_at timestamp_ntz, query_text string, n_results int")
    found = search.product_search_requests(requests, vectors, encoder=encoder).collect()
    near = {i: {r.product_id for r in found if r.request_id == i} for i in (1, 2)}
    assert near == {1: {"P-00", "P-01", "P-02", "P-10"}, 2: {"P-03", "P-04", "P-09"}}


def test_refreshing_vectors_embeds_only_what_differs(spark, tmp_path):
    log, path = tmp_path / "log", str(tmp_path / "v")
    encoder = _meaning(str(log))

    def refresh(docs):
        log.write_text("")
        counts = tuple(search.refresh_vectors(spark, docs, path, encoder=encoder).first())
        texts = [line for line in log.read_text().splitlines() if line.startswith("text")]
        stored = search.product_vector_table(spark, docs, path, encoder=encoder)
        anew = search.embed_documents(docs, encoder=encoder)
        assert sorted(map(tuple, stored.select(*anew.columns).collect())) == sorted(map(tuple, anew.collect()))
        return counts, texts

    docs = _docs(spark)
    assert refresh(docs)[0] == (11, 0, 0, 0)
    # One product vanishes, one is renamed and one is new.
    other = docs.where("id <> 'P-02'").selectExpr("id", "if(id = 'P-05', 'Desk phone', document) as document", "category", "sub_category")
    other = other.union(spark.createDataFrame([("P-99", "Paper tray", "Cat", "Sub")], other.schema))
    counts, texts = refresh(other)
    assert counts == (1, 1, 1, 9) and sorted(texts) == ["text Desk phone", "text Paper tray"]
    assert refresh(other) == ((0, 0, 0, 11), [])
    # A model that fails leaves the old vectors.
    def broken():
        raise RuntimeError("no model")
    with pytest.raises(Exception, match="no model"):
        search.refresh_vectors(spark, docs, path, encoder=broken)
    assert refresh(other) == ((0, 0, 0, 11), [])
