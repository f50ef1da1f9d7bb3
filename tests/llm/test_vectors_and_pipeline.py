"""Vector duplicates and components against plain computations, and the whole pipeline."""

from __future__ import annotations

import random

import corpus_pipeline
import numpy as np
from llm_rows import ODD, documents
from pyspark.sql import functions as F

from salesframe.llm import embedding_dedup
from salesframe.llm.graph import connected_components


def test_components_of_paths_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(201, 200), (200, 201), (7, 7), (None, 3)]
    random.Random(1).shuffle(links)
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MOST_IN_TASK", 50)
    noise = np.random.default_rng(1)
    centres = noise.normal(size=(60, 16))
    vectors = np.concatenate([centres + noise.normal(size=centres.shape) * s for s in (0, 0, 0.1, 0.15, 0.2, 0.3)])
    labels = [int(i) for i in np.arange(len(vectors)) % 60 % 3]
    rows = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1),
           (904, rows[0][1], None), (905, [float("inf")] * 16, 0), (906, [1.0], 0), (907, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as id", "2 as cells")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)) & ~np.eye(len(rows), dtype=bool)
    found = sum(got[i].n_links for i in range(len(rows)))
    assert 0.95 * linked.sum() <= found <= linked.sum() and all(got[i].n_links <= linked[i].sum() for i in range(len(rows)))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 908))
    assert all(got[i].kept == (got[i].component_id == i) for i in got)
    assert embedding_dedup.near_duplicates(table.limit(0)).count() == 0


def test_stages_keep_columns_and_take_effect(spark, tables_dir):
    docs = spark.read.parquet(tables_dir + "/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, tables_dir)
        assert kept.columns == docs.columns
    assert corpus_pipeline.run(spark, tables_dir).where("lossless").count() > 0


def test_stages_leave_a_caller_s_columns_alone(spark, tables_dir):
    names = ["size", "source_size", "target", "copies", "taken", "_at", "component_id", "score"]
    docs = spark.read.parquet(tables_dir + "/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables_dir)
    rows = docs.select("doc_id", *names).collect()
    assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)


def test_texts_in_several_known_languages_stay(spark):
    # Three invented languages, and words of none of them.
    rnd = random.Random(2)
    parts = {lang: ["".join(rnd.choices(letters, k=4)) for _ in range(60)]
             for lang, letters in (("x", "abc"), ("y", "lmn"), ("z", "rst"), (None, "дежзик"))}
    rows = [(i, " ".join(rnd.choices(parts[lang], k=60)), lang) for i, lang in enumerate("xyz" * 20)]
    rows += [(100, " ".join(w for lang in "xyz" for w in parts[lang][:20]), None), (101, " ".join(parts[None]), None)]
    kept = {r.doc_id for r in corpus_pipeline.identify_language(spark, documents(spark, rows), "").collect()}
    assert kept == {*range(60), 100}


def test_stages_on_odd_and_empty_documents(spark, tables_dir):
    for rows in (documents(spark, ODD), documents(spark, ODD).limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, rows, tables_dir).collect()
    # An invented credential.
    secret = documents(spark, [(1, 'token = "0123456789abcdef0123"'), (2, "clean text")])
    redacted = {r.doc_id: r for r in corpus_pipeline.redact_secrets(spark, secret, "").collect()}
    assert redacted[1].text == 'token = "[SECRET]"' and redacted[1].n_chars == 18 and redacted[2].text == "clean text"
