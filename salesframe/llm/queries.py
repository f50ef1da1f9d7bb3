"""The corpus operators applied to whole tables; each takes a session and the tables' folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from salesframe.llm import (
    collocations,
    embedding_dedup,
    language_id,
    licences,
    mixing,
    piece_model,
    quality_rules,
    repeated_spans,
    secret_scan,
    sentence_pieces,
    simhash,
    token_counts,
    toxicity,
)
from salesframe.llm.text import cut_lineage


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document as SentencePiece ids with merge dropout."""
    return sentence_pieces.encode(_documents(spark, sf_dir), piece_model.load())


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind and their places."""
    return secret_scan.scan(_documents(spark, sf_dir))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(_documents(spark, sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a digest of the others."""
    return repeated_spans.remove_repeats(_documents(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix of all sources takes of each document."""
    return mixing.mix(_documents(spark, sf_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents and lines that are a known licence text or notice."""
    return licences.scan(_documents(spark, sf_dir), licences.known_licences(spark))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, predicted by a model that never saw the held-out documents."""
    docs = _documents(spark, sf_dir)
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.fit_on(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.predict(F.col("text"), model).alias("_found")
                       ).select("doc_id", "held_out", "_found.lang_pred", "_found.score")


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of each document."""
    rated = quality_rules.apply_policy(quality_rules.ledger(_documents(spark, sf_dir)))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "failed_rules", "n_lines", "n_capitals")


def quality_rule_ablations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each version of the quality policy and each of its rules, the documents that fail it and those it alone rejects."""
    # The texts are read once; every version is then counted from the stored bits.
    bits = cut_lineage(quality_rules.ledger(_documents(spark, sf_dir)).groupBy("failed_rules").count())
    versions = [quality_rules.ablations(bits, version).select(F.lit(version).alias("policy"), "*") for version in quality_rules.POLICIES]
    return reduce(DataFrame.unionAll, versions)


def token_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of unigram tokens of each document."""
    return token_counts.count_tokens(_documents(spark, sf_dir), piece_model.load())


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return embedding_dedup.near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def language_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together."""
    return collocations.collocations(_documents(spark, sf_dir))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is to be toxic, by a model that never saw the held-out documents' labels."""
    docs, labels = _documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_words", "passages")
