"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that its predecessor kept, stored as a table, and returns
the ones it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from salesframe import session
from salesframe.llm import language_id, mixing, piece_model, secret_scan, sentence_pieces, simhash

# Documents stay if one language reaches this share of their words, or if as many words look like
# those of any known language, so that texts which switch between languages stay too.
LEAST_SHARE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are written in one or several languages the labels know.

    Null texts and those without a letter have no language and go; repeated rows stay.
    """
    model = language_id.fit_on(docs.where(~language_id.held_out(F.col("doc_id"))))
    return (docs.withColumn("_found", language_id.predict(F.col("text"), model))
            .where((F.col("_found.lang_pred") != language_id.UNDETERMINED)
                   & (F.greatest("_found.score", "_found.familiar") >= LEAST_SHARE))
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    All null and blank texts are one group; of repeated rows one stays.
    """
    return simhash.keep_one(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; texts without any, null ones included, stay as they are."""
    clean = F.col("_clean")
    return (docs.withColumn("_clean", secret_scan.redact(F.col("text")))
            .withColumn("n_chars", F.when(clean.eqNullSafe(F.col("text")), F.col("n_chars")).otherwise(F.length(clean)))
            .withColumn("text", clean).select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target wants.

    Null and blank texts have no words, so their copies cost nothing; repeated rows are taken each for itself.
    """
    # The mix sees the caller's columns under names that it doesn't use itself.
    own = {name: f"_{i}_" for i, name in enumerate(docs.columns) if name not in ("doc_id", "text", "source")}
    copies = mixing.emit_copies(mixing.mix(docs.withColumnsRenamed(own)))
    return copies.select([F.col(own.get(name, name)).alias(name) for name in docs.columns])


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids; null texts have none, repeated rows the same."""
    return sentence_pieces.encode(docs, piece_model.load())


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_secrets", redact_secrets),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stored before the next begins."""
    folder = session.run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
