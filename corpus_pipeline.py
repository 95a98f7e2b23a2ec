"""From raw documents to clean, tokenized training text.

Toxic documents and near-duplicates go, benchmark passages and secrets are cut
out of the texts that stay, and the result is encoded as tokens. Each stage
reads what the one before it has stored, so a lost executor costs no earlier stage.
Every run starts from the documents and stores its stages in a folder of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackline.llm import bpe, decontamination, jobs, secret_scan, simhash, toxicity
from hackline.session import fresh_dir

TOXIC = 0.5


def _apart(docs: DataFrame, work: Callable[[DataFrame, str, str], DataFrame]) -> DataFrame:
    """Apply ``work(docs, key, text)`` under neutral column names, so that no column of ``docs`` can clash."""
    plain = [f"c{k}" for k in range(len(docs.columns))]
    of = dict(zip(docs.columns, plain))
    done = work(docs.toDF(*plain), of["doc_id"], of["text"])
    return done.select(*(F.col(c).alias(name) for name, c in of.items()))


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the stored length in line with a changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = jobs.toxicity_model(spark, sf_dir, docs)
    return _apart(docs, lambda d, key, text: toxicity.score_toxicity(d, model, d.columns, text).where(F.col("toxicity") < TOXIC))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in 3 bits or fewer."""
    return _apart(docs, lambda d, key, text: simhash.drop_near_duplicates(d, 3, 3, key, text))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark."""
    items = jobs.table(spark, sf_dir, "benchmark")
    return _measured(_apart(docs, lambda d, key, text: decontamination.remove_contamination(
        d, items, keep=d.columns, text=text)))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a mark in place of each secret."""
    return _measured(_apart(docs, lambda d, key, text: secret_scan.redact_secrets(d, d.columns, text)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``ids``, ``n_tokens`` and ``intact``: whether the text decoded from the tokens is the document's."""
    coded = bpe.encode_and_decode(docs, keep=docs.columns)
    return (coded.withColumn("n_tokens", F.size("ids"))
            .withColumn("intact", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("secret_scan", redact_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents under ``sf_dir`` and return what the last one stored."""
    docs = jobs.table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
