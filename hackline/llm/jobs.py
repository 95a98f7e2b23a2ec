"""Corpus reports: each function applies one operator to a whole table of a data root.

They take ``(spark, root)``, read ``documents``, ``benchmark``, ``labels``
or ``embeddings`` as Parquet under ``root``, and return one row per
row of the table, with digests in place of long results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackline.llm import (
    bpe, decontamination, embedding_dedup, licenses, neural_lm, secret_scan, sharding, simhash, token_counts,
    toxicity, whitening,
)

#: Bytes of text in a training shard.
SHARD_BYTES = 64 << 20
#: Tokens that a training sequence holds.
SEQUENCE_TOKENS = 512


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = decontamination.find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    items = F.array_sort(F.col("item_ids").cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        _digest(items).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def _fold(folds: int) -> Column:
    """A fixed number from 0 to ``folds - 1`` for each document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame) -> toxicity.Model:
    """A model fitted to the labelled documents outside fold 0 of 5."""
    return toxicity.fit(docs, table(spark, root, "labels").where(_fold(5) != 0))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; fold 0 of 5 is held out from learning."""
    docs = table(spark, root, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, root, docs))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of their tokens and of the text decoded from them."""
    coded = bpe.encode_and_decode(table(spark, root, "documents"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_classes(spark: SparkSession, root: str) -> DataFrame:
    """How many near-duplicates each embedding has, and which one stands for its group."""
    return embedding_dedup.near_duplicates(table(spark, root, "embeddings"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is to a language model; fold 2 of 7 is held out from learning."""
    scored = neural_lm.score_documents(table(spark, root, "documents"), _fold(7) != 2)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def simhash_classes(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """The training shard of each document."""
    docs = table(spark, root, "documents").select("doc_id", F.octet_length("text").alias("n_bytes"))
    return sharding.assign_shards(docs, SHARD_BYTES, size=F.col("n_bytes"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """License notices in each document."""
    found = licenses.find_licenses(table(spark, root, "documents"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of credentials in each document."""
    found = secret_scan.find_secrets(table(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        _digest(listed(base)).alias("base_sha256"),
                        F.array_join(listed(F.col("secrets")), ",").alias("spans"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training sequence."""
    return token_counts.over_limit(token_counts.count_tokens(table(spark, root, "documents")), SEQUENCE_TOKENS)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding along the leading components of all, with equal variance."""
    vectors = table(spark, root, "embeddings")
    return whitening.whiten(vectors, whitening.fit(vectors))
