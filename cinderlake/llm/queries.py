"""The corpus operators applied to the standard tables: functions of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.llm.divergence import source_divergence
from cinderlake.llm.fill_in_middle import fill_in_middle, restored
from cinderlake.llm.fingerprints import fingerprint_components
from cinderlake.llm.language import identify_languages, learn_languages
from cinderlake.llm.mixing import mix_sources
from cinderlake.llm.near_duplicates import near_duplicate_groups
from cinderlake.llm.nearest import top_inner_products
from cinderlake.llm.packing import pack_documents
from cinderlake.llm.quality import judge_quality
from cinderlake.llm.repeated_bytes import remove_repeated_bytes
from cinderlake.llm.repeated_words import remove_repeated_words
from cinderlake.llm.token_counts import count_tokens
from cinderlake.llm.toxicity import learn_toxicity, score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token counts of every document, and how much of it fits 2048 tokens."""
    return count_tokens(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into full training sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and a verdict for every document; documents labelled good are the trusted ones."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return judge_quality(_table(spark, folder, "documents"), trusted)


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once 20-word passages seen earlier are removed."""
    return remove_repeated_words(_table(spark, folder, "documents")).drop("kept_text")


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once each byte of a repeated 200-byte string is removed."""
    return remove_repeated_bytes(_table(spark, folder, "documents")).drop("kept")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that large sources weigh less, by the square root of their size."""
    return mix_sources(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for every hundredth embedding, over all embeddings."""
    return top_inner_products(_table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, at a similarity of 0.8 on five-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and the component it reaches over at most three differing bits."""
    return fingerprint_components(_table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each source apart."""
    return source_divergence(_table(spark, folder, "documents"))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document turned into a fill-in-the-middle text, by its hash and that of the text restored from it."""
    turned = fill_in_middle(_table(spark, folder, "documents"))
    return turned.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                         F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; the network never sees the labels of one third of them."""
    docs = _table(spark, folder, "documents")
    network = learn_languages(docs.where(_fold(3) != 1))
    return identify_languages(docs, network).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; the machine never sees the labels of one fifth of them."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", "toxic")
    machine = learn_toxicity(docs.join(labels, "doc_id"))
    return score_toxicity(docs, machine).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")
