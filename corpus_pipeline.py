"""The corpus pipeline: from raw documents to packed training sequences.

Stages run in order, each on all that the stage before it kept. Every stage's result is
written as Parquet below the session's shared ``spark.checkpoint.dir`` and read
again, so a lost executor costs a part of one stage and never an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.llm.mixing import mix_sources
from cinderlake.llm.near_duplicates import near_duplicate_groups
from cinderlake.llm.packing import pack_documents
from cinderlake.llm.quality import judge_quality
from cinderlake.llm.repeated_words import remove_repeated_words
from cinderlake.storage import workspace


def _with_row(docs: DataFrame) -> DataFrame:
    """Id and text beside the whole row, whose other columns may have any name."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; those labelled good in ``labels`` are the trusted ones."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    judged = judge_quality(_with_row(docs), trusted, carry=("row",))
    # explode drops null arrays; a filter would be pushed down, and each part of the verdict computed several times
    return judged.select(F.explode(F.when(F.col("kept"), F.array("row"))).alias("row")).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once; rows without an id all stay."""
    gone = near_duplicate_groups(docs).where("doc_id != group_id").select("doc_id")
    named = docs.where("doc_id IS NOT NULL").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without the 20-word passages seen in an earlier one; its length follows its text."""
    left = remove_repeated_words(_with_row(docs), carry=("row",))
    new = {"text": F.when(F.col("row.text").isNotNull(), F.col("kept_text")), "n_chars": F.length("kept_text").cast("long")}
    return left.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less, in shuffled order."""
    return mix_sources(docs, copy_column=None)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in full sequences of at most 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the table ``documents`` of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
