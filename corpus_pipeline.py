"""From raw documents to packed training sequences, in five stages that each write their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimvault.llm.decontamination import find_leaks
from dimvault.llm.near_duplicates import near_duplicate_groups
from dimvault.llm.packing import pack_documents
from dimvault.llm.quality import judge_quality
from dimvault.llm.secrets import redact_secrets
from dimvault.llm.store import stored
from dimvault.llm.tokens import tokenizer_folder


def with_row_key(docs: DataFrame) -> DataFrame:
    """(row_key, row), stored: a unique key, because ``doc_id`` may be null or repeat, and all columns in one."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")))


def texts_by_key(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("row_key").alias("doc_id"), "row.text")


# Every stage but the last returns the columns that it gets, whatever their names, and an empty table for an empty one.


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. A null text counts as empty and fails; repeated rows are judged alike."""
    return judge_quality(docs.select("text", F.struct("*").alias("row"))).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the least ``doc_id``.

    A row with an id goes before one without; of repeated rows one stays.
    Documents without words, or with a null text, are no duplicates and stay.
    """
    keyed = with_row_key(docs)
    groups = near_duplicate_groups(texts_by_key(keyed)).select(F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    kept = keyed.select("row_key", "row.doc_id").join(groups, "row_key").groupBy("component_id").agg(first).select("first.row_key")
    return keyed.join(kept, "row_key", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark. Null and empty texts hold none."""
    keyed = with_row_key(docs)
    leaks = find_leaks(texts_by_key(keyed), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select("row.*")


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential and ``n_chars`` counted anew. A null text stays null."""
    keyed = with_row_key(docs)
    clean = redact_secrets(keyed.select(F.col("row_key").alias("doc_id"), "row.text", "row"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(F.col("row").withField("text", F.col("text")).withField("n_chars", length).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in the training sequences. A null text is packed as an empty one."""
    keyed = with_row_key(docs)
    packed = pack_documents(texts_by_key(keyed), tokenizer_folder())
    return packed.withColumnRenamed("doc_id", "row_key").join(keyed.select("row_key", "row.doc_id"), "row_key").select(packed.columns)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", replace_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
