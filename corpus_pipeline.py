"""From raw documents to training tokens in five stages, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import minhash_dedup, mixing, quality_rules, sentencepiece_codec, suffix_dedup
from paddock.llm.common import stored
from paddock.llm.queries import vocabulary

#: Bytes that a passage of 50 words has at least, as languages with short words write them.
PASSAGE_BYTES = 240


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    kept = quality_rules.judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).where("kept")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    kept = minhash_dedup.near_duplicates(docs).where("kept")
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of about 50 words or more that occur more than once."""
    return suffix_dedup.remove_repeats(docs, PASSAGE_BYTES)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix of sources takes them."""
    return mixing.training_stream(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with its place in the training order.

    The stage before wrote its documents in that order: files by their number, rows within them.
    """
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    placed = docs.select("doc_id", "text", (F.shiftleft(file, 40) + F.col("_metadata.row_index")).alias("position"))
    return sentencepiece_codec.encode(placed, vocabulary(spark), keep=("position",))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
