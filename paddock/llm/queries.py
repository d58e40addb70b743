"""Corpus jobs over a folder of tables: documents, labels, embeddings and pages.

Each job is a function of (spark, folder) and returns its whole result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    embedding_dedup, exact_dedup, html_extract, language_id, minhash_dedup, mixing, quality_rules, sentencepiece_codec, suffix_dedup, token_alignment,
    url_filter, warc,
)
from paddock.session import shared_root

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(spark: SparkSession) -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether certified rules keep it."""
    return quality_rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near-duplicates and their component."""
    return embedding_dedup.near_vectors(_table(spark, folder, "embeddings"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back and list what each record holds."""
    archive = f"{shared_root(spark)}/warc-{uuid.uuid4().hex[:12]}"
    index = warc.write_archives(warc.archive_records(_table(spark, folder, "pages")), archive)
    return warc.read_archives(index, archive, payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that go from every document because 400 bytes around them occur elsewhere."""
    return suffix_dedup.removal_report(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to."""
    return minhash_dedup.near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.identify(docs, language_id.train(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by rules and path templates."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document, and from which position on."""
    return mixing.mix(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "position").orderBy("position", "doc_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, each decoded again as a check."""
    return sentencepiece_codec.encode(_table(spark, folder, "documents"), vocabulary(spark))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_extract.extract(_table(spark, folder, "pages"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary correspond in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    return token_alignment.alignment(_table(spark, folder, "documents"), definition, vocabulary(spark))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal one that stays, found by a stream over the documents' files."""
    return exact_dedup.duplicates(spark, f"{folder}/documents.parquet", f"{shared_root(spark)}/exact-{uuid.uuid4().hex[:12]}")
