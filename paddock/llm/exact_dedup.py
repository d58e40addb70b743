"""Exact duplicates of documents, found by a stream with keyed state.

The stream takes in the files of a folder that it has not seen yet.  Its state,
kept on disk by RocksDB and in the checkpoint, never expires: for every digest
it holds how many documents have it, the largest doc_id among them and where
that one lies (file and row).  Digests are combined within each task before
they are shuffled, so a text with very many copies costs no more than others.
A digest that several documents share is only a hit: their whole texts are
then compared, and texts that merely share a digest are kept apart.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import lookup, stored

DIGEST_BYTES = 32
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def folded(text: Column) -> Column:
    """The text with A-Z, and no other letter, in lower case; empty for null."""
    text = F.coalesce(text, F.lit(""))
    plain = F.char_length(text) == F.octet_length(text)  # nothing but ASCII, where lower() is the same and faster
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _digest(text: Column, size: int) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, size)


def take_in(spark: SparkSession, path: str, home: str, digest_bytes: int = DIGEST_BYTES) -> None:
    """Add the documents in files of ``path`` not seen before to the state in ``home``, then stop.

    Every batch writes the digests that it changed to a folder of its own, so
    a batch that is repeated after a failure replaces what it wrote.
    """
    own = spark.newSession()  # the state's settings stay out of the caller's session
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    own.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    # Without this every partition's store sets aside megabytes of disk, however little it holds.
    own.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    schema = spark.read.parquet(path).schema
    # Written as a pattern, the path may be a folder that gains files or a single file.
    docs = own.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")
    place = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    state = docs.select(_digest(folded(F.col("text")), digest_bytes).alias("digest"), place.alias("keep")).groupBy("digest").agg(
        F.max("keep").alias("keep"), F.count("*").alias("n"))

    def changed(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{home}/index/batch={number}")

    query = state.writeStream.outputMode("update").foreachBatch(changed).option("checkpointLocation", f"{home}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()


def duplicates(spark: SparkSession, path: str, home: str, digest_bytes: int = DIGEST_BYTES) -> DataFrame:
    """Per document in ``path``: doc_id, keep_id, group_size, kept, text_sha256, keep_file and keep_row.

    Texts are equal if they are the same once A-Z is in lower case; null counts
    as empty.  Of equal texts the largest doc_id stays.  ``keep_file`` and
    ``keep_row`` say where its text lies; they are null for a text without
    copies, and where different texts share a digest.  Rows that share a
    doc_id are reported one by one, other columns are ignored, and no
    documents give no rows.  ``home`` holds the state: called again after more
    files have landed, only those are added to it.
    """
    take_in(spark, path, home, digest_bytes)
    docs = spark.read.parquet(path).select("doc_id", folded(F.col("text")).alias("text"))
    keyed = docs.withColumn("digest", _digest(F.col("text"), digest_bytes))
    prints = stored(docs.select("doc_id", F.sha2("text", 256).alias("text_sha256")), "digests")
    prints = prints.withColumn("digest", F.substring(F.unhex("text_sha256"), 1, digest_bytes))
    index = spark.read.schema("digest binary, keep struct<doc_id: bigint, file: string, row: bigint>, n bigint, batch int").parquet(f"{home}/index")
    latest = index.groupBy("digest").agg(F.max(F.struct("n", "keep")).alias("last")).select("digest", "last.*")
    hits = lookup(stored(latest.where("n > 1"), "hits"))

    # Whole texts of each hit: all equal exactly if the first and the last in order are.
    texts = keyed.join(hits.select("digest"), "digest", "left_semi").groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    mixed = stored(texts.where("low <> high").select("digest"), "mixed")
    found = prints.join(hits, "digest", "left").withColumn("keep_id", F.coalesce("keep.doc_id", "doc_id"))
    if not mixed.isEmpty():  # different texts share a digest: group those by the texts themselves
        apart = keyed.join(mixed, "digest", "left_semi").groupBy("text").agg(F.max("doc_id").alias("largest"), F.count("*").alias("copies"))
        found = found.join(apart.withColumn("text_sha256", F.sha2("text", 256)).drop("text"), "text_sha256", "left").withColumns({
            "keep": F.when(F.col("copies").isNull(), F.col("keep")), "n": F.coalesce("copies", "n"),
            "keep_id": F.when(F.col("copies").isNull(), F.col("keep_id")).otherwise(F.col("largest"))})
    return found.select(
        "doc_id", "keep_id", F.coalesce("n", F.lit(1)).cast("long").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256", F.col("keep.file").alias("keep_file"), F.col("keep.row").alias("keep_row"))
