"""Helpers that several corpus operators share: stored intermediates and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import shared_root

#: Java regular expression for the white space that separates words.
GAP = r"[\x20\x09-\x0D]+"
#: A lookup of at most this many rows is small enough to send to every executor.
LOOKUP_ROWS = 50_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage, so a lost executor costs one reread, and gives the
    planner the table's true size for its choice of join.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/corpus-{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lookup(table: DataFrame) -> DataFrame:
    """Hint a broadcast if the (stored) table is provably small, else leave the join to Spark."""
    few = table.limit(LOOKUP_ROWS + 1).count() <= LOOKUP_ROWS
    return F.broadcast(table) if few else table


def words(text: Column) -> Column:
    """Runs of characters other than space and \\t\\n\\v\\f\\r; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (a, b): one (node, component) per node.

    ``component`` is the smallest node of each component.  Alternates two star
    steps: every node's larger neighbours, then its smaller ones, are relinked
    to its smallest neighbour, until nothing changes.  Minima are combined
    before they are shuffled, so a node with very many links stays cheap.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        )).alias("e")).select("e.*")
        edges = stored(small.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.groupBy("a").agg(F.min("b").alias("component"))
    tops = edges.select(F.col("b").alias("a"), F.col("b").alias("component")).distinct()
    return roots.union(tops).toDF("node", "component")
