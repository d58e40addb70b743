"""Mix sources to target weights along a curriculum that changes over training.

Targets share the corpus' total words by weight; no source gives more than
``max_epochs`` times its words.  Each source's demand over training time t in
[0, 1] follows a linear weight schedule; its integral, the cumulative demand,
is inverted to give each document the position at which the source's earlier
documents are used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import lookup, stored, word_count

#: Rows that one ordering task handles on average.
BUCKET_ROWS = 20_000
#: How far schedules tilt: the last source of a weight cycle grows from 1 - TILT to 1 + TILT times its mean.
TILT = 0.5


def source_targets(sizes: DataFrame, cycle: int = 3, max_epochs: int = 3) -> DataFrame:
    """Per source its words, weight (1..cycle by code point order, null last), tilt and target.

    A common level L is found with target = min(max_epochs * words, L * weight)
    and the targets adding up to all words: sources are taken by the level at
    which they are used up, and the first one that is not marks the level.
    Works on one row per source.
    """
    cap = (F.col("source_size") * max_epochs).cast("double")
    # Both windows see one row a source, combined before they are shuffled.
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_level = Window.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    t = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    t = t.withColumn("weight", ((F.row_number().over(by_name) - 1) % cycle + 1).cast("double"))
    t = t.withColumn("cap", cap).withColumn("full_at", cap / F.col("weight"))
    t = (
        t.withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(by_level), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_level), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("open"))
        .withColumn("place", F.row_number().over(Window.orderBy("full_at", F.asc_nulls_last("source"))))
    )
    # Below the first source that is not used up, levels no longer matter.
    t = t.withColumn("common", F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("place", "level"))).over(everything)["level"])
    tilt = F.lit(TILT) * (2 * (F.col("weight") - 1) / max(cycle - 1, 1) - 1)
    return t.select(
        "source", "source_size", "weight", "total", tilt.alias("tilt"),
        F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def mix(docs: DataFrame, seed: int = 17, cycle: int = 3, max_epochs: int = 3) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, taken, copies and position.

    Needs doc_id, source and text; other columns are ignored.  A source is used
    in whole epochs and then, in a hashed order, until its target is met, so a
    document gives at most ``max_epochs`` times its words; the last one may
    give a part.  ``copies`` rounds that to whole documents (at least 1 where
    anything is taken).  ``position`` is the place of its first copy in the
    training stream, in words; null where nothing is taken.  Null and empty
    texts have size 0.  Equal rows are interchangeable, so reruns agree.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = lookup(stored(source_targets(sizes, cycle, max_epochs).withColumnRenamed("source", "of"), "targets"))
    buckets = sizes.count() // BUCKET_ROWS + 1
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    # A hashed order cut into ranges: each range's words first, then the place within it.
    ranged = sizes.withColumn("order", order).withColumn("bucket", F.floor((F.col("order") / 2.0**64 + 0.5) * buckets))
    sums = ranged.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        ranged.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(lookup(stored(sums, "offsets")), F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("start", F.col("offset") + F.col("inner"))
    )
    goal = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0)
    placed = placed.withColumn("goal", goal).withColumn("epochs", epochs)
    rest = F.col("goal") - F.col("epochs") * F.col("source_size") - F.col("start")
    taken = (F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long")
    return placed.withColumn("taken", taken).select(
        "doc_id", "source", "size", "source_size", "target", "taken",
        F.when(F.col("taken") > 0, F.greatest(F.lit(1), F.round(F.col("taken") / F.col("size")))).otherwise(0).cast("int").alias("copies"),
        F.when(F.col("taken") > 0, training_position(F.lit(0))).alias("position"),
        "start", "total", "tilt",
    )


def training_position(copy):
    """Words of the whole stream before this copy: where the integrated schedule reaches its share."""
    share = F.least(F.lit(1.0), (copy * F.col("source_size") + F.col("start")) / F.col("target"))
    a = F.col("tilt")
    root = (a - 1 + F.sqrt((1 - a) * (1 - a) + 4 * a * share)) / (2 * a)
    return F.when(a == 0, share).otherwise(root) * F.col("total")


def training_stream(docs: DataFrame, **settings) -> DataFrame:
    """The documents in training order, each as often as the mix takes it, with their own columns.

    Rows are joined back by doc_id and size, so documents that share an id need
    different texts to be told apart; exact copies of a row are merged first.
    """
    mixed = mix(docs, **settings).where("copies > 0").dropDuplicates(["doc_id", "size"])
    copies = mixed.select(F.col("doc_id").alias("of"), F.col("size").alias("words"), "start", "source_size", "target", "total", "tilt", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    copies = copies.select("of", "words", training_position(F.col("copy")).alias("at"))
    same = F.col("d.doc_id").eqNullSafe(F.col("c.of")) & (word_count(F.col("d.text")) == F.col("c.words"))
    return docs.alias("d").join(copies.alias("c"), same).orderBy("c.at", "d.doc_id").select("d.*")
