"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Rotations learned on a bounded sample turn vectors into balanced binary codes.
The codes are cut into substrings, one hash table each; vectors that share a
substring are candidates, and those whose whole codes are close are reranked
by cosine of the original vectors in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import components, lookup, stored

SAMPLE_ROWS = 10_000


def learn_rotation(sample: np.ndarray, seed: int, steps: int = 20) -> np.ndarray:
    """An orthogonal matrix that brings the sample's rows close to the corners of a cube."""
    dims = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))[0]
    for _ in range(steps if len(sample) > dims else 0):
        corners = np.where(sample @ rotation >= 0, 1.0, -1.0)
        u, _, v = np.linalg.svd(sample.T @ corners)
        rotation = u @ v
    return rotation


def table_plan(rows: int, cosine: float, miss: float) -> tuple[int, int]:
    """Bits per substring and number of tables.

    Substrings get longer as ``rows`` grow, so buckets stay small; there are
    enough tables that a pair at ``cosine`` misses them all with probability
    ``miss`` (each bit differs with probability angle / pi).
    """
    bits = min(30, max(6, int(math.log2(max(rows, 1))) - 2))
    hit = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log1p(-hit))


def _coder(rotations: dict[int, np.ndarray], bits: int, tables: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            codes = np.zeros((batch.num_rows, tables), np.int64)
            sizes = np.array([len(x) for x in batch["vector"]])
            for dims in np.unique(sizes):
                at = np.flatnonzero(sizes == dims)
                vectors = np.array(batch["vector"].take(pa.array(at)).to_pylist(), float)
                signs = (vectors @ rotations[int(dims)])[:, : bits * tables] >= 0
                codes[at] = signs.reshape(len(at), tables, bits) @ weights
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * tables), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([batch["first"], batch["label"], lists], names=["id", "label", "codes"])
    return rows


def _cosines(least: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.asarray(v.values, float) for v in (x, y))
                keep.append(len(x) == len(y) and x @ y / math.sqrt((x @ x) * (y @ y)) >= least)
            keep = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["a"].filter(keep), batch["b"].filter(keep)], names=["a", "b"])
    return rows


def near_vectors(vectors: DataFrame, cosine: float = 0.93, miss: float = 0.002) -> DataFrame:
    """Per vector: vec_id, n_links, component_id and kept.

    Vectors link if their labels are equal and not null and their cosine is at
    least ``cosine``.  Needs vec_id (unique, not null), embedding and label.
    Vectors that are null, empty, zero, or hold a null or a non-finite number,
    and those without a label, link with nothing.  Equal vectors are compared
    once and counted as often as they occur.  Each link found is exact; a link
    at exactly ``cosine`` is missed with probability ``miss``, closer ones less.
    """
    fine = F.expr("label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    usable = vectors.where(fine).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    groups = stored(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("n")), "vectors")
    sizes = groups.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = table_plan(sizes, cosine, miss)
    sample = groups.select("vector").orderBy(F.xxhash64("first")).limit(SAMPLE_ROWS).toPandas()["vector"]
    rotations = {}
    for (dims,) in groups.select(F.size("vector")).distinct().collect():
        rows = np.array([x / np.linalg.norm(x) for x in sample if len(x) == dims]).reshape(-1, dims)
        rotations[dims] = np.hstack([learn_rotation(rows, seed) for seed in range(-(-bits * tables // dims))])
    coded = stored(groups.mapInArrow(_coder(rotations, bits, tables), f"id long, label {groups.schema['label'].dataType.simpleString()}, codes array<long>"), "codes")
    flips = bits * tables * math.acos(cosine) / math.pi
    entry = coded.select("id", "label", "codes", F.posexplode("codes").alias("table", "value"))
    other = entry.select(*[F.col(c).alias(f"{c}2") for c in entry.columns])
    apart = F.zip_with("codes", "codes2", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    pairs = (
        entry.join(other, F.expr("label = label2 and table = table2 and value = value2 and id > id2"))
        .select(F.col("id").alias("a"), F.col("id2").alias("b"), "table", apart.alias("apart"))
        # Of the tables that hold a pair only the first one reports it.
        .where((F.array_position("apart", F.lit(0)) == F.col("table") + 1)
               & (F.aggregate("apart", F.lit(0), lambda s, x: s + x) <= math.ceil(flips + 5 * math.sqrt(flips) + 1)))
        .select("a", "b")
    )
    x = groups.select(F.col("first").alias("a"), F.col("vector").alias("x"))
    y = groups.select(F.col("first").alias("b"), F.col("vector").alias("y"))
    links = stored(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_cosines(cosine), "a long, b long"), "links")
    both = links.union(links.select("b", "a")).toDF("a", "b")
    counts = both.join(groups.select(F.col("first").alias("b"), "n"), "b").groupBy("a").agg(F.sum("n").alias("others"))
    found = (
        groups.join(counts, F.col("first") == F.col("a"), "left")
        .join(components(vectors.sparkSession, links), F.col("first") == F.col("node"), "left")
        .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    members = usable.join(found, ["label", "vector"]).select(F.col("vec_id").alias("of"), "n_links", "component_id")
    return vectors.select("vec_id").join(members, F.col("vec_id") == F.col("of"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
