"""Near-duplicate documents by Order MinHash and banded alignment.

A text's k-mers are its runs of five words, each labelled with how often it has
occurred before.  For every hash function the sketch keeps the smallest two
labelled k-mers in their text order, so sketches agree with a probability that
follows the edit similarity of the texts, not just their shared vocabulary.
Documents that agree in any sketch entry form a bucket; each is aligned with
the bucket's head, its first document, unless a chain of similar ones links
them already or the words they hold an odd number of times tell that they
differ in too many.  Where some differ from it, the bucket goes on without its
head, and documents not yet linked are aligned with the next two.  That settles most buckets with work that grows with their
documents.  In the others every two documents that no chain links yet are
compared by their word counts, and aligned unless these rule it out.  So no two
similar documents of a bucket are missed.  These comparisons grow with the
square of a bucket's unlike documents; they are dealt to tasks in blocks of a
bounded size.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import add
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import components, stored

SHINGLE = 5
ENTRIES = 64
#: Longs that hold, one bit for each class of words, whether a text has an odd number of them.
PARITY_LONGS = 16
SIMILARITY = 0.8
#: Rounds that compare a bucket's documents with its first ones, before the rest are compared with each other.
HEAD_ROUNDS = 2
#: Documents of a bucket that a task compares at once with as many others, about.
BLOCK = 4000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def labelled_kmers(tokens: list[bytes], k: int = SHINGLE) -> np.ndarray:
    """Fingerprint of each run of k words (all words if fewer) with its occurrence number."""
    codes = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    k = min(k, len(codes))
    kmers = np.zeros(len(codes) - k + 1, np.uint64)
    for i in range(k):
        kmers = _mixed(kmers + codes[i : len(codes) - k + 1 + i] + np.uint64(i))
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if not new.all():
        at = np.arange(len(ranked))
        seen = at - np.maximum.accumulate(np.where(new, at, 0))
        again = seen > 0  # first occurrences keep their fingerprint, as in texts without repeats
        kmers[order[again]] = _mixed(ranked[again] + seen[again].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return kmers


def order_sketch(kmers: np.ndarray, entries: int = ENTRIES) -> np.ndarray:
    """Per hash function one fingerprint of the two smallest labelled k-mers in text order."""
    seeds = _mixed(np.arange(1, entries + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    out = np.empty(entries, np.uint64)
    step = max(1, 2_000_000 // len(kmers))  # bounds the memory that a very long text takes
    for a in range(0, entries, step):
        hashed = (kmers ^ seeds[a : a + step, None]) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(32)
        rows = np.arange(len(hashed))
        one = hashed.argmin(1)
        hashed[rows, one] = np.uint64(2**64 - 1)
        two = hashed.argmin(1)
        out[a : a + step] = _mixed(_mixed(kmers[np.minimum(one, two)]) + kmers[np.maximum(one, two)])
    return out


def class_counts(tokens: list[bytes]) -> np.ndarray:
    """How many words of each class a text has."""
    classes = np.fromiter(map(crc32, tokens), np.int64, len(tokens)) % (64 * PARITY_LONGS)
    return np.bincount(classes, minlength=64 * PARITY_LONGS)


def word_parity(tokens: list[bytes]) -> np.ndarray:
    """Per class of words one bit: whether the text has an odd number of them.

    An inserted or deleted word changes one bit, a replaced one at most two.
    """
    return np.packbits(class_counts(tokens) & 1).view(np.int64)


def _may_be_alike(similarity: float) -> Column:
    """Whether sizes and word parities leave room for the similarity; never false for similar texts."""
    most = F.floor((1 - similarity) * F.greatest("size", "head_size") + 1e-9)
    differing = reduce(add, (F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("head_parity")[i])) for i in range(PARITY_LONGS)))
    return (F.abs(F.col("size") - F.col("head_size")) <= most) & (differing <= 2 * most)


def edit_distance(a: list, b: list, most: int) -> int:
    """Insertions, deletions and replacements that turn a into b; most + 1 if there are more.

    Aligns within a band of ``most`` diagonals to either side, one bit per
    diagonal: bit k of column j stands for row j + k - most.
    """
    shift = len(a) - len(b)
    if abs(shift) > most:
        return most + 1
    where: dict = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    width = 2 * most + 1
    full = (1 << width) - 1
    up, down = full & ~((1 << most) - 1), 0  # where a step down the table adds 1, takes 1
    # Follow the diagonal that ends in the last cell; above the table its cells cost nothing.
    target, distance = 1 << (most + shift), max(shift, 0)
    for j, x in enumerate(b):
        match = where.get(x, 0)
        match = (match >> (j - most) if j >= most else match << (most - j)) & full
        zero = ((((match & up) + up) ^ up) | match | down) & full
        across = down | full & ~(zero | up)
        back = zero & up
        if not zero & target:
            distance += 1
            if distance > most:
                return most + 1
        up = back | full & ~((zero >> 1) | across)
        down = (zero >> 1) & across
    return distance


def alike(a: str, b: str, similarity: float = SIMILARITY) -> bool:
    """Whether edits between the word sequences are at most 1 - similarity of the longer one."""
    x, y = a.encode().split(), b.encode().split()
    most = int((1 - similarity) * max(len(x), len(y)) + 1e-9)
    start = 0
    while start < min(len(x), len(y)) and x[start] == y[start]:
        start += 1
    x, y = x[start:], y[start:]
    end = 0
    while end < min(len(x), len(y)) and x[-1 - end] == y[-1 - end]:
        end += 1
    x, y = x[: len(x) - end], y[: len(y) - end]
    # Each word that one text has more often takes an edit of its own.
    if max((Counter(x) - Counter(y)).total(), (Counter(y) - Counter(x)).total()) > most:
        return False
    return edit_distance(x, y, most) <= most


def _lists(rows: list[np.ndarray], width: int) -> pa.ListArray:
    flat = pa.array(np.concatenate(rows) if rows else [], pa.int64())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * width), flat)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys, sizes, parities, sketches = [], [], [], [], []
        for key, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            tokens = text.as_py().encode().split()
            if tokens:
                ids.append(key)
                keys.append(hashlib.blake2b(b" ".join(tokens), digest_size=16).digest())
                sizes.append(len(tokens))
                parities.append(word_parity(tokens))
                sketches.append(order_sketch(labelled_kmers(tokens)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), _lists(parities, PARITY_LONGS), _lists(sketches, ENTRIES)],
            names=["doc_id", "words", "size", "parity", "sketch"])


def _aligned(similarity: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [alike(a.as_py(), b.as_py(), similarity) for a, b in zip(batch["text"], batch["first_text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], batch["group"], pa.array(same, pa.bool_())], names=["a", "b", "group", "same"])
    return rows


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Counts that stop at 255 differ by no more than the true ones.
        counts = [np.minimum(class_counts(text.as_py().encode().split()), 255).astype(np.uint8).tobytes() for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.binary())], names=["a", "counts"])


def _unsettled(similarity: float):
    """Pairs of a cell that belong to different groups and may be similar, each in the first bucket that both share."""
    def rows(cell: pa.Table) -> pa.Table:
        a, group, size, block = (cell[c].to_numpy() for c in ("a", "group", "size", "block"))
        counts = np.frombuffer(b"".join(cell["counts"].to_pylist()), np.uint8).reshape(len(a), -1)
        sketch = cell["sketch"].combine_chunks().flatten().to_numpy().reshape(len(a), -1)[:, : cell["entry"][0].as_py()]
        low, high = cell["low"][0].as_py(), cell["high"][0].as_py()
        others = np.flatnonzero(block == high)
        found = [np.empty((0, 3), np.int64)]
        for x in np.flatnonzero(block == low):
            y = others[others > x] if low == high else others
            most = np.floor((1 - similarity) * np.maximum(size[y], size[x]) + 1e-9)
            shift = np.abs(size[y] - size[x])
            likely = (group[y] != group[x]) & (shift <= most)
            y, room = y[likely], (2 * most - shift)[likely]
            new = ~(sketch[y] == sketch[x]).any(1)
            y, room = y[new], room[new]
            # An edit removes a word, adds one, or both.
            differing = (np.maximum(counts[y], counts[x]) - np.minimum(counts[y], counts[x])).sum(1, dtype=np.int64)
            y = y[differing <= room]
            found.append(np.stack([np.maximum(a[y], a[x]), np.minimum(a[y], a[x]), np.minimum(group[y], group[x])], 1))
        return pa.table(dict(zip(("a", "b", "group"), np.concatenate(found).T.copy())))
    return rows


def _remaining_pairs(entries: DataFrame, exact: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs within a bucket that no chain links yet and whose word counts leave room for the similarity.

    Large buckets are dealt into blocks; any two blocks meet in one cell.
    """
    buckets = entries.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("group").alias("least"), F.max("group").alias("most"))
    placed = entries.join(buckets.where("least < most").select("bucket", "blocks"), "bucket")
    placed = placed.groupBy("a", "group").agg(F.collect_list(F.struct("bucket", "entry", "blocks")).alias("places"))
    known = exact.select(F.col("first").alias("a"), "size", "sketch").join(texts.mapInArrow(_counted, "a long, counts binary"), "a")
    members = placed.join(known, "a").select("a", "group", "size", "sketch", "counts", F.inline("places"))
    members = members.withColumn("block", F.pmod(F.xxhash64("a"), "blocks"))
    cells = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).drop("blocks", "other")
    return cells.groupBy("bucket", "low", "high").applyInArrow(_unsettled(similarity), "a long, b long, group long")


def _first_heads(entries: DataFrame) -> DataFrame:
    """The first document of each bucket that holds several; each is still a group of its own."""
    buckets = entries.groupBy("bucket").agg(F.min("a").alias("head"), F.max("a").alias("last")).where("head < last")
    return buckets.select("bucket", F.array(F.struct("head", F.col("head").alias("head_group"))).alias("heads"))


def _heads(entries: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` documents of each bucket that still holds different groups."""
    part = F.pmod(F.xxhash64("a"), F.lit(most))
    parts = entries.groupBy("bucket", part.alias("part")).agg(
        F.min(F.struct(F.col("a").alias("head"), F.col("group").alias("head_group"))).alias("head"),
        F.min("group").alias("low"), F.max("group").alias("high"))
    buckets = parts.groupBy("bucket").agg(F.collect_list("head").alias("heads"), F.min("low").alias("low"), F.max("high").alias("high"))
    return buckets.where("low < high").select("bucket", "heads")


def _foremost(pairs: DataFrame) -> DataFrame:
    """Of each document's pairs the one with the smallest other document."""
    return pairs.groupBy("a").agg(F.min(F.struct("b", "group")).alias("least")).select("a", "least.*")


def _unlinked(pairs: DataFrame, checked: DataFrame) -> DataFrame:
    """``pairs`` without those that ``checked``, which has at most one pair for each a, already links by a short chain."""
    step = checked.where("same").select(F.col("a").alias("of"), F.col("b").alias("root"))
    further = step.toDF("at", "beyond")
    roots = step.join(further, F.col("root") == F.col("at"), "left").select("of", F.coalesce("beyond", "root").alias("root"))
    for side in ("a", "b"):
        pairs = pairs.join(roots, F.col(side) == F.col("of"), "left").withColumn(f"{side}_root", F.coalesce("root", side)).drop("of", "root")
    return pairs.where("a_root <> b_root").select("a", "b", "group")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per document: doc_id, class_id, n_exact (documents with the same words) and kept.

    class_id is the smallest doc_id that a chain of similar documents reaches,
    and kept marks that one.  Needs doc_id (unique, not null) and text.  A text
    that is null or has no word is alike to none and stays.
    """
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    sketched = stored(texts.mapInArrow(_sketches, "doc_id long, words binary, size long, parity array<long>, sketch array<long>"), "sketches")
    exact = sketched.groupBy("words").agg(
        F.min_by(F.struct("size", "parity", "sketch"), "doc_id").alias("of"), F.min("doc_id").alias("first"), F.count("*").alias("n_exact"))
    exact = stored(exact.select("words", "first", "n_exact", "of.*"), "texts")
    sizes = exact.select(F.col("first").alias("a"), "size", "parity")
    entries = exact.select(F.col("first").alias("a"), F.posexplode("sketch").alias("entry", "value"))
    entries = entries.select("a", "entry", F.xxhash64("entry", "value").alias("bucket"))
    tried = None

    def align(pairs: DataFrame, deal: bool = False) -> DataFrame:
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        firsts = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("first_text"))
        checked = pairs.join(texts.withColumnRenamed("doc_id", "a"), "a").join(firsts, "b").select("a", "b", "group", "text", "first_text")
        if deal:  # a few documents may be in most of the pairs
            checked = checked.repartition("a", "b")
        return stored(checked.mapInArrow(_aligned(similarity), "a long, b long, group long, same boolean"), "aligned")

    for turn in range(HEAD_ROUNDS):
        # "group" is a document that a chain of similar ones links to this one, at first itself.  Nearly all
        # entries are alone in their bucket, so the first round shuffles no more of them than it needs.
        opened = entries.join(_heads(entries, 2**turn), "bucket") if turn else entries.join(_first_heads(entries), "bucket").withColumn("group", F.col("a"))
        entries = stored(opened, "buckets")
        if entries.isEmpty():
            break
        others = F.filter("heads", lambda head: head["head_group"] != F.col("group"))
        # A document meets a bounded number of heads, so its size and parity are fetched once for all of them.
        met = entries.select("a", "group", F.explode(others).alias("head")).groupBy("a", "group").agg(F.collect_set("head").alias("heads"))
        met = met.join(sizes, "a").select("a", "group", "size", "parity", F.inline("heads"))
        likely = met.join(sizes.toDF("of", "head_size", "head_parity"), (F.col("head") == F.col("of")) & _may_be_alike(similarity))
        pairs = likely.select(
            F.greatest("a", "head").alias("a"), F.least("a", "head").alias("b"), F.least("group", "head_group").alias("group"))
        # Later rounds need only the texts of documents that are still in a bucket.
        texts = stored(texts.join(entries.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi"), "open-texts")
        pairs = pairs.groupBy("a", "b").agg(F.min("group").alias("group"))
        if tried is None:
            # Similar documents share many buckets with different heads.  Most are similar to the smallest head, and
            # of their other pairs only those matter that this leaves unlinked.
            pairs = stored(pairs, "pairs")
            tried = align(_foremost(pairs))
            pairs = _unlinked(pairs, tried)
        tried = tried.unionByName(align(pairs))
        joined = tried.where("same").select(F.explode(F.array("a", "b")).alias("a"), "group").groupBy("a").agg(F.min("group").alias("joined"))
        entries = entries.where(~F.array_contains("heads.head", F.col("a"))).join(joined, "a", "left").select(
            "a", "entry", "bucket", F.coalesce("joined", "group").alias("group"))
    else:
        tried = tried.unionByName(align(_remaining_pairs(entries, exact, texts, similarity), deal=True))
    links = docs.sparkSession.createDataFrame([], "a long, b long") if tried is None else tried.where("same").select("a", "b")
    linked = components(docs.sparkSession, links)
    classes = exact.join(linked, F.col("first") == F.col("node"), "left").select("words", "n_exact", F.coalesce("component", "first").alias("class_id"))
    found = sketched.select("doc_id", "words").join(classes, "words").select(F.col("doc_id").alias("of"), "class_id", "n_exact")
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("of"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_exact", F.lit(1)).cast("long").alias("n_exact"),
    ).withColumn("kept", F.col("doc_id") == F.col("class_id"))
