"""Remove long passages that occur more than once, found by distributed prefix doubling.

Every byte position starts a string; two positions share a rank at length h if
their next h bytes agree.  Ranks are refined at growing lengths (100, 200, 300,
400 bytes): positions whose rank is unique at one length drop out, the rest go
on to the next, until they are unique or reach the threshold.

Neighbouring positions are ranked together.  All windows of ``threshold`` bytes
whose smallest h-byte fingerprint is the same string form a run; equal windows
always lie in runs of equal rank, so only runs that share a rank are compared
further.  Runs with the same bytes are settled at once and one of them stands
for all, so a passage with thousands of copies costs no more than one with two.
Ranks are 64-bit fingerprints of the bytes, which Spark groups and joins on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import stored

THRESHOLD = 400
_ONE = np.uint64(1)
_BYTE = np.random.default_rng(20240607).integers(0, 2**64, 256, dtype=np.uint64) | _ONE
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the fingerprint base and of its inverse modulo 2**64, grown to n entries."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, 2 * len(_powers[k])), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs_of(data: bytes, length: int, threshold: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts that share their smallest ``length``-byte fingerprint.

    Returns per run its first start, its number of windows, its rank (that
    fingerprint), the fingerprint of all bytes its windows cover, and whether
    the ranked string recurs inside the run (it may then repeat itself).
    """
    n = len(data)
    power, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[np.frombuffer(data, np.uint8)] * power[:n], out=sums[1:])
    prints = _mixed((sums[length:] - sums[:-length]) * inverse[: n - length + 1])
    width, m = threshold - length + 1, n - length + 1
    padded = np.full(-(-m // width) * width, np.uint64(2**64 - 1))
    padded[:m] = prints
    blocks = padded.reshape(-1, width)
    # A window's minimum: the rest of its first block and the start of the next.
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : m]
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[: m - width + 1]
    least = np.minimum(ahead, behind)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.concatenate([first[1:], [len(least)]]) - 1
    whole = _mixed((sums[last + threshold] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
    rank = least[first]
    again = np.fromiter((np.count_nonzero(prints[a : b + width] == r) > 1 for a, b, r in zip(first, last, rank)), bool, len(first))
    return first, last - first + 1, rank, whole, again


def _ranked(length: int, threshold: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for key, data in zip(batch["id"], batch["data"]):
                if len(data.as_buffer()) >= threshold:
                    found.append((key.as_py(), *runs_of(data.as_py(), length, threshold)))
            if found:
                ids = np.repeat(np.array([x[0] for x in found], np.int64), [len(x[1]) for x in found])
                first, size, rank, whole, again = (np.concatenate(x) for x in list(zip(*found))[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(first.astype(np.int32)), pa.array(size.astype(np.int32)),
                     pa.array(rank.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(again)],
                    names=["id", "first", "size", "rank", "whole", "again"])
    return rows


def _cut(threshold: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = [], []
            for data, runs in zip(batch["data"], batch["runs"]):
                data = data.as_py()
                for run in runs.as_py():
                    ids.append(run["whole"])
                    parts.append(data[run["first"] : run["first"] + run["size"] + threshold - 1])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(parts, pa.binary())], names=["id", "data"])
    return rows


def repeated_starts(source: DataFrame, threshold: int = THRESHOLD, lengths: tuple[int, ...] | None = None) -> DataFrame:
    """Per ``source`` row (id, data) the runs (first, size) of starts whose windows occur elsewhere."""
    length, *longer = lengths or [threshold * k // 4 for k in (1, 2, 3, 4)]
    runs = stored(source.mapInArrow(_ranked(length, threshold), "id long, first int, size int, rank long, whole long, again boolean"), "runs")
    shared = (
        runs.groupBy("rank")
        .agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("differ"), F.max("again").alias("again"))
        .where("n > 1 or again").select("rank", "differ", "again")
    )
    if not longer:  # each run is one window, and equal ranks are equal windows
        return runs.join(shared, "rank", "left_semi").select("id", "first", "size")
    shared = stored(runs.drop("again").join(shared, "rank"), "shared")
    one = F.min_by(F.struct("id", "first", "size", "differ", "again"), F.struct("id", "first"))
    regions = stored(shared.groupBy("rank", "whole").agg(F.count("*").alias("n"), one.alias("one")).select("whole", "n", "one.*"), "regions")
    settled = regions.where("n > 1").select("whole")
    open_ones = regions.where("differ or again").groupBy("id").agg(F.collect_list(F.struct("whole", "first", "size")).alias("runs"))
    parts = source.join(open_ones, "id").select("data", "runs").mapInArrow(_cut(threshold), "id long, data binary")
    inner = repeated_starts(stored(parts, "parts"), threshold, tuple(longer))
    inner = inner.select(F.col("id").alias("whole"), F.col("first").alias("from"), F.col("size").alias("long"))
    inner = inner.join(settled, "whole", "left_anti").groupBy("whole").agg(F.collect_list(F.struct("from", "long")).alias("spans"))
    every = settled.select("whole", F.lit(None).cast(inner.schema["spans"].dataType).alias("spans"))
    answers = stored(inner.unionByName(every), "answers")
    whole_run = F.array(F.struct(F.lit(0).alias("from"), F.col("size").alias("long")))
    return (
        shared.join(answers, "whole")
        .select("id", "first", F.explode(F.coalesce("spans", whole_run)).alias("s"))
        .select("id", (F.col("first") + F.col("s.from")).cast("int").alias("first"), F.col("s.long").cast("int").alias("size"))
    )


def merged_spans(starts: list[dict], threshold: int) -> list[tuple[int, int]]:
    """Maximal byte ranges covered by the windows of the given runs of starts."""
    spans: list[list[int]] = []
    for a, size in sorted((x["first"], x["size"]) for x in starts or []):
        b = a + size - 1 + threshold
        if spans and a <= spans[-1][1]:
            spans[-1][1] = max(b, spans[-1][1])
        else:
            spans.append([a, b])
    return [(a, b) for a, b in spans]


def _with_starts(docs: DataFrame, threshold: int, name: str = "starts") -> DataFrame:
    """``docs`` and, in column ``name``, the repeated starts of each text."""
    source = docs.where(F.octet_length("text") >= threshold).select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("data"))
    starts = repeated_starts(source, threshold).groupBy("id").agg(F.collect_list(F.struct("first", "size")).alias("starts"))
    return docs.alias("d").join(starts.alias("s"), F.col("d.doc_id") == F.col("s.id"), "left").select("d.*", F.col("s.starts").alias(name))


def removal_report(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes that stay.

    A byte goes if a string of ``threshold`` bytes that covers it also starts
    elsewhere, in the same or another text; all copies go.  Null texts count as
    empty.  doc_id has to be unique and not null.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data, starts in zip(batch["data"], batch["starts"].to_pylist()):
                data, spans, at, rest = data.as_py() or b"", merged_spans(starts, threshold), 0, hashlib.sha256()
                for a, b in spans:
                    rest.update(data[at:a])
                    at = b
                rest.update(data[at:])
                out.append((len(data), sum(b - a for a, b in spans), len(spans), rest.hexdigest()))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, pa.int64()) for x in columns[:3]), pa.array(columns[3], pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    found = _with_starts(docs.select("doc_id", "text"), threshold).select("doc_id", F.col("text").cast("binary").alias("data"), "starts")
    return found.mapInArrow(rows, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``docs`` with the repeated passages cut from text; columns and rows stay.

    A character that a cut would split stays whole.  A null text stays null; a
    text that is all repeats becomes empty.
    """
    names = docs.columns
    added = "starts" + "_" * max(map(len, names))  # no column has this name

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, starts in zip(batch["text"].to_pylist(), batch[added].to_pylist()):
                if starts:
                    data, at, kept = text.encode(), 0, []
                    for a, b in merged_spans(starts, threshold):
                        while a < len(data) and data[a] & 0xC0 == 0x80:
                            a += 1
                        while b < len(data) and data[b] & 0xC0 == 0x80:
                            b -= 1
                        kept.append(data[at:a])
                        at = b
                    text = b"".join([*kept, data[at:]]).decode()
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if name == "text" else batch[name] for name in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return _with_starts(docs, threshold, added).mapInArrow(cut, docs.schema)
