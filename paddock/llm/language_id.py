"""Language identification with a string kernel.

The kernel of two texts counts the byte n-grams (1 to 4 long) that both hold,
normalised by how many each holds.  Nystroem landmarks approximate it with few
dimensions, in which one ridge regression per language is solved.  Since the
features are linear in a text's n-gram presence, landmarks and regressions fold
into one matrix, and a batch of texts is scored by one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 4
BINS = 1 << 14
#: Most labelled texts that training takes, shared equally by the languages.
TRAINING_ROWS = 4000
LANDMARKS = 256
PENALTY = 1e-3
BATCH = 256


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # bins x languages


def presence(texts: list[str]) -> np.ndarray:
    """Which hashed n-grams each lower-cased text holds, one row per text, from all of the text."""
    found = np.zeros((len(texts), BINS), bool)
    for row, text in zip(found, texts):
        data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
        grams = data
        for n in range(1, LONGEST + 1):
            if len(data) < n:
                break
            if n > 1:
                grams = (grams[:-1] << np.uint32(8)) | data[n - 1 :]
            row[((grams * np.uint32(0x9E3779B1)) ^ np.uint32(n * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(18)] = True
    return found


def _scaled(found: np.ndarray) -> np.ndarray:
    return found.astype(np.float32) / np.sqrt(np.maximum(found.sum(1), 1))[:, None].astype(np.float32)


def _unpacked(bits: np.ndarray) -> np.ndarray:
    return _scaled(np.unpackbits(bits, axis=1).astype(bool))


def fit(bits: np.ndarray, languages: list[str]) -> Model:
    """Ridge regressions over the kernel to landmarks, which are taken in turn from the rows.

    ``bits`` is the packed n-gram presence of each row; it is unpacked in
    batches, so the driver holds few of them in full.
    """
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros((BINS, 0), np.float32))
    landmarks = _unpacked(bits[:: max(1, len(bits) // LANDMARKS)][:LANDMARKS])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    strong = values > 1e-6 * values.max()
    project = landmarks.T @ (vectors[:, strong] / np.sqrt(values[strong])).astype(np.float32)
    z = np.concatenate([_unpacked(bits[a : a + BATCH]) @ project for a in range(0, len(bits), BATCH)]).astype(float)
    targets = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    # Each language weighs the same, however many texts it has.
    weight = np.array([1 / languages.count(x) for x in languages])[:, None]
    solved = np.linalg.solve(z.T @ (weight * z) + PENALTY * np.eye(z.shape[1]), z.T @ (weight * targets))
    return Model(names, (project @ solved).astype(np.float32))


def train(docs: DataFrame, usable: Column, rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``rows`` texts, drawn by a hash of doc_id, of the rows where ``usable`` holds.

    Needs doc_id, text and lang; only the n-gram presence of the drawn texts reaches the driver.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return fit(np.zeros((0, BINS // 8), np.uint8), [])
    share = rows // len(counts)
    rate = F.coalesce(*[F.when(F.col("lang") == k, min(1.0, share / n)) for k, n in counts.items()])
    drawn = labelled.where((F.xxhash64("doc_id") / 2.0**64 + 0.5) < rate).select("lang", "text")

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, BATCH):
                part = batch.slice(a, BATCH)
                packed = np.packbits(presence(part["text"].to_pylist()), axis=1)
                yield pa.RecordBatch.from_arrays([part["lang"], pa.array([x.tobytes() for x in packed], pa.binary())], names=["lang", "bits"])
    sample = drawn.mapInArrow(bits, "lang string, bits binary").orderBy(F.xxhash64("bits")).limit(rows).collect()
    packed = np.frombuffer(b"".join(bytes(r.bits) for r in sample), np.uint8).reshape(len(sample), BINS // 8)
    return fit(packed, [r.lang for r in sample])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id, lang_pred and score (0 to 1), from the text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, BATCH):
                part = batch.slice(a, BATCH)
                names, scores = ["und"] * part.num_rows, np.zeros(part.num_rows)
                lettered = np.flatnonzero(part["lettered"].to_numpy(zero_copy_only=False))
                if len(lettered) and model.languages:
                    response = _scaled(presence(part["text"].take(pa.array(lettered)).to_pylist())) @ model.weights
                    for i, best, value in zip(lettered, response.argmax(1), response.max(1)):
                        names[i], scores[i] = model.languages[best], min(1.0, max(0.0, (float(value) + 1) / 2))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names), pa.array(scores)], names=["doc_id", "lang_pred", "score"])
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select("doc_id", "text", lettered).mapInArrow(rows, "doc_id long, lang_pred string, score double")
