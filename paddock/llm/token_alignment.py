"""Align the tokens that two tokenizers make of the same text.

Both sides' tokens are laid over the bytes of a space and the text.  Within a
batch every document has its own range of byte positions, so one as-of merge
finds, for each token start, the other side's token that covers it.  Both
directions together give all overlapping pairs of tokens.  Pairs that end at
the same byte link the two sides and cut the text into groups that correspond.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import stored

#: Characters of text that are aligned at a time; a longer document is taken alone.
BATCH_CHARS = 300_000
#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LINKS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, link_a array<int>, link_b array<int>"


def byte_level_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelTokens:
    """A byte-level BPE vocabulary: ids of a space and the text, and each id's bytes."""

    def __init__(self, definition: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        byte = byte_level_alphabet()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.bytes = np.full(max(vocabulary.values()) + 1, b"", object)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        # Where ids rise with the order of merges, ids are ranks, which tiktoken takes: the same tokens in a third of the time.
        merged = [vocabulary["".join(pair)] for pair in json.loads(definition)["model"]["merges"]]
        added = self.tokenizer.get_added_tokens_decoder()
        ranks = {token: i for i, token in enumerate(self.bytes) if token and i not in added}
        self.ranked = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if merged == sorted(merged) else None

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._ids(" " + text) for text in texts]

    def _ids(self, text: str) -> np.ndarray:
        if self.ranked:
            try:
                return self.ranked.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # its search for splits gives up on very long runs of white space
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


class PieceTokens:
    """A SentencePiece vocabulary, which itself puts a space before the text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = np.array(
            [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], object)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.model.encode(text), np.uint32) for text in texts]


class Sides:
    """Both vocabularies, the bytes of each token, and its id as text before , and before the end of its group."""

    def __init__(self, definition: str, model: bytes):
        self.both = ByteLevelTokens(definition), PieceTokens(model)
        self.sizes = [np.fromiter(map(len, side.bytes), np.int64, len(side.bytes)) for side in self.both]
        self.written = np.array([f"{i}{mark}" for side, end in zip(self.both, "|;") for i in range(len(side.bytes)) for mark in ("," + end)], object)


@lru_cache(maxsize=1)
def _sides(definition: str, model: bytes) -> Sides:
    """Loaded once in each worker."""
    return Sides(definition, model)


def overlaps(a_starts: np.ndarray, b_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in a, in b) of all tokens that share a byte; both sides cover the same bytes."""
    a = pd.DataFrame({"at": a_starts, "a": np.arange(len(a_starts))})
    b = pd.DataFrame({"at": b_starts, "b": np.arange(len(b_starts))})
    over_a, over_b = pd.merge_asof(a, b, on="at"), pd.merge_asof(b, a, on="at")
    inside = a_starts[over_b["a"]] < b_starts  # where both start together, the first merge has the pair
    return np.concatenate([over_a["a"], over_b["a"][inside]]), np.concatenate([over_a["b"], over_b["b"][inside]])


def linked_tokens(starts: list[np.ndarray], ends: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in a, in b) of all tokens that end at the same byte, in text order."""
    a, b = overlaps(*starts)
    together = ends[0][a] == ends[1][b]
    a, b = a[together], b[together]
    order = np.argsort(a, kind="stable")
    return a[order], b[order]


def _written(ids: list[np.ndarray], cuts: list[np.ndarray], sides: Sides) -> np.ndarray:
    """Every id with the mark that follows it, group by group: those of a, then those of b.

    ``cuts`` marks the tokens that end a group.
    """
    group = [cut.cumsum() - cut for cut in cuts]
    sizes = [np.bincount(g, minlength=int(cuts[0].sum())) for g in group]
    before = sizes[1].cumsum() - sizes[1], sizes[0].cumsum()  # tokens of the other side that come first
    out = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    first = 0
    for k in range(2):
        out[np.arange(len(ids[k])) + before[k][group[k]]] = 2 * (first + ids[k].astype(np.int64)) + cuts[k]
        first += len(sides.sizes[k])
    return sides.written[out]


def _batches(ids: pa.Array, texts: pa.Array) -> Iterator[tuple[list, list[str]]]:
    """Documents in portions of BATCH_CHARS; null texts count as empty."""
    some, held, size = [], [], 0
    for key, text in zip(ids, texts):
        key, text = key.as_py(), text.as_py() or ""
        if some and size + len(text) > BATCH_CHARS:
            yield some, held
            some, held, size = [], [], 0
        some.append(key)
        held.append(text)
        size += len(text)
    if some:
        yield some, held


def _aligned(definition: str, model: bytes):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(definition, model)
        for batch in batches:
            for keys, texts in _batches(batch["doc_id"], batch["text"]):
                found = [side.encode(texts) for side in sides.both]
                for i, text in enumerate(texts):
                    whole = f" {text}".encode()
                    if not text or any(b"".join(side.bytes[f[i]]) != whole for side, f in zip(sides.both, found)):
                        found[0][i] = found[1][i] = found[0][i][:0]
                to = [np.fromiter(map(len, f), np.int64, len(f)).cumsum() for f in found]
                ids = [np.concatenate(f) for f in found]
                ends = [size[i].cumsum() for size, i in zip(sides.sizes, ids)]
                a, b = linked_tokens([end - size[i] for end, size, i in zip(ends, sides.sizes, ids)], ends)
                cuts = [np.zeros(len(i), bool) for i in ids]
                cuts[0][a] = cuts[1][b] = True
                written = _written(ids, cuts, sides)
                links = np.append(0, np.searchsorted(a, to[0])).astype(np.int32)
                digests, start = [], 0
                for end in (to[0] + to[1]).tolist():
                    digests.append(hashlib.sha256("".join(written[start:end])[:-1].encode()).hexdigest() if end > start else "")
                    start = end
                in_groups = np.append(0, cuts[0].cumsum())[to[0]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), *(pa.array(np.diff(t, prepend=0)) for t in (*to, in_groups)), pa.array(np.diff(links).astype(np.int64)), pa.array(digests, pa.string()),
                     *(pa.ListArray.from_arrays(pa.array(links), pa.array(i[at].astype(np.int32))) for i, at in zip(ids, (a, b)))],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "link_a", "link_b"])
    return rows


def links(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Per document its numbers of tokens, groups and links, and the linked ids of both sides in text order.

    ``definition`` is the byte-level tokenizer's JSON (side a), ``model`` the
    SentencePiece model (side b).  Needs doc_id and text; other columns are
    ignored and repeated rows aligned one by one.  A text that is null or
    empty, or that either side does not give back byte by byte, has no tokens.
    """
    return docs.select("doc_id", "text").mapInArrow(_aligned(definition, model), LINKS)


def link_counts(linked: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus, and whether b has no partner linked more often.

    Linked tokens end together, so one is the end of the other.  A vocabulary's
    tokens have only so many ends, which bounds the number of pairs (about
    half a million for the usual sizes), however large the corpus is.
    """
    pairs = linked.select(F.explode(F.arrays_zip("link_a", "link_b")).alias("link")).groupBy("link.link_a", "link.link_b").agg(F.count("*").alias("n"))
    pairs = stored(pairs, "link-counts")
    most = pairs.groupBy(F.col("link_b").alias("of")).agg(F.max("n").alias("most"))
    return pairs.join(F.broadcast(most), F.col("link_b") == F.col("of")).select("link_a", "link_b", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``n_best`` counts links to the partner most often linked with their b id,
    ``count_sum`` adds up how often the linked pairs are linked in the whole
    corpus.  ``groups_sha256`` is empty for texts without tokens.  Odd rows
    are treated as in ``links``; no documents give no rows.
    """
    linked = stored(links(docs, definition, model), "links")
    told = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    each = linked.withColumn("row", F.monotonically_increasing_id())  # tells rows with the same id apart
    each = each.select("row", *told, F.explode_outer(F.arrays_zip("link_a", "link_b")).alias("link")).select("row", *told, "link.*")
    scored = each.join(F.broadcast(link_counts(linked)), ["link_a", "link_b"], "left").groupBy("row", *told)
    scored = scored.agg(F.count_if("best").alias("n_best"), F.coalesce(F.sum("n"), F.lit(0)).alias("count_sum"))
    return scored.select(*told[:-1], "n_best", "count_sum", "groups_sha256")
