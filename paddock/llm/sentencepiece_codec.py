"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search keeps, for every character position within the longest piece's
reach, the best last piece of a path that ends there.  As soon as the surviving
paths share a boundary, the ids before it are final and leave memory, so a text
of any length needs only a window.

For a unigram vocabulary the best path has the highest sum of scores.  For a
vocabulary of ranked merges it is the one that merging produces: of all pieces
that end at a position exactly one merges neither with nor into the piece
before it, and that one survives.  Between characters that no piece holds side
by side every path has a boundary, so the stretches between such places
(words, for usual vocabularies) are searched once and remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
#: Stretches and pairs of pieces that a task remembers before it starts anew.
REMEMBERED = 800_000
COMMIT_EVERY = 256


class Codec:
    """Pieces of one vocabulary with the search over them."""

    def __init__(self, pieces: list[str], scores: list[float], special: set[int], byte_ids: dict[int, int], unknown: int, merges: bool):
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special and i not in byte_ids.values()}
        self.scores = {p: scores[i] for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids), default=1)
        self.byte_ids, self.unknown, self.merges = byte_ids, unknown, merges
        self.unknown_score = min(self.scores.values(), default=0.0) - 10
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        values = {v: k for k, v in byte_ids.items()}
        self.bytes_of = [
            bytes([values[i]]) if i in values else b"" if i in special and i != unknown else " ⁇ ".encode() if i == unknown
            else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        if merges:
            self.parts = {p: self._parts(p) for p in self.scores}
            self.scores = {p: x for p, x in self.scores.items() if self.parts[p]}
        self.longer = ahocorasick.Automaton()
        for p in self.scores:
            if len(p) > 1:
                self.longer.add_word(p, p)
        self.longer.make_automaton()
        self.known: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    @classmethod
    def load(cls, model: bytes) -> Codec:
        """From a model file's bytes; merge vocabularies are told by their scores, which are whole ranks"""
        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = m.get_piece_size()
        special = {i for i in range(size) if m.is_control(i) or m.is_unknown(i) or m.is_unused(i)}
        byte_ids = {int(m.id_to_piece(i)[3:5], 16): i for i in range(size) if m.is_byte(i)}
        scores = [m.get_score(i) for i in range(size)]
        usual = [scores[i] for i in range(size) if i not in special and i not in byte_ids.values()]
        return cls([m.id_to_piece(i) for i in range(size)], scores, special, byte_ids, m.unk_id(), all(x == int(x) for x in usual))

    def _parts(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes this one; None if merging never does."""
        parts = list(piece)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: self.scores.get(parts[i] + parts[i + 1], -np.inf))
            whole = parts[best] + parts[best + 1]
            if whole not in self.scores:
                return None
            if len(parts) == 2:
                return parts[0], parts[1]
            parts[best : best + 2] = [whole]
        return piece, ""

    def _stays(self, left: str, right: str) -> bool:
        """Whether no merge crosses from left into right.

        The merges next to the boundary are undone, latest first.  One across
        it would have come first if it scores better than the one undone, or as
        well and further left.
        """
        key = (left, right)
        if key in self.pairs:
            return self.pairs[key]
        scores, parts, undone, tie = self.scores, self.parts, -np.inf, False
        while True:
            across = scores.get(left + right)
            if across is not None and (across > undone or tie and across == undone):
                stays = False
                break
            a = scores[left] if len(left) > 1 else np.inf
            b = scores[right] if len(right) > 1 else np.inf
            if a == b == np.inf:
                stays = True
                break
            tie = b <= a
            undone = min(a, b)
            if tie:
                right = parts[right][0]
            else:
                left = parts[left][1]
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[key] = stays
        return stays

    def _pieces(self, text: str) -> Iterator[str]:
        """The best path's pieces, given out as soon as they are final.

        last[i] is the last piece of the best path to position done + i.
        """
        last, value, done, at = [""], [0.0], 0, 0
        scores, pairs, merges = self.scores, self.pairs, self.merges

        for end, piece in self.longer.iter(text):
            while at <= end:
                if at - done >= COMMIT_EVERY:
                    meet = self._meeting(last)
                    yield from self._path(last, meet)
                    del last[:meet], value[:meet]
                    done += meet
                last.append(text[at])  # a single character reaches every position
                if not merges:
                    value.append(value[-1] + scores.get(text[at], self.unknown_score))
                at += 1
            start = at - len(piece) - done
            if start < 0:
                continue
            if not merges:
                total = value[start] + scores[piece]
                if total > value[-1]:
                    last[-1], value[-1] = piece, total
            elif len(last[-1]) == 1:
                before = last[start]
                stays = pairs.get((before, piece)) if before else True
                if stays or stays is None and self._stays(before, piece):
                    last[-1] = piece
        last.extend(text[at:])
        yield from self._path(last, len(last) - 1)

    def _meeting(self, last: list[str]) -> int:
        """The furthest boundary that all paths which can still grow share."""
        alive = set(range(max(0, len(last) - self.longest), len(last)))
        while len(alive) > 1:  # the furthest path steps back until all meet
            at = max(alive)
            alive.remove(at)
            alive.add(at - len(last[at]))
        return alive.pop()

    @staticmethod
    def _path(last: list[str], end: int) -> list[str]:
        path = []
        while end > 0:
            path.append(last[end])
            end -= len(path[-1])
        return path[::-1]

    def _stretch(self, text: str) -> bytes:
        out = array("i")
        for piece in self._pieces(text):
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.byte_ids:
                out.extend(self.byte_ids[b] for b in piece.encode())
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return out.tobytes()

    def encode(self, text: str) -> array:
        """Token ids; a space is put before the text and removed by decode."""
        out = array("i")
        if not text:
            return out
        text = SPACE + text.replace(" ", SPACE)
        known = self.known
        for part in re.findall(f"{SPACE}+[^{SPACE}]*", text) if self.by_word else [text]:
            ids = known.get(part)
            if ids is None:
                ids = self._stretch(part)
                if len(known) >= REMEMBERED:
                    known.clear()
                if len(part) < 64:
                    known[part] = ids
            out.frombytes(ids)
        return out

    def decode(self, ids) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def read_model(spark, path: str) -> bytes:
    """A model file's bytes from any storage that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def encode(docs: DataFrame, model: bytes, keep: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, token_ids, n_tokens and round_trip, and the columns named in ``keep``.

    token_ids is null for a null text and empty for an empty one.  Every text is
    decoded again: round_trip says whether that gave the text back, which
    fails only where a text holds the space mark U+2581 itself.
    """
    # A worker keeps the broadcast codec, and what it remembers, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(Codec.load(model))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            ids, ends, same = array("i"), [0], []
            for text in batch["text"]:
                text = text.as_py()
                own = codec.encode(text or "")
                ids.extend(own)
                ends.append(len(ids))
                same.append(codec.decode(own) == (text or ""))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()), mask=batch["text"].is_null())
            sizes = pa.array(np.diff(ends), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, sizes, pa.array(same, pa.bool_()), *(batch[c] for c in keep)], names=["doc_id", "token_ids", "n_tokens", "round_trip", *keep])
    kept = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select("doc_id", "text", *keep).mapInArrow(rows, f"doc_id long, token_ids array<int>, n_tokens long, round_trip boolean{kept}")


def decode(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` (doc_id, token_ids) as doc_id and text; null ids give a null text."""
    # A worker keeps the broadcast codec, and what it remembers, from task to task.
    shared = tokens.sparkSession.sparkContext.broadcast(Codec.load(model))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            texts = [None if x is None else codec.decode(x) for x in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])
    return tokens.select("doc_id", "token_ids").mapInArrow(rows, "doc_id long, text string")
