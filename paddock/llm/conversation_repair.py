"""Repair conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation may start with a system turn and then alternates between
user and assistant.  The cheapest edits that give one are found by
iterative-deepening A*: a depth-first search that tries edits in the order
D, I, K, R within a cost bound, which grows until a path is accepted.  Places
that failed are remembered with what was left to spend there.

Turns are stored in segments of a bounded range of turn numbers.  The search
sees only one letter a turn, so a conversation that holds a large part of all
turns never has its texts in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import stored

#: Turn numbers that one stored segment of a conversation spans.
SEGMENT_TURNS = 500
#: Turns that one search covers; longer conversations are put together from such pieces.
PIECE = 12
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# What came last: nothing yet, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ANSWER = (USER, USER, ASSISTANT, USER)
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Edits that end a conversation from each state.
CLOSING = ("", "II", "I", "")
#: The least that a turn of each kind costs: x must go, o has no known role, capitals are cut off.
LEAST = {"x": DELETE, "o": REROLE, "O": min(DELETE, REROLE + TRUNCATED), "S": TRUNCATED, "U": TRUNCATED, "A": TRUNCATED}


@lru_cache(maxsize=200_000)
def search(turns: str, start: int, end: int | None) -> tuple[int, str] | None:
    """Least cost and edits from state ``start`` to ``end`` (None: to a whole conversation); None if there is no way.

    Of several cheapest ways, the one whose edits come first in ASCII order.
    """
    n = len(turns)
    if end == NOTHING and start != NOTHING:
        return None
    if end == SYSTEM and start != SYSTEM and (start != NOTHING or "s" not in turns.lower()):
        return None
    ahead = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        ahead[i] = ahead[i + 1] + LEAST.get(turns[i], 0)
    failed: dict[tuple[int, int], int] = {}

    def descend(i: int, state: int, left: int) -> str | None:
        """Edits from turn i on that cost at most ``left``."""
        if ahead[i] > left or failed.get((i, state), -1) >= left:
            return None
        if i == n:
            if end is None and INSERT * len(CLOSING[state]) <= left:
                return CLOSING[state]
            return "" if state == end else None
        turn = turns[i]
        steps = [("D", i + 1, state, DELETE), ("I", i, ANSWER[state], INSERT)]
        if turn != "x":
            cut = TRUNCATED if turn.isupper() else 0
            if (state, turn.lower()) in KEPT:
                steps.append(("K", i + 1, KEPT[state, turn.lower()], cut))
            steps.append(("R", i + 1, ANSWER[state], REROLE + cut))
        for edit, at, to, cost in steps:
            rest = descend(at, to, left - cost) if cost <= left else None
            if rest is not None:
                return edit + rest
        failed[i, state] = left
        return None

    bound = ahead[0]
    while (edits := descend(0, start, bound)) is None:
        bound += 1
    return bound, edits


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost and edits for all ``turns``, searched piece by piece.

    From the last piece back, the least cost from every state to the end; then
    forwards, by the cheapest way and among those the first in ASCII order.
    A piece ends with the edit of its last turn, so one way's edits for it are
    never the beginning of another's.
    """
    pieces = [turns[i : i + PIECE] for i in range(0, len(turns), PIECE)] or [""]
    rest = [[search(pieces[-1], state, None)[0] for state in range(4)]]
    for piece in pieces[-2::-1]:
        ways = [[search(piece, state, end) for end in range(4)] for state in range(4)]
        rest.append([min(way[0] + after for way, after in zip(found, rest[-1]) if way) for found in ways])
    rest.reverse()
    state, edits = NOTHING, []
    for k, piece in enumerate(pieces[:-1]):
        ways = [(search(piece, state, end), end) for end in range(4)]
        part, state = min((way[1], end) for way, end in ways if way and way[0] + rest[k + 1][end] == rest[k][state])
        edits.append(part)
    return rest[0][NOTHING], "".join([*edits, search(pieces[-1], state, None)[1]])


def told(turns: str, edits: str) -> str:
    """For each edit the role that it gives a turn: u or a, or . where it gives none."""
    state, i, roles = NOTHING, 0, []
    for edit in edits:
        if edit in "IR":
            state = ANSWER[state]
        elif edit == "K":
            state = KEPT[state, turns[i].lower()]
        roles.append("." if edit in "DK" else ROLE[state][0])
        i += edit != "I"
    return "".join(roles)


def _dealt(edits: str, sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Where the edits of each segment of ``sizes`` turns start and end; the last one gets those that follow."""
    start = end = 0
    for k, size in enumerate(sizes):
        while size:
            size -= edits[end] != "I"
            end += 1
        if k == len(sizes) - 1:
            end = len(edits)
        yield start, end
        start = end


PLAN = pa.list_(pa.struct({"segment": pa.int64(), "place": pa.int64(), "edits": pa.string(), "roles": pa.string()}))


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs, audits, illegal, plans = [], [], [], []
        for segments in batch["segments"].to_pylist():
            kinds, initials = ("".join(s[c] for s in segments) for c in ("kinds", "initials"))
            cost, edits = cheapest_edits(kinds)
            roles = told(kinds, edits)
            costs.append(cost)
            audits.append(edits)
            illegal.append(sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])))
            parts = _dealt(edits, [len(s["kinds"]) for s in segments])
            plans.append([{"segment": s["segment"], "place": i, "edits": edits[i:j], "roles": roles[i:j]} for s, (i, j) in zip(segments, parts)])
        kept = ("conv_id", "gaps", "blank", "duplicate", "truncated")
        found = [pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(plans, PLAN)]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *found], names=[*kept, "illegal", "cost", "audit", "plan"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = {"u": "user", "a": "assistant"}
    for batch in batches:
        rows = []
        for conv_id, place, edits, roles, turns in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "edits", "roles", "turns"))):
            old = (turn for turn in turns for _ in range(turn["copies"]))
            for i, (edit, role) in enumerate(zip(edits, roles)):
                turn = {"role": None, "text": ""} if edit == "I" else next(old)
                if edit != "D":
                    rows.append((conv_id, place + i, edit, names.get(role, turn["role"]), turn["text"]))
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["conv_id", "place", "edit", "role", "text"])


def _segments(conversations: DataFrame) -> DataFrame:
    """Turns of each conversation in segments, with one letter a turn for its kind and one for its role."""
    turns = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    once = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("digest", F.sha2("text", 256))
    again = once.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d")).agg(
        F.min(F.struct("turn")).alias("first"), F.count("*").alias("times")).where("times > 1")
    once = once.join(again, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d")), "left")
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    initial = F.substring("role", 1, 1)
    blank, cut = last == "", ~last.isin(".", "!", "?")
    repeated = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.struct("turn"))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    once = once.select(
        "conv_id", "turn", "role", "text", "copies", F.coalesce(F.floor(F.col("turn") / SEGMENT_TURNS), F.lit(-(2**63))).alias("segment"),
        F.when(blank | repeated, "x").when(cut, F.upper(known)).otherwise(known).alias("kind"),
        F.when(blank, F.col("copies")).otherwise(0).alias("blank"),
        F.when(blank, 0).when(repeated, F.col("copies")).otherwise(F.col("copies") - 1).alias("duplicate"),
        F.when(blank | repeated | ~cut, 0).otherwise(1).alias("truncated"))
    grouped = once.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copies", "kind"))).alias("turns"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")))
    copies = lambda t: t["copies"].cast("int")
    return grouped.withColumns({
        "numbers": F.size(F.array_distinct(F.array_compact("turns.turn"))),
        "kinds": F.array_join(F.transform("turns", lambda t: F.concat(t["kind"], F.repeat(F.lit("x"), copies(t) - 1))), ""),
        "initials": F.array_join(F.transform("turns", lambda t: F.repeat(F.rpad(F.substring(t["role"], 1, 1), 1, "?"), copies(t))), ""),
    })


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and the turns of the repaired conversations.

    The report has conv_id, gaps (turn numbers missing between the first and
    the last), blank, duplicate and truncated turns (the first fault of each
    counts), illegal (neighbours whose roles can't follow each other), cost
    and audit (the edits' initials: Keep, Rerole, Delete, Insert).  The turns
    have conv_id, place, edit, role and text.

    Needs conv_id, turn, role and text; other columns are ignored.  Turns are
    taken in order of turn (null first), role and text; null roles and texts
    count as empty.  Repeated rows are duplicates, rows without conv_id one
    conversation, and turns without a number share a segment.
    """
    segments = stored(_segments(conversations), "segments")
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0))
    whole = segments.groupBy("conv_id").agg(
        gaps.alias("gaps"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")),
        F.sort_array(F.collect_list(F.struct("segment", "kinds", "initials"))).alias("segments"))
    numbers = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    report = stored(whole.mapInArrow(_planned, f"{numbers}, plan array<struct<segment: long, place: long, edits: string, roles: string>>"), "plans")
    plans = report.select(F.col("conv_id").alias("c"), F.inline("plan")).withColumnRenamed("segment", "s")
    found = segments.join(plans, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("segment") == F.col("s")))
    turns = found.select("conv_id", "place", "edits", "roles", "turns").mapInArrow(_edited, "conv_id long, place long, edit string, role string, text string")
    return report.drop("plan"), turns
