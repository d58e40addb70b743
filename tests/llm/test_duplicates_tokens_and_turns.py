"""Exact duplicates, token alignment and conversation repair against brute force; every text is made up for the tests."""

import hashlib
import heapq
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paddock.llm import conversation_repair, exact_dedup, token_alignment
from tests.llm.conftest import prose

DOCS = "doc_id long, text string, digest string, n long"


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _check_duplicates(rows, found):
    groups = defaultdict(list)
    for key, text in rows:
        groups[_lower(text)].append(key)
    assert len(found) == len(rows)
    want = Counter((key, max(groups[_lower(text)]), len(groups[_lower(text)]), hashlib.sha256(_lower(text).encode()).hexdigest()) for key, text in rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


@pytest.mark.parametrize("digest_bytes", [32, 1])  # one byte makes different texts share digests
def test_exact_duplicates_over_two_loads(spark, tmp_path, digest_bytes):
    texts = [None, "", "A b", "a B", "a b ", "É", "é", "ß", "İ", " ", "x" * 300_000, "X" * 300_000, *(" ".join(prose(i % 150, 20)) for i in range(400))]
    rows = [(i * 7 % 1009, text) for i, text in enumerate(texts)]
    folder, home = str(tmp_path / "docs.parquet"), str(tmp_path / "home")
    for start, end in ((0, 200), (200, len(rows))):
        spark.createDataFrame([(*r, "x", 1) for r in rows[start:end]], DOCS).repartition(2).write.mode("append").parquet(folder)
        found = exact_dedup.duplicates(spark, folder, home, digest_bytes).collect()
        _check_duplicates(rows[:end], found)
    again = exact_dedup.duplicates(spark, folder, home, digest_bytes).collect()  # nothing new has landed
    assert Counter(again) == Counter(found)


def test_the_locator_names_the_text_that_stays(spark, tmp_path):
    folder = str(tmp_path / "docs.parquet")
    spark.createDataFrame([(i, f"text {i % 5}", "", 0) for i in range(40)], DOCS).repartition(4).write.parquet(folder)
    found = exact_dedup.duplicates(spark, folder, str(tmp_path / "home"))
    places = spark.read.parquet(folder).select(F.col("doc_id").alias("at"), F.col("_metadata.file_path").alias("keep_file"), F.col("_metadata.row_index").alias("keep_row"))
    assert found.join(places, ["keep_file", "keep_row"]).where("at = keep_id").count() == 40


def test_no_documents_have_no_duplicates(spark, tmp_path):
    folder = str(tmp_path / "docs.parquet")
    spark.createDataFrame([], DOCS).write.parquet(folder)
    assert exact_dedup.duplicates(spark, folder, str(tmp_path / "home")).count() == 0


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def _token_ends(side, ids):
    ends, at = [], 0
    for i in ids:
        at += len(side.bytes[i])
        ends.append(at)
    return ends


def test_alignment_equals_a_search_through_all_pairs(spark, odd_documents, vocabularies):
    extra = spark.createDataFrame([(20, "a <|endoftext|> b <s> </s> c<unk>"), (21, "a▁b"), (22, "  two  spaces \n\n"), (23, "\x00 \x7f é é 🙂🙂"), (20, "same id")], "doc_id long, text string")
    docs = odd_documents.where("doc_id <> 9").unionByName(extra, allowMissingColumns=True).withColumn("link_a", F.lit("x"))
    a, b = token_alignment.ByteLevelTokens(vocabularies[0]), token_alignment.PieceTokens(vocabularies[1])
    linked = {}
    for key, text in docs.select("doc_id", "text").collect():
        ids_a, ids_b = (side.encode([text or ""])[0] for side in (a, b))
        if not text or any(b"".join(side.bytes[i] for i in ids) != f" {text}".encode() for side, ids in ((a, ids_a), (b, ids_b))):
            linked[key, text] = ([], [], [], "")
            continue
        ends_a, ends_b = _token_ends(a, ids_a), _token_ends(b, ids_b)
        pairs = [(x, y) for x, e in zip(ids_a, ends_a) for y, f in zip(ids_b, ends_b) if e == f]
        groups, low = [], 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if low < e <= cut) for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
            low = cut
        linked[key, text] = (ids_a, ids_b, pairs, ";".join(groups))
    counts = Counter(pair for _, _, pairs, _ in linked.values() for pair in pairs)
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    want = Counter(
        (key, len(ids_a), len(ids_b), len(groups.split(";")) if groups else 0, len(pairs), sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for (key, _), (ids_a, ids_b, pairs, groups) in linked.items())
    assert Counter(map(tuple, token_alignment.alignment(docs, *vocabularies).collect())) == want
    assert linked[21, "a▁b"][0] == [] and len(linked[20, "a <|endoftext|> b <s> </s> c<unk>"][0]) > 10


def test_ranked_merges_give_the_same_tokens(vocabularies):
    side = token_alignment.ByteLevelTokens(vocabularies[0])
    texts = [" " * 400_000, "\n \n" * 5000, "x" * 20_000, "it's 12\u00a0%, naïve 日本語🙂 I'LL", " ".join(prose(4, 2000)), "<|endoftext|>"]
    assert side.ranked
    for text, ids in zip(texts, side.encode(texts)):
        assert ids.tolist() == side.tokenizer.encode(f" {text}", add_special_tokens=False).ids


def test_overlaps_are_all_pairs_that_share_a_byte():
    rng = random.Random(5)
    for _ in range(200):
        a, b = (sorted({0, *rng.sample(range(1, 30), rng.randint(0, 12))}) for _ in range(2))
        found = set(zip(*(x.tolist() for x in token_alignment.overlaps(*map(token_alignment.np.array, (a, b))))))
        ends = [[*x[1:], 30] for x in (a, b)]
        assert found == {(i, j) for i in range(len(a)) for j in range(len(b)) if a[i] < ends[1][j] and b[j] < ends[0][i]}


def test_no_documents_have_no_tokens(spark, vocabularies):
    assert token_alignment.alignment(spark.createDataFrame([], DOCS), *vocabularies).count() == 0


def _cheapest(turns):
    """The cheapest edits, then the first in ASCII order, by trying all in order of cost."""
    c, seen, queue = conversation_repair, set(), [(0, "", 0, 0)]
    while True:
        cost, edits, i, state = heapq.heappop(queue)
        if i == len(turns) and state in (c.NOTHING, c.ASSISTANT):
            return cost, edits
        if (i, state) in seen:
            continue
        seen.add((i, state))
        ways = [("I", i, c.ANSWER[state], 2)]
        if i < len(turns):
            ways.append(("D", i + 1, state, 3))
            if turns[i] != "x":
                cut, role = int(turns[i].isupper()), turns[i].lower()
                ways.append(("R", i + 1, c.ANSWER[state], 2 + cut))
                if (state, role) in c.KEPT:
                    ways.append(("K", i + 1, c.KEPT[state, role], cut))
        for edit, at, to, price in ways:
            heapq.heappush(queue, (cost + price, edits + edit, at, to))


def test_search_finds_the_first_of_the_cheapest_repairs():
    rng = random.Random(3)
    for _ in range(800):
        turns = "".join(rng.choice("suaoSUAOxuaua") for _ in range(rng.randint(0, 30)))
        assert conversation_repair.cheapest_edits(turns) == _cheapest(turns)


def _kinds(rows):
    """One letter a turn, and the fault counts."""
    seen, kinds, faults = set(), "", Counter()
    for _, role, text in rows:
        core = text.strip(" \t\n\v\f\r")
        known = role[:1] if role[:1] in tuple("sua") else "o"
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else ""
        kinds += {"": known, "truncated": known.upper()}.get(fault, "x")
        seen.add((role, text))
        faults[fault] += 1
    return kinds, faults


def test_repaired_conversations_equal_a_turn_by_turn_repair(spark):
    rng, rows = random.Random(8), []
    for conv in range(60):
        n = 1700 if conv == 0 else rng.randint(1, 12)  # the first one spans several segments
        for turn in range(n):
            text = rng.choice(["Ja.", "No", "Sí! \n", "", " \x0b", None, f"Turn {turn}.", f"Turn {turn}?", f"Turn {turn}"])
            row = (conv, rng.choice([turn, turn, turn, turn, turn + 3, None]), rng.choice(["user", "assistant"] * 4 + ["system", "tool", None]), text, "x", 1)
            rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, kind string, copies int")
    report, turns = conversation_repair.repair(table)
    report = {r.conv_id: r for r in report.collect()}
    lines = defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: r.place):
        lines[r.conv_id].append((r.role, r.text))
    for conv in range(60):
        mine = sorted(((r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        kinds, faults = _kinds(mine)
        cost, edits = _cheapest(kinds) if len(kinds) < 100 else conversation_repair.cheapest_edits(kinds)
        numbers = {r[0] for r in mine} - {None}
        got = report[conv]
        assert (got.cost, got.audit) == (cost, edits)
        assert (got.blank, got.duplicate, got.truncated) == tuple(faults[f] for f in ("blank", "duplicate", "truncated"))
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got.illegal == sum((a[1][:1] or "?") + (b[1][:1] or "?") not in ("su", "ua", "au") for a, b in zip(mine, mine[1:]))
        want, old, last = [], iter(mine), None
        for edit in edits:
            _, role, text = (None, None, "") if edit == "I" else next(old)
            if edit != "D":
                last = role if edit == "K" else "assistant" if last == "user" else "user"
                want.append((last, text))
        assert lines[conv] == want


def test_no_turns_need_no_repair(spark):
    report, turns = conversation_repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0 and turns.count() == 0
