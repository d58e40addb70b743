"""Operators on documents against plain Python versions."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece

from paddock.llm import language_id, minhash_dedup, mixing, quality_rules, sentencepiece_codec, suffix_dedup
from tests.llm.conftest import prose
from tests.test_plans import plan_text

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def split(text):
    return [w for w in SPACE.split(text or "") if w]


def documents(spark, data_dir, odd_documents):
    stored = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    return stored.unionByName(odd_documents.selectExpr("doc_id + 1000000 as doc_id", "text", "lang", "source", "n_chars"))


@pytest.fixture(scope="module")
def docs(spark, odd_documents):
    return documents(spark, os.environ["TEST_DATA_DIR"], odd_documents).cache()


def plain_measures(text):
    w = split(text)
    grams = list(zip(w, w[1:], w[2:]))
    seen = collections.Counter(grams)
    marked = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if split(x)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(marked)


def test_quality_measures(spark, docs):
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality_rules.judge(docs, labels).collect()}
    rows = docs.select("doc_id", "text").collect()
    assert len(found) == len(rows)
    for doc_id, text in rows:
        r, want = found[doc_id], plain_measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, doc_id
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.base_failed)  # too few labels to certify a cutoff


def test_certified_cutoffs_hold(spark):
    """Good texts have few symbols, bad ones many; cutoffs part them at the promised risk."""
    rng = random.Random(5)
    rows = []
    for i in range(9000):
        good = i % 3 > 0
        share = 0.0 if good and rng.random() > 0.002 else 0.5
        words = [f"w{j}" + "#" * (3 if rng.random() < share else 0) for j in range(60)]
        rows.append((i, " ".join(words), "en" if i % 2 else None, int(good)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").repartition(4)
    found = quality_rules.judge(frame.drop("quality"), frame.select("doc_id", "quality"), risk=0.04)
    judged = found.join(frame.select("doc_id", "quality"), "doc_id").selectExpr("quality", "cast(kept as int) as kept")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg({"kept": "avg"}).toDF("quality", "kept").collect()}
    assert share[1] >= 0.96 and share[0] < 0.1


def test_binomial_tail(spark):
    from pyspark.sql import functions as F
    cases = [(0, 10), (3, 100), (7, 900), (9, 900), (2, 0)]
    frame = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality_rules._binomial_cdf(F.col("k"), F.col("n"), 0.01).alias("p"))
    for k, n, p in frame.collect():
        exact = sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) if k <= 0.01 * n else 1.0
        assert p == pytest.approx(exact, rel=1e-9)


def plain_removal(rows, length):
    data = {d: (t or "").encode() for d, t in rows}
    seen = collections.Counter(b[i : i + length] for b in data.values() for i in range(len(b) - length + 1))
    for doc_id, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(b)))
        yield doc_id, len(b), sum(gone), spans, hashlib.sha256(bytes(x for x, g in zip(b, gone) if not g)).hexdigest()


def test_repeated_passages_on_given_documents(docs):
    want = set(plain_removal([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 400))
    assert {tuple(r) for r in suffix_dedup.removal_report(docs).collect()} == want


def test_repeated_passages_with_overlaps_and_periods(spark):
    rng = random.Random(4)
    passages = ["".join(rng.choice("abcd ") for _ in range(n)) for n in (30, 39, 40, 41, 60, 300)]
    pieces = lambda: rng.choice([rng.choice(passages)[rng.randrange(20) :], "".join(rng.choice("abcé ") for _ in range(rng.randrange(60))), "=" * rng.randrange(90)])
    rows = [(i, None if i % 17 == 3 else "".join(pieces() for _ in range(rng.randrange(7)))) for i in range(150)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {tuple(r) for r in suffix_dedup.removal_report(frame, 40).collect()} == set(plain_removal(rows, 40))
    kept = {r.doc_id: r.text for r in suffix_dedup.remove_repeats(frame, 40).collect()}
    assert all((kept[i] is None) == (text is None) for i, text in rows)
    assert suffix_dedup.removal_report(frame.limit(0)).count() == 0


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_banded_distance():
    rng = random.Random(1)
    for _ in range(3000):
        a = [rng.choice("abc") for _ in range(rng.randrange(14))]
        b = a[rng.randrange(3) :] + [rng.choice("abc") for _ in range(rng.randrange(5))]
        most = rng.randrange(9)
        assert minhash_dedup.edit_distance(a, b, most) == min(plain_distance(a, b), most + 1)


def test_near_duplicates(spark, odd_documents):
    """Copies with few edits join their original, texts that share a passage do not."""
    rng = random.Random(8)
    rows, groups = [], {}
    shared = prose(99, 60)
    for g in range(40):
        base = prose(g + 100, 150 + 10 * g)
        for c in range(1 + g % 5):
            words = [w if rng.random() > 0.03 else "changed" for w in base] if c else base + shared
            groups[len(rows)] = g
            rows.append((len(rows), " ".join(words)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in minhash_dedup.near_duplicates(frame).collect()}
    first = {g: min(i for i in groups if groups[i] == g) for g in groups.values()}
    close = {g for g in first.values()}
    assert len(found) == len(rows) and sum(r.kept for r in found.values()) >= 40
    wrong = [i for i, g in groups.items() if found[i].class_id != first[g] and len(rows[first[g]][1].split()) > 350]
    assert not wrong and close
    odd = {r.doc_id: r for r in minhash_dedup.near_duplicates(odd_documents).collect()}
    assert len(odd) == 13 and odd[11].class_id == 10 and all(odd[i].kept for i in (1, 2, 3, 4, 9, 10))
    assert minhash_dedup.near_duplicates(odd_documents.limit(0)).count() == 0


def test_mixture(docs):
    found = mixing.mix(docs).collect()
    sizes, sources = collections.Counter(), {}
    for doc_id, text, source in docs.select("doc_id", "text", "source").collect():
        sources[doc_id] = source
        sizes[source] += len(split(text))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, open_, target = sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] if s in full else level * weight[s] for s in full or open_}
        left -= sum(3 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    taken = collections.Counter()
    assert len(found) == len(sources)
    for r in found:
        assert (r.source, r.source_size) == (sources[r.doc_id], sizes[r.source])
        assert r.target == pytest.approx(target[r.source]) and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    assert {r.doc_id: (r.taken, r.position) for r in mixing.mix(docs.repartition(5)).collect()} == {r.doc_id: (r.taken, r.position) for r in found}


def test_training_stream_repeats_and_orders(docs):
    copies = {r.doc_id: r.copies for r in mixing.mix(docs).collect() if r.copies}
    stream = mixing.training_stream(docs)
    assert stream.columns == docs.columns
    assert collections.Counter(r.doc_id for r in stream.select("doc_id").collect()) == copies
    assert mixing.training_stream(docs.limit(0)).count() == 0


def test_language_accuracy(spark, docs, odd_documents):
    from pyspark.sql import functions as F
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs, ~held_out)
    found = language_id.identify(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where(held_out & F.col("lang").isNotNull() & (F.col("doc_id") < 1000000)).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 and 0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language_id.identify(odd_documents, model).collect()}
    assert [odd[i] for i in (1, 2, 3)] == ["und"] * 3
    untaught = language_id.train(odd_documents, F.lit(False))
    assert {r.lang_pred for r in language_id.identify(odd_documents, untaught).collect()} == {"und"}


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_tokens_equal_the_library(docs, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = {r.doc_id: r for r in sentencepiece_codec.encode(docs, model).collect()}
    for doc_id, text in docs.select("doc_id", "text").collect():
        r = found[doc_id]
        assert r.token_ids == (None if text is None else library.encode(text)), doc_id
        assert r.round_trip == ("▁" not in (text or ""))
    texts = {r.doc_id: r.text for r in sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model), model).collect()}
    assert all(texts[d] == t for d, t in docs.select("doc_id", "text").collect() if "▁" not in (t or ""))


def test_best_path_of_a_unigram_vocabulary():
    """Scores invented for the test; all splits are tried."""
    rng = random.Random(3)
    pieces = ["<unk>", "a", "b", "c", *{"".join(rng.choice("abc") for _ in range(rng.randint(2, 4))) for _ in range(20)}]
    scores = [0.0, *(-rng.random() * 9 - 1 for _ in pieces[1:])]
    codec = sentencepiece_codec.Codec(pieces, scores, {0}, {}, 0, merges=False)

    def best(text):
        values = [0.0]
        for end in range(1, len(text) + 1):
            values.append(max(values[end - n] + codec.scores[text[end - n : end]] for n in range(1, 5) if n <= end and text[end - n : end] in codec.scores))
        return values[-1]
    for n in (1, 5, 40, 3000):
        text = "".join(rng.choice("abc") for _ in range(n))
        path = list(codec._pieces(text))
        assert "".join(path) == text and sum(codec.scores[p] for p in path) == pytest.approx(best(text))


def test_long_texts_without_spaces(model):
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), sentencepiece_codec.Codec.load(model)
    text = "".join(prose(11, 3000)) + "=" * 700 + "日本" * 300
    assert list(codec.encode(text)) == library.encode(text)


def test_a_repeated_run_of_words_does_not_hide_a_near_copy(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join([*words, *words[:6]])]
    plain, repeated = (minhash_dedup.labelled_kmers(x.encode().split()) for x in texts)
    assert set(plain) < set(repeated) and len(set(repeated)) == len(repeated)
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "doc_id long, text string")
    assert {r.class_id for r in minhash_dedup.near_duplicates(docs).collect()} == {0}


def test_links_between_other_members_of_a_bucket_are_found(spark):
    # Made-up texts: one passage shared by unlike documents, some of which have a near copy.
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(60)]
    texts, partner = [], {}
    for i in range(40):
        own = [f"d{i}x{j}" for j in range(40)]
        texts.append(" ".join(passage + own))
        if i % 4 == 0:
            partner[len(texts)] = len(texts) - 1
            own[rng.randrange(40)] = "changed"
            texts.append(" ".join(passage + own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in minhash_dedup.near_duplicates(docs).collect()}
    assert found == {i: partner.get(i, i) for i in range(len(texts))}


@pytest.mark.parametrize("block", [4000, 50])
def test_no_link_within_a_large_bucket_is_lost(spark, monkeypatch, block):
    """Made-up texts that share a passage; each has one partner, whose edits leave them just similar."""
    monkeypatch.setattr(minhash_dedup, "BLOCK", block)
    rng = random.Random(17)
    passage = [f"p{i}" for i in range(70)]
    texts = []
    for i in range(150):
        own = [f"d{i}x{j}" for j in range(30)]
        edited = [f"e{i}x{j}" if j < 20 else w for j, w in enumerate(own)]
        texts += [" ".join(passage + own), " ".join(passage + edited)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in minhash_dedup.near_duplicates(docs).collect()} == {i: i - i % 2 for i in range(300)}


def test_near_copies_are_aligned_about_once_each(spark, monkeypatch):
    """Made-up near copies of one text share many buckets, most of them with different heads."""
    aligned = []

    def stored(df, label):
        found = store(df, label)
        if label == "aligned":
            aligned.append(found.count())
        return found

    store = minhash_dedup.stored
    monkeypatch.setattr(minhash_dedup, "stored", stored)
    rng = random.Random(23)
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join("changed" if rng.random() < 0.02 else w for w in base) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in minhash_dedup.near_duplicates(docs).collect()} == {0}
    assert sum(aligned) < 2 * len(texts)


def test_first_documents_of_buckets_take_one_shuffle(spark):
    entries = spark.createDataFrame([(3, 1), (2, 1), (4, 1), (5, 2)], "a long, bucket long")
    heads = minhash_dedup._first_heads(entries)
    assert plan_text(heads, "simple").count("Exchange") == 1
    assert [(r.bucket, [tuple(h) for h in r.heads]) for r in heads.collect()] == [(1, [(2, 2)])]


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").collect() if split(r.text)]
    counts = np.zeros((len(rows), 2048), np.int32)
    for line, (_, text) in zip(counts, rows):
        for word in text.encode().split():
            line[hash(word) % 2048] += 1
    sizes = counts.sum(1)
    first = {doc_id: doc_id for doc_id, _ in rows}

    def top(x):
        while first[x] != x:
            x = first[x]
        return x

    for i, (a, text) in enumerate(rows):
        # Each edit changes the word counts by two at most.
        near = np.abs(counts[i + 1 :] - counts[i]).sum(1) <= 0.4 * np.maximum(sizes[i + 1 :], sizes[i]) + 1
        for j in np.flatnonzero(near) + i + 1:
            if minhash_dedup.alike(text, rows[j][1]):
                low, high = sorted((top(a), top(rows[j][0])))
                first[high] = low
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.class_id for r in minhash_dedup.near_duplicates(docs).collect()} == {x: top(x) for x in first}


def test_word_parity_never_rules_out_similar_texts():
    """Random texts and edits, made up for the test."""
    rng = random.Random(9)
    for _ in range(300):
        words = [b"w%d" % rng.randrange(300) for _ in range(rng.randrange(1, 400))]
        edited, edits = list(words), rng.randrange(40)
        for _ in range(edits):
            at = rng.randrange(len(edited) + 1)
            edited[at : at + rng.randrange(2)] = [b"e%d" % rng.randrange(300)] * rng.randrange(2)
        differing = np.bitwise_count((minhash_dedup.word_parity(words) ^ minhash_dedup.word_parity(edited)).view(np.uint64)).sum()
        assert differing <= 2 * edits
