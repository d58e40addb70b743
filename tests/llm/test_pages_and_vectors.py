"""Operators on pages and embeddings against plain Python versions."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest

from paddock.llm import embedding_dedup, html_extract, url_filter, warc

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


@pytest.fixture(scope="module")
def pages(spark):
    """The given pages with odd ones: null and empty values, repeated payloads, strange URLs."""
    long = "<p>" + "same words " * 200
    odd = [
        (1, None, None), (2, "", ""), (3, "no scheme/en/", long), (4, "HTTP://Example.NET/en/x?y#z", long), (5, "a://b://c/d", "short"), (6, "x://example.com", "short"),
        (7, "https://sub.EXAMPLE.com/de/1#x", long), (8, "http://h.org/fr/\r\nX: y é", long), (9, "http://example.netx/", "é" * 600), (10, "\nx://a.org?fr", "é" * 600),
    ]
    frame = spark.createDataFrame([(i + 1000000, u, h, 1, "clash") for i, u, h in odd], "page_id long, url string, html string, file int, digest string").repartition(3)
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/pages.parquet").unionByName(frame, allowMissingColumns=True).cache()


def test_archive_round_trip(spark, pages, tmp_path):
    index = warc.write_archives(warc.archive_records(pages), f"file://{tmp_path}/warc")
    found = {int(r.record_id): r for r in warc.read_archives(index, f"file://{tmp_path}/warc").collect()}
    rows = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    last = {}
    for i in sorted(rows):
        last[rows[i]] = i
    assert found.keys() == rows.keys()
    for i, payload in rows.items():
        r, full = found[i], last[payload] if len(payload) >= 1000 else i
        assert (r.payload_bytes, r.digest, r.record_type) == (len(payload), hashlib.sha1(payload).hexdigest(), "response" if full == i else "revisit")
        assert r.refers_to == (None if full == i else str(full)) and bytes(r.payload) == (payload if full == i else b"")
    some = warc.read_archives(index.where("record_id in ('1000004', '3')"), f"file://{tmp_path}/warc", payload=False)
    assert sorted(r.record_id for r in some.collect()) == ["1000004", "3"]
    assert warc.read_archives(index.limit(0), f"file://{tmp_path}/warc").count() == 0


def test_url_rules(pages):
    found = {r.page_id: r for r in url_filter.judge_urls(pages, RULES).collect()}
    rows = pages.select("page_id", "url").collect()
    assert len(found) == len(rows)
    for page_id, url in rows:
        host = path = ""
        if url and "://" in url:
            rest = url[url.index("://") + 3 :]
            host = re.match(r"[^/?#]*", rest)[0]
            path = re.match(r"[^?#]*", rest[len(host) :])[0]
            host = "".join(c.lower() if c < "\x80" else c for c in host)
        fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        r = found[page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == RULES[rule] if rule else r.verdict in ("allow", "block")


def test_url_templates_learn_from_labels(spark):
    """Ids become one template; its labelled share decides for URLs without a label."""
    rows = [("h", f"/spam/{i}", 1 if i < 60 else None) for i in range(90)] + [("h", f"/news/{i}", 0 if i < 60 else None) for i in range(90)]
    found = url_filter.template_verdicts(spark.createDataFrame(rows, "host string, path string, bad int")).collect()
    assert {(r.template, r.blocked) for r in found} == {("/spam/*/", True), ("/news/*/", False)}


def test_url_branches_do_not_inherit_labels_of_their_siblings(spark):
    """However many pages of one branch are bad, branches without a label and the start page stay; one good label is enough too."""
    rows = [("a", f"/de/{i}", 1) for i in range(40)] + [("a", f"/en/{i}", None) for i in range(9)] + [("a", "/", None), ("a", "/fr/1", 0), ("a", "/fr/2", None)]
    rows += [("b", f"/en/{i}", 0) for i in range(60)]
    found = url_filter.template_verdicts(spark.createDataFrame(rows, "host string, path string, bad int")).where("host = 'a'").collect()
    assert {(r.template, r.blocked) for r in found} == {("/de/*/", True), ("/en/*/", False), ("/fr/*/", False), ("/", False)}


def test_url_templates_without_labels_are_allowed_wherever_they_lie(spark):
    """Nearly all labels are bad; one bad section lies among 40, another six levels down."""
    rows = [("x", f"/{i}", 1) for i in range(300)] + [("y", "/", None), ("y", "/a/b", None), ("z", "", None)]
    rows += [("s", f"/{chr(97 + k % 26)}{chr(97 + k // 26)}/{i}", int(k == 7)) for k in range(40) for i in range(12)]
    rows += [("d", f"/a/b/c/d/e/{name}/{i}", bad) for name, bad in (("bad", 1), ("good", 0)) for i in range(30)] + [("d", "/a/b/c/d/e/bad/1/more", None)]
    found = url_filter.template_verdicts(spark.createDataFrame(rows, "host string, path string, bad int")).collect()
    want = {(h, p) for h, p, bad in rows if bad}
    assert {(r.host, r.path) for r in found if r.blocked} == want and len(found) == len(rows)


def test_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((300, 24))
    rows = []
    for i in range(900):
        noise = rng.standard_normal(24) * (0.0, 0.1, 0.25, 0.35)[i % 4]
        rows.append((i, [float(x) for x in (base[i % 300] + noise).astype(np.float32)], i % 3 if i % 50 else None))
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0] * 7, [1.0] * 7]
    rows += [(900 + i, v, 1) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(frame).collect()}
    parent, links = {i: i for i, _, _ in rows}, dict.fromkeys(found, 0)

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, x, a in rows[:900]:
        for j, y, b in rows[:i]:
            if a is not None and a == b and np.dot(x, y) / np.sqrt(np.dot(x, x) * np.dot(y, y)) >= 0.93:
                links[i], links[j] = links[i] + 1, links[j] + 1
                parent[max(top(i), top(j))] = min(top(i), top(j))
    links[906] = links[907] = 1
    parent[907] = 906
    assert len(found) == len(rows)
    total = sum(links.values())
    assert total > 200 and all(found[i].n_links <= n for i, n in links.items())
    assert sum(r.n_links for r in found.values()) >= 0.98 * total
    assert sum(found[i].component_id == top(i) for i in found) >= 0.98 * len(rows)
    assert embedding_dedup.near_vectors(frame.limit(0)).count() == 0


def test_extraction(spark, pages):
    found = {r.page_id: r for r in html_extract.extract(pages).collect()}
    assert found[1000001].text == found[1000002].text == ""
    page = """<html><head><title>T</title></head><body class="ad"><header>Top</header><div class="cookie-notice">We use</div>
      <main><header><h1>A &amp;\n b</h1></header><p>One&nbsp;<b>bold</b><br>line < 5 &lt;p&gt;<p>Two<script>var x = "</p>";</script><aside>Side</aside>
      <div id=comments>Reader</div><form><input value="a>b">Send</form><p>Three</main><footer>End</footer></body>"""
    assert html_extract.main_text(page, set()) == "A & b\nOne bold line < 5 <p>\nTwo\nThree"
    for r in pages.where("page_id < 1000000").collect():
        article = re.search(r"<article>(.*?)(</article>|\Z)", r.html, re.S)[1]
        import html
        parts = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", x)).split()) for x in re.split(r"</?(?:p|h1)>", article)]
        want = "\n".join(x for x in parts if x)
        assert found[r.page_id].text == want and found[r.page_id].n_chars == len(want)


def test_template_without_marked_articles(spark):
    """Invented pages of one site: links and a fixed line recur, the story differs."""
    rng = random.Random(6)
    rows = []
    for i in range(30):
        story = " ".join(rng.choice("abcdefgh") * 5 for _ in range(40))
        menu = "".join(f"<a href='/{k}'>{rng.choice('xyz') * 6}</a> " for k in range(5))
        rows.append((i, f"http://site/{i}", f"<body><div>{menu}</div><section>All rights reserved</section><div><p>{story}</p></div></body>", story))
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, story string").repartition(3)
    found = html_extract.extract(frame).join(frame.select("page_id", "story"), "page_id").collect()
    assert all(r.text == r.story for r in found)


def test_teasers_in_article_elements_do_not_hide_the_main_text(spark):
    """Invented pages of one site: some mark their story as an article, others only teasers; a few pages are copies."""
    rng = random.Random(7)

    def prose(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))

    rows = []
    for i in range(24):
        story, teasers = prose(8 if i == 0 else 60), "".join(f"<article><h2><a href='/{k}'>{prose(3)}</a></h2><p>{prose(6)}</p></article>" for k in range(3))
        rows.append((i, f"http://site/{i}", f"<body><div><p>{story}</p></div><section>{teasers}</section></body>", story))
    for i in range(24, 48):
        story = prose(60)
        rows.append((i, f"http://site/{i}", f"<body><article><p>{story}</p></article><div><span>{prose(5)}</span></div></body>", story))
    rows += [(i, f"http://copies/{i}", "<body><article><h1>Same title</h1><p>same</p><p>text</p></article></body>", "Same title\nsame\ntext") for i in range(48, 56)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, story string").repartition(3)
    found = html_extract.extract(frame).join(frame.select("page_id", "story"), "page_id").collect()
    assert len(found) == len(rows) and all(r.text == r.story for r in found)


STORY = "<p>Story one.</p><p>Story two.</p>"


@pytest.mark.parametrize("page, head", [
    (f'<form id="aspnetForm"><nav><a>Home</a></nav><div>{STORY}</div></form>', ""),
    (f"<form><div>{STORY}</div></form>", ""),
    (f"{STORY}<form><p>Write to us</p><label>Name</label></form>", ""),
    (f"<nav><ul><li><a>Home</a></ul><article><h1>T</h1>{STORY}</article>", "T\n"),
    (f"<nav><p>Menu</p></nav>{STORY}<footer><p>End", ""),
    (f'<article><div class="article-header"><h1>T</h1></div>{STORY}<div class="userComments"><p>Hi</p></div></article>', "T\n"),
    (f'<div id="siteHeader">Site</div><div class="post-header"><h1>T</h1></div>{STORY}', "T\n"),
])
def test_forms_menus_and_names_around_a_story(page, head):
    """Invented pages: wrapped in a form, with an unclosed menu, with names in several spellings."""
    assert html_extract.main_text(f"<html><body>{page}</body></html>", set()) == f"{head}Story one.\nStory two."


@pytest.mark.parametrize("piece", ["<script ", "<!", "<a ", '<a x="', "<!--", "</b>", "<title", "<div class="])
def test_long_broken_markup_takes_linear_time(piece):
    start = time.process_time()
    html_extract.blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 5


def test_subheadings_that_recur_stay_on_sites_of_any_size(spark):
    """Invented sites of 1 to 40 pages whose articles all have the same subheading."""
    rng = random.Random(8)
    rows = []
    for size in (1, 4, 10, 40):
        for i in range(size):
            first, second = (" ".join(rng.choice("abcdefgh") * 5 for _ in range(30)) for _ in range(2))
            page = f"<body><nav><a href='/'>Home</a></nav><article><h1>Title {size} {i}</h1><p>{first}</p><h2>Background</h2><p>{second}</p></article></body>"
            rows.append((size * 100 + i, f"http://site{size}/{i}", page, f"Title {size} {i}\n{first}\nBackground\n{second}"))
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, story string")
    found = html_extract.extract(frame).join(frame.select("page_id", "story"), "page_id").collect()
    assert len(found) == len(rows) and all(r.text == r.story for r in found)


def test_no_pages_give_no_texts(spark):
    assert html_extract.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
