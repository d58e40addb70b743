"""Main text of web pages, with the site's template deduced from its pages.

Pages of one host share a template.  Its tokens (elements by their path, and
fixed texts) occur equally often on every page that has them, so each token
gets an occurrence vector over the host's pages, held as one number: the sum of
a hash of the page times the occurrences.  Tokens with equal vectors form a
class.  Classes that are large and frequent enough make the template, together
with the tokens nested in them.  What stays between template tokens are slots;
slots that hold mostly links, and fixed texts, are not part of an article.
Article and main elements are one more sign: where a page has text both inside
and outside of them, a slot stays if its side holds more of the text on the
site's pages with that slot, so elements that only hold teasers do not win.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import stored
from paddock.llm.url_filter import host_of

#: Comments, elements whose content is no markup, and tags with quoted attributes.  What is never closed ends with
#: the page, so each alternative that starts also matches and no part of a page is searched again and again.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|iframe|svg|textarea|title|object|canvas)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?>(?:[^>\"']|\"[^\"]*\"|'[^']*')*))(?:>|\Z)|<[!?][^>]*(?:>|\Z)|</?[a-z][^>]*(?:>|\Z)",
    re.S | re.I,
)
#: Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements, roles and names of classes or ids that mark what is not the article.
CHROME_TAGS = frozenset("nav footer aside form header head button select dialog menu".split())
CHROME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
CHROME_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert popup modal "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs sidebar aside widget footer header masthead comment comments disqus replies "
    "share sharing social related newsletter subscribe signup login search pagination pager".split())
ARTICLE_TAGS = frozenset(["article", "main"])
#: Names beside which "header" means the head of an article, not of the site.
ARTICLE_NAMES = frozenset("article post entry story".split())
HEAD_NAMES = frozenset(["header", "masthead"])
HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Elements before the article that some pages forget to close, and forms, which may wrap a whole page.
LEADING = frozenset("nav menu header form".split())
#: A form with one of these inside is a wrapper of the page.
PAGE_TAGS = frozenset("article main nav header footer h1".split())
#: Parts of a class or id: split at signs and where capitals start a word.
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: A class is part of the template from this many pages on, if it is on half of the host's pages.
LEAST_PAGES = 5


class _Lead:
    """An open element of ``LEADING``: from which block on its text belongs to the page after all, if any."""

    __slots__ = ("tag", "since", "paragraphs")

    def __init__(self, tag: str):
        self.tag, self.since, self.paragraphs = tag, None, False

    def meets(self, tag: str, block: int) -> None:
        """An element opens inside."""
        if self.tag == "form":
            self.paragraphs |= tag == "p"
            if tag in PAGE_TAGS:
                self.since = 0
        elif self.since is None and (tag == "p" or tag in ARTICLE_TAGS or tag == "h1" and self.tag != "header"):
            self.since = block

    def ends(self) -> None:
        """Its own end tag came, so all of its text was what the element says."""
        if self.tag != "form":
            self.since = None


def _named_chrome(tag: str, attributes: str, inside: bool) -> bool:
    """Whether role, class or id say that an element is not part of the article."""
    for kind, *value in NAMES.findall(attributes) if "=" in attributes else ():
        names = "".join(value)
        if kind.lower() == "role":
            if names.lower() in CHROME_ROLES:
                return True
        elif tag not in ("body", "html", *ARTICLE_TAGS):
            for name in names.split():
                parts = {part.lower() for part in NAME_PARTS.findall(name)}
                if parts & (CHROME_NAMES - HEAD_NAMES if inside or parts & ARTICLE_NAMES else CHROME_NAMES):
                    return True
    return False


def _key(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(parts).encode(), digest_size=8).digest(), "little", signed=True)


@lru_cache(1 << 16)
def _below(path: str, tag: str) -> str:
    """Key of an element's path, of one length however deep the element lies."""
    return str(_key(path, tag))


def blocks(page: str) -> list[tuple[str, str, bool, int]]:
    """Text blocks in page order: key of the element path, text, whether inside an article, characters in links.

    Blocks in menus, headers, footers and the like are left out.  A header
    inside an article belongs to it, and its headings share the path of the
    paragraphs beside them.  A menu or header without an end tag ends where a
    paragraph or an article starts.  A form counts as page, not as form, if it
    holds parts of a page, or paragraphs while nothing else on the page has text.
    """
    out: list[tuple[str, str, bool, int, tuple[_Lead, ...]]] = []
    # Open elements: tag, path, whether left out, leading elements around, whether inside an article.
    outside = ("", "", False, (), False)
    stack: list[tuple[str, str, bool, tuple[_Lead, ...], bool]] = []
    opened: dict[str, int] = defaultdict(int)
    _, path, chrome, leads, article = outside
    text: list[str] = []
    links, linked, at = 0, 0, 0

    def close() -> None:
        nonlocal linked
        if text:
            whole = " ".join("".join(text).split())
            if whole:
                out.append((path, whole, article, min(linked, len(whole)), leads))
            text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not chrome:
            piece = entities.unescape(piece) if "&" in piece else piece
            text.append(piece)
            linked += len(piece) * (links > 0)

    for m in TOKEN.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE and not (tag not in VOID and tag != "a" and m[4] and _named_chrome(tag, m[4], article)):
            if tag == "a":
                links = max(0, links + (-1 if m[2] else 1))
            elif tag == "br":
                add(" ")
            if not (m[2] and opened[tag]):
                continue
        close()
        if m[2]:
            while opened[tag]:
                last = stack.pop()
                opened[last[0]] -= 1
                if last[0] == tag:
                    if last[3] and last[3][-1].tag == tag:
                        last[3][-1].ends()
                    break
            links = 0
            _, path, chrome, leads, article = stack[-1] if stack else outside
        elif tag not in VOID and not m[4].endswith("/"):
            if tag in ("p", "li") and stack and stack[-1][0] == tag:  # these end the one before
                stack.pop()
                opened[tag] -= 1
                _, path, chrome, leads, article = stack[-1] if stack else outside
            for lead in leads:
                lead.meets(tag, len(out))
            article = article or tag in ARTICLE_TAGS
            if not chrome and not (article and tag == "header"):
                if _named_chrome(tag, m[4], article):
                    chrome = True
                elif tag in CHROME_TAGS:
                    chrome = tag not in LEADING or any(lead.tag == tag for lead in leads)
                    leads = leads if chrome else (*leads, _Lead(tag))
            path = _below(path, "p" if article and tag in HEADINGS else tag)
            stack.append((tag, path, chrome, leads, article))
            opened[tag] += 1
    add(page[at:])
    close()

    def kept() -> list[tuple[str, str, bool, int]]:
        return [block[:4] for i, block in enumerate(out) if all(lead.since is not None and i >= lead.since for lead in block[4])]

    found = kept()
    if not found:
        for lead in {lead for block in out for lead in block[4] if lead.paragraphs}:
            lead.since = 0
        found = kept()
    return found


def _slot(path: str, article: bool) -> int:
    return _key("slot", path, "article" if article else "")


def _summed(sums: dict, names: list[str]) -> pa.RecordBatch:
    """Rows of a host, further keys and sums."""
    columns = list(zip(*((*k, *v) for k, v in sums.items()))) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], names=names)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host, slot and token (the slot or a text in it): pages, occurrence vector and characters, summed over the batch."""
    for batch in batches:
        sums: dict = defaultdict(lambda: [0, 0, 0, 0])
        for key, host, page in zip(*(batch[c].to_pylist() for c in ("page_id", "host", "html"))):
            seen: dict = defaultdict(lambda: [0, 0, 0])
            for path, text, article, linked in blocks(page or ""):
                slot = _slot(path, article)
                for token in (slot, _key("text", path, text)):
                    seen[slot, token][0] += 1
                    seen[slot, token][1] += len(text)
                    seen[slot, token][2] += linked
            hashed = _key(str(key))
            for (slot, token), (n, size, linked) in seen.items():
                total = sums[host, slot, token]
                total[0] += 1
                total[1] = (total[1] + n * hashed) % (1 << 62)
                total[2] += size
                total[3] += linked
            sums[host, 0, 0][0] += 1
        yield _summed(sums, ["host", "slot", "token", "pages", "vector", "chars", "linked"])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Per host the tokens (``dropped``) of template slots full of links and of fixed texts."""
    sums = pages.select("page_id", host_of(F.col("url")).alias("host"), "html").mapInArrow(
        _tokens, "host string, slot long, token long, pages long, vector long, chars long, linked long")
    sums = sums.groupBy("host", "slot", "token").agg(
        F.sum("pages").alias("pages"), (F.sum(F.col("vector").cast("decimal(38,0)")) % (1 << 62)).cast("long").alias("vector"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    sums = stored(sums, "tokens")
    hosts = sums.where("token = 0").select("host", F.col("pages").alias("of"))
    # Copies of one page do not show what is template and what is article.
    varied = sums.where("token <> 0").join(hosts, "host").where(2 * F.col("pages") < F.col("of")).select("host").distinct()
    classes = sums.where("token <> 0").groupBy("host", "vector").agg(F.count("*").alias("n"), F.first("pages").alias("pages"))
    template = classes.join(hosts, "host").where((F.col("pages") >= LEAST_PAGES) & (2 * F.col("pages") >= F.col("of")) & (F.col("n") >= 2))
    # A fixed text has the same vector as the slot that holds it: both are in one class.
    found = sums.where("token <> 0").join(template.select("host", "vector"), ["host", "vector"]).join(varied, "host", "left_semi")
    texts = found.groupBy("host", "slot", "vector", "chars").agg(F.count("*").alias("n"), F.max(F.col("token") == F.col("slot")).alias("whole"))
    texts = texts.where("n > 1 and whole").select("host", F.col("slot").alias("token"))
    menus = sums.join(hosts, "host").where((F.col("token") != 0) & (F.col("pages") >= LEAST_PAGES) & (2 * F.col("pages") >= F.col("of")) & (2 * F.col("linked") > F.col("chars")))
    dropped = texts.union(menus.select("host", "token"))
    return dropped.groupBy("host").agg(F.collect_set("token").alias("dropped"))


def _article_blocks(page: str, dropped: set[int]) -> list[tuple[int, str, bool, int]]:
    """Slot, text, whether inside an article element, and characters outside links of the blocks that no template holds."""
    found = [(_slot(path, article), _key("text", path, text), text, article, len(text) - linked) for path, text, article, linked in blocks(page)]
    return [(slot, text, article, plain) for slot, token, text, article, plain in found if slot not in dropped and token not in dropped]


def _sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and slot: characters inside and outside article elements on pages that have both, and whether the slot is inside."""
    for batch in batches:
        sums: dict = defaultdict(lambda: [0, 0])
        for host, page, dropped in zip(*(batch[c].to_pylist() for c in ("host", "html", "dropped"))):
            found = _article_blocks(page or "", set(dropped or ()))
            if len({article for _, _, article, _ in found}) == 2:
                inside = sum(plain for _, _, article, plain in found if article)
                outside = sum(plain for _, _, article, plain in found if not article)
                for slot, article in {(slot, article) for slot, _, article, _ in found}:
                    sums[host, slot, int(article)][0] += inside
                    sums[host, slot, int(article)][1] += outside
        yield _summed(sums, ["host", "slot", "article", "inside", "outside"])


def minor_slots(pages: DataFrame) -> DataFrame:
    """Per host the slots (``minor``) whose side of the article elements holds less of the text.

    Needs host, html and dropped (the site's template).
    """
    sides = pages.select("host", "html", "dropped").mapInArrow(_sides, "host string, slot long, article long, inside long, outside long")
    sides = sides.groupBy("host", "slot", "article").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    return sides.where((F.col("article") == 1) != (F.col("inside") >= F.col("outside"))).groupBy("host").agg(F.collect_set("slot").alias("minor"))


def main_text(page: str, dropped: set[int], minor: set[int] = frozenset()) -> str:
    """The blocks that no template holds; where some are inside article elements and some are not, without minor slots."""
    found = _article_blocks(page, dropped)
    if len({article for _, _, article, _ in found}) == 2:
        found = [x for x in found if x[0] not in minor] or found
    return "\n".join(text for _, text, _, _ in found)


def extract(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text and n_chars (its code points).

    Needs page_id, url and html.  Blocks are joined by a newline, white space
    within one becomes single spaces.  A null or empty html gives an empty
    text; pages without a host share the host ''.
    """
    sited = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))

    def with_sites(table: DataFrame, of: DataFrame) -> DataFrame:
        return of.join(table.withColumnRenamed("host", "site"), F.col("host") == F.col("site"), "left").drop("site")

    sited = with_sites(stored(deduce_templates(pages), "site-templates"), sited)
    sited = with_sites(stored(minor_slots(sited), "minor-slots"), sited)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sites = zip(batch["html"], batch["dropped"].to_pylist(), batch["minor"].to_pylist())
            texts = [main_text(page.as_py() or "", set(dropped or ()), set(minor or ())) for page, dropped, minor in sites]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])
    return sited.select("page_id", "url", "html", "dropped", "minor").mapInArrow(rows, "page_id long, url string, text string, n_chars long")
