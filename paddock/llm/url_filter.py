"""Judge URLs by host and path rules, and the rest by a tree of path templates.

Under each host the tree generalises path segments that vary (ids, slugs) into
``*``.  A template learns from labelled URLs: its share of bad ones, smoothed
towards that of all hosts.  Sibling branches whose share does not differ from
their parent's by more than chance are merged into it.  URLs of templates with
a share above one half are blocked.  A template without a labelled URL is
allowed: labels come by the branch, so those of others say nothing about it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import lookup, stored

#: A place in the tree with more different segments than this is variable, but for those whose labels differ.
BRANCHES = 20
PRIOR = 4.0


def host_of(url: Column) -> Column:
    """After the first :// up to / ? # or the end, with A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """After the host up to ? # or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def rule_of(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of ``rules`` (host/path: verdict) that fits, else null.

    A rule holds for its host and all subdomains, where the path starts with the rule's.
    """
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, path_start = rule[: rule.index("/")], rule[rule.index("/") :]
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(path_start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _differs(bad, labelled, share):
    """Whether a share of bad URLs is more than two standard errors away from ``share``."""
    return F.abs(F.try_divide(bad, labelled) - share) > 2 * F.sqrt(F.try_divide(share * (1 - share), labelled))


def _templates(urls: DataFrame) -> tuple[DataFrame, int]:
    """``urls`` (host, path, bad) counted per host and path, with the template of each level in ``t0``..``tN``, and N.

    The tree is as deep as the deepest labelled path; ``deeper`` marks paths that go on below it.
    """
    counted = urls.groupBy("host", "path").agg(F.count("*").alias("n"), F.count("bad").alias("n_labelled"), F.sum("bad").alias("n_bad"))
    tree = counted.withColumn("parts", F.array_remove(F.split("path", "/"), "")).withColumn("t0", F.lit("/"))
    tree = stored(tree, "tree")
    levels = tree.where("n_labelled > 0").agg(F.max(F.size("parts"))).first()[0] or 0
    for level in range(1, levels + 1):
        above, part = f"t{level - 1}", F.get("parts", F.lit(level - 1))
        # Numbers, dates and names with digits vary by their form, others by how many there are.
        shape = F.when(part.rlike(r"\d"), "*").otherwise(part)
        tree = stored(tree.withColumn("shape", shape), "tree")
        kinds = tree.where("shape is not null").groupBy(F.col("host").alias("h"), F.col(above).alias("a"), F.col("shape").alias("s")).agg(
            F.sum("n_labelled").alias("k"), F.coalesce(F.sum("n_bad"), F.lit(0)).alias("bad"))
        kinds = stored(kinds, "kinds")
        wide = kinds.groupBy("h", "a").agg(F.count("*").alias("n_kinds"), F.try_divide(F.sum("bad"), F.sum("k")).alias("usual")).where(F.col("n_kinds") > BRANCHES)
        wide = lookup(stored(wide.drop("n_kinds"), "wide"))
        own = kinds.where(F.col("k") > PRIOR).join(wide, ["h", "a"]).where(_differs(F.col("bad"), F.col("k"), F.col("usual")))
        own = lookup(stored(own.select(F.col("h").alias("own_h"), F.col("a").alias("own_a"), "s"), "own"))
        tree = tree.join(wide.drop("usual"), (F.col("host") == F.col("h")) & (F.col(above) == F.col("a")), "left")
        tree = tree.join(own, (F.col("host") == F.col("own_h")) & (F.col(above) == F.col("own_a")) & (F.col("shape") == F.col("s")), "left")
        step = F.when(F.col("h").isNotNull() & F.col("s").isNull(), "*").otherwise(F.col("shape"))
        tree = tree.withColumn(f"t{level}", F.when(F.col("shape").isNotNull(), F.concat(above, step, F.lit("/")))).drop("h", "a", "s", "own_h", "own_a", "shape")
    return tree.withColumn("deeper", F.size("parts") > levels).drop("parts"), levels


def template_verdicts(urls: DataFrame) -> DataFrame:
    """Per (host, path) of ``urls``: its template, the smoothed share of bad URLs there and whether to block.

    ``urls`` has host, path and bad (1, 0 or null where unlabelled).  The share
    is null where the template has no labelled URL.
    """
    tree, levels = _templates(urls)
    tree = stored(tree, "templates")
    total = tree.agg(F.sum("n_labelled").alias("all_labelled"), F.sum("n_bad").alias("all_bad"))
    nodes = F.array(*[F.struct(F.lit(i).alias("level"), F.col(f"t{i}").alias("template")) for i in range(levels + 1)])
    deepest = reduce(lambda a, b: F.coalesce(b, a), [F.col(f"t{i}") for i in range(levels + 1)])
    counts = tree.select("host", "n_labelled", "n_bad", deepest.alias("template"), F.explode(nodes).alias("node")).where("node.template is not null")
    counts = counts.groupBy("host", "node.template").agg(
        F.sum("n_labelled").alias("k"), F.coalesce(F.sum("n_bad"), F.lit(0)).alias("bad"),
        F.sum(F.when(F.col("template") == F.col("node.template"), F.col("n_labelled")).otherwise(0)).alias("k_here"))
    counts = stored(counts, "nodes")
    found = tree.join(F.broadcast(total))  # one row
    # Down from the root: a branch keeps its parent's share unless its own differs by more than two standard errors.
    overall = (F.coalesce("all_bad", F.lit(0)) + 1) / (F.coalesce("all_labelled", F.lit(0)) + 2)
    found = found.withColumn("share", overall).withColumn("labelled", F.lit(0).cast("long"))
    for level in range(levels + 1):
        here = lookup(counts.select(F.col("host").alias("h"), F.col("template").alias("t"), "k", "bad", "k_here"))
        found = found.join(here, (F.col("host") == F.col("h")) & (F.col(f"t{level}") == F.col("t")), "left")
        differs = _differs(F.col("bad"), F.col("k"), F.col("share"))
        own = (F.col("bad") + PRIOR * overall) / (F.col("k") + PRIOR)
        found = found.withColumn("share", F.when((F.col("k") > 0) & differs, own).otherwise(F.col("share")))
        found = found.withColumn("labelled", F.coalesce("k_here", "labelled")).drop("h", "t", "k", "bad", "k_here")
    found = found.withColumn("share", F.when((F.col("labelled") > 0) & ~F.col("deeper"), F.col("share")))
    return found.select("host", "path", deepest.alias("template"), "share", F.coalesce(F.col("share") > 0.5, F.lit(False)).alias("blocked"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Per page: page_id, host, path, rule, template, share and verdict (allow or block).

    ``rules`` maps host/path to allow or block; the longest one that fits
    decides, and the URLs that rules decide are the labels of the template
    tree, which decides the others.  A null URL, or one without ://, has an
    empty host and path.  Repeated rows are judged alike.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = stored(parts.withColumn("rule", rule_of(rules, F.col("host"), F.col("path"))), "urls")
    ruled = F.coalesce(*[F.when(F.col("rule") == k, v) for k, v in rules.items()], F.lit(None).cast("string"))
    bad = F.when(ruled == "block", 1).when(ruled == "allow", 0)
    learned = template_verdicts(parts.select("host", "path", bad.alias("bad"))).withColumnRenamed("host", "h").withColumnRenamed("path", "p")
    return parts.join(learned, (F.col("host") == F.col("h")) & (F.col("path") == F.col("p")), "left").select(
        "page_id", "host", "path", "rule", F.coalesce(ruled, F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"), "template", "share")
