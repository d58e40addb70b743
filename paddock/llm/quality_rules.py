"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects documents whose measure exceeds a cutoff.  For every stratum
and rule, a fixed grid of cutoffs is tried on the labelled documents: a cutoff
is certified if the exact binomial test shows that it rejects at most
``risk / rules`` of the good documents.  The error probability is shared among
all tests (Bonferroni), so with probability ``1 - error`` every certified
cutoff holds in every stratum at once; the lowest certified one is used.  A
stratum with too few labels to certify any cutoff rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.common import let, lookup, stored, words

SYMBOLS = "#*$%&|<>"
#: Each rule's measure, all shares from 0 to 1; high is bad.
RULES = {
    "symbol_share": "least(1D, n_symbols / greatest(word_chars, 1))",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "long_word_share": "n_long_words / greatest(n_words, 1)",
}
GRID = 50


def _repeat_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    n = F.size(tokens)
    keys = F.when(n < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(
            F.slice(tokens, 1, F.greatest(n - 2, F.lit(1))),
            lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)),
        )
    )

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
        starts = let(placed, lambda s: F.sort_array(F.transform(
            F.filter(
                F.transform(s, lambda x, j: F.struct(
                    x["i"].alias("i"),
                    (F.get(s, j - 1)["k"].eqNullSafe(x["k"]) | F.get(s, j + 1)["k"].eqNullSafe(x["k"])).alias("twice"),
                )),
                lambda x: x["twice"],
            ),
            lambda x: x["i"],
        )))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(s, j + 1) - x, F.lit(3)))),
            F.lit(0), lambda total, x: total + x,
        ))

    return let(keys, lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(covered(k)))


def measure(docs: DataFrame) -> DataFrame:
    """Per document its id, stratum (lang) and counts over the whole text; a null text has none."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\f\r", "")) > 0)
    return docs.select(
        "doc_id", F.col("lang").alias("stratum"), words(F.col("text")).alias("tokens"), lines.alias("lines"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    ).select(
        "doc_id", "stratum", F.size("tokens").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("tokens")).cast("long").alias("n_repeat_words"),
        F.size(F.filter("tokens", lambda w: F.length(w) > 25)).cast("long").alias("n_long_words"),
    ).withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))


def _binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed in log space; 1 where k is above the mean."""
    odds = F.log(F.lit(p / (1 - p)))
    first = n * F.log1p(F.lit(-p))
    total = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1)))).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.alias("log"), F.exp(first).alias("sum")),
        lambda acc, i: let(acc["log"] + F.log((n - i + 1) / i) + odds, lambda x: F.struct(x.alias("log"), (acc["sum"] + F.exp(x)).alias("sum"))),
        lambda acc: acc["sum"],
    )
    return F.when(k > n * p, 1.0).otherwise(total)


def certify(measured: DataFrame, labels: DataFrame, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """The lowest certified cutoff per (stratum, rule), with its labelled counts.

    ``labels`` has doc_id and quality (1 good, 0 bad; null rows are ignored).
    Only documents that pass the base rules count.  A document labelled more
    than once counts as good if any of its labels says so.
    """
    good = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("q")).where("q = 1")
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.expr(sql).alias("value")) for name, sql in RULES.items()])
    seen = (
        measured.where("not base_failed").join(good.select("doc_id"), "doc_id")
        .select("stratum", F.explode(rules).alias("r"))
        .groupBy("stratum", "r.rule", F.ceil(F.col("r.value") * GRID).cast("int").alias("step")).count()
    )
    grid = seen.select("stratum", "rule").distinct().select("stratum", "rule", F.explode(F.sequence(F.lit(0), F.lit(GRID - 1))).alias("step"))
    all_steps = seen.unionByName(grid.withColumn("count", F.lit(0).cast("long"))).groupBy("stratum", "rule", "step").agg(F.sum("count").alias("n"))
    by_rule = Window.partitionBy("stratum", "rule")
    above = by_rule.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    tried = all_steps.select(
        "stratum", "rule", "step", F.sum("n").over(by_rule).alias("n_good"),
        F.coalesce(F.sum("n").over(above), F.lit(0)).cast("long").alias("n_rejected"),
    ).where(F.col("step") < GRID)
    tests = F.lit(GRID * len(RULES)) * F.greatest(F.lit(1), F.col("n_strata"))
    strata = seen.agg((F.count_distinct("stratum") + F.max(F.col("stratum").isNull().cast("int"))).alias("n_strata"))
    return (
        tried.join(F.broadcast(strata))  # one row
        .where(_binomial_cdf(F.col("n_rejected"), F.col("n_good"), risk / len(RULES)) <= error / tests)
        .groupBy("stratum", "rule").agg(F.min_by(F.struct("step", "n_rejected", "n_good"), "step").alias("b"))
        .select("stratum", "rule", (F.col("b.step") / GRID).alias("cutoff"), "b.n_rejected", "b.n_good")
    )


def judge(docs: DataFrame, labels: DataFrame, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """Measures of every document with base_failed, failed_rules and kept.

    Needs doc_id, text and lang; other columns are ignored.  Null and empty
    texts have no words and fail the base rules; a null lang is a stratum of
    its own.  Repeated rows are judged one by one.
    """
    measured = stored(measure(docs), "measures")
    cutoffs = certify(measured, labels, risk, error).groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    cutoffs = lookup(stored(cutoffs, "cutoffs").withColumnRenamed("stratum", "of"))
    failed = F.array_compact(F.array(*[F.when(F.expr(sql) > F.col("cutoffs")[name], name) for name, sql in RULES.items()]))
    return (
        measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
        .withColumn("failed_rules", F.coalesce(failed, F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("of", "cutoffs", "n_lines", "n_long_words")
    )
