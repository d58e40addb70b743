"""Dimension history (type-2) and keyed merges.

Two ways to keep a history are offered and give the same table:

* ``apply_history_load`` merges one load into a stored history, the daily job;
* ``history_from_loads`` replays every load at once with window functions,
  for backfills and full rebuilds.  A load changes a key exactly when its
  chosen row differs from the key's previous chosen row, because absent keys
  are untouched and a changed key's new row becomes current.  So versions
  start where ``lag`` differs, and end where the next version starts.

Per load, a key keeps the row whose tracked values sort first (ascending,
NULL first); ``min`` over a struct orders fields the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.feeds import STAMP

DRIVER_KEY = "driver_id"
DRIVER_TRACKED = ("driver_ref", "name", "dob", "nationality", "number")
CONSTRUCTOR_KEY = "constructor_id"
CONSTRUCTOR_TRACKED = ("constructor_ref", "name", "nationality")

HISTORY_FLAGS = ("is_current", "start_date", "end_date")


def _same(a: list[Column], b: list[Column]) -> Column:
    return reduce(lambda x, y: x & y, [x.eqNullSafe(y) for x, y in zip(a, b)])


def history_columns(key: str, tracked: tuple[str, ...]) -> list[str]:
    return [key, *tracked, STAMP, *HISTORY_FLAGS]


def chosen_per_load(rows: DataFrame, key: str, tracked: tuple[str, ...]) -> DataFrame:
    """One row per (key, load stamp): the row whose tracked values sort first."""
    picked = (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key, STAMP)
        .agg(F.min(F.struct(*tracked)).alias("_t"))
    )
    return picked.select(key, *[F.col(f"_t.{c}").alias(c) for c in tracked], STAMP)


def classify_loads(rows: DataFrame, key: str, tracked: tuple[str, ...]) -> DataFrame:
    """Each key's chosen row per load, marked ``new``, ``changed`` or ``unchanged``."""
    chosen = chosen_per_load(rows, key, tracked)
    w = Window.partitionBy(key).orderBy(STAMP)
    prev = [F.lag(c).over(w) for c in tracked]
    first = F.lag(STAMP).over(w).isNull()
    status = F.when(first, "new").when(_same(prev, [F.col(c) for c in tracked]), "unchanged").otherwise("changed")
    return chosen.withColumn("status", status)


def history_from_loads(rows: DataFrame, key: str, tracked: tuple[str, ...]) -> DataFrame:
    """The type-2 history after applying every load in ``rows``, oldest first."""
    versions = classify_loads(rows, key, tracked).filter(F.col("status") != "unchanged")
    w = Window.partitionBy(key).orderBy(STAMP)
    end = F.lead(STAMP).over(w)
    return versions.select(
        key,
        *tracked,
        STAMP,
        end.isNull().alias("is_current"),
        F.col(STAMP).alias("start_date"),
        end.alias("end_date"),
    )


def apply_history_load(history: DataFrame, load: DataFrame, key: str, tracked: tuple[str, ...]) -> DataFrame:
    """Merge one load into a stored history.

    A key with no current row gets one; a key whose current row differs is
    closed at the load stamp and gets a new current row; equal and absent
    keys are untouched.  ``load`` must hold a single load (one stamp); apply
    several loads one after another, oldest first.  A load no newer than a
    key's current row has been applied before and leaves that key alone, so
    any run of loads can be repeated.
    """
    chosen = chosen_per_load(load, key, tracked)
    current = history.filter(F.col("is_current")).select(
        key, *[F.col(c).alias(f"_h_{c}") for c in tracked], F.col("start_date").alias("_since"))
    joined = chosen.join(current, key, "left").filter(F.col("_since").isNull() | (F.col("_since") < F.col(STAMP)))
    has_current = F.col("_since").isNotNull()
    same = _same([F.col(f"_h_{c}") for c in tracked], [F.col(c) for c in tracked])
    changes = joined.filter(~has_current | ~same)
    new_rows = changes.select(
        key,
        *tracked,
        STAMP,
        F.lit(True).alias("is_current"),
        F.col(STAMP).alias("start_date"),
        F.lit(None).cast("timestamp").alias("end_date"),
    )
    closing = changes.filter(has_current).select(key, F.col(STAMP).alias("_close_at"))
    kept = history.join(closing, key, "left").select(
        key,
        *tracked,
        STAMP,
        (F.col("is_current") & F.col("_close_at").isNull()).alias("is_current"),
        "start_date",
        F.when(F.col("is_current") & F.col("_close_at").isNotNull(), F.col("_close_at"))
        .otherwise(F.col("end_date"))
        .alias("end_date"),
    )
    return kept.unionByName(new_rows)


def valid_at(history: DataFrame, as_of: Column) -> DataFrame:
    """Versions valid at ``as_of``: started on or before it and not yet ended."""
    return history.filter(
        (F.col("start_date") <= as_of) & (F.col("end_date").isNull() | (as_of < F.col("end_date")))
    )


def changes_per_load(rows: DataFrame, stamps: DataFrame, key: str, tracked: tuple[str, ...]) -> DataFrame:
    """Per load stamp: keys added, changed and left unchanged by that load.

    ``stamps`` lists every load stamp, so loads of only blank records still
    appear, with zeros.
    """
    counts = (
        classify_loads(rows, key, tracked)
        .groupBy(STAMP)
        .agg(
            F.count_if(F.col("status") == "new").alias("new_keys"),
            F.count_if(F.col("status") == "changed").alias("changed_keys"),
            F.count_if(F.col("status") == "unchanged").alias("unchanged_keys"),
        )
    )
    out = stamps.select(STAMP).distinct().join(counts, STAMP, "left")
    return out.select(
        STAMP,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("new_keys", "changed_keys", "unchanged_keys")],
    )


def literal_merge_from_loads(rows: DataFrame, key: str, tracked: tuple[str, ...]) -> DataFrame:
    """Replay the plain update-or-insert merge over every load, oldest first.

    In that merge a key with current rows has them closed at the load stamp
    and gets no successor; a key with none has every distinct source row
    inserted as current.  So a key's odd appearances insert and its even
    appearances close, which a window over its load stamps expresses.
    """
    src = rows.filter(F.col(key).isNotNull()).select(key, *tracked, STAMP).dropDuplicates()
    loads = src.select(key, STAMP).distinct()
    w = Window.partitionBy(key).orderBy(STAMP)
    loads = loads.select(
        key,
        STAMP,
        F.row_number().over(w).alias("_n"),
        F.lead(STAMP).over(w).alias("_next"),
    )
    inserting = loads.filter(F.col("_n") % 2 == 1)
    return src.join(inserting, [key, STAMP]).select(
        key,
        *tracked,
        STAMP,
        F.col("_next").isNull().alias("is_current"),
        F.col(STAMP).alias("start_date"),
        F.col("_next").alias("end_date"),
    )


def literal_merge_load(history: DataFrame, load: DataFrame, key: str, tracked: tuple[str, ...]) -> DataFrame:
    """One step of the plain merge: close matched current rows, insert unmatched rows."""
    src = load.filter(F.col(key).isNotNull()).select(key, *tracked, STAMP).dropDuplicates()
    stamp = src.groupBy(key).agg(F.max(STAMP).alias("_at"))
    current_keys = history.filter(F.col("is_current")).select(key).distinct()
    matched = stamp.join(current_keys, key, "left_semi")
    kept = history.join(matched, key, "left").select(
        key,
        *tracked,
        STAMP,
        (F.col("is_current") & F.col("_at").isNull()).alias("is_current"),
        "start_date",
        F.when(F.col("is_current") & F.col("_at").isNotNull(), F.col("_at")).otherwise(F.col("end_date")).alias("end_date"),
    )
    inserted = src.join(current_keys, key, "left_anti").select(
        key,
        *tracked,
        STAMP,
        F.lit(True).alias("is_current"),
        F.col(STAMP).alias("start_date"),
        F.lit(None).cast("timestamp").alias("end_date"),
    )
    return kept.unionByName(inserted)


def latest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key: its row from the latest load that carried it.

    Ties within that load go to the row that sorts first over its columns in
    order (ascending, NULL first).  One aggregation with partial
    (map-side) combining, so a key repeated in many loads never gathers its
    rows in one task before being reduced.
    """
    others = [c for c in rows.columns if c != key]
    order = F.struct((-F.unix_micros(F.col(STAMP))).alias("_rank"), *[F.col(c) for c in others if c != STAMP])
    best = (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(order.alias("_o"), F.col(STAMP).alias("_s"))).alias("_b"))
    )
    return best.select(
        key,
        *[F.col(f"_b._s").alias(c) if c == STAMP else F.col(f"_b._o.{c}").alias(c) for c in others],
    ).select(*rows.columns)


def upsert_load(table: DataFrame, load: DataFrame, key: str) -> DataFrame:
    """Merge one load into a keyed table: present keys take the load's row, new keys are added."""
    incoming = latest_per_key(load, key)
    kept = table.join(incoming.select(key), key, "left_anti")
    return kept.unionByName(incoming)


def merge_rows(
    table: DataFrame, load: DataFrame, key: list[str], changed: str, update: dict[str, str], insert: dict[str, str]
) -> DataFrame:
    """Merge ``load`` (s) into ``table`` (t): matched rows that ``changed`` are updated, others inserted.

    ``changed`` and the values of ``update`` and ``insert`` (column -> value)
    are SQL expressions over ``t`` and ``s``.  Columns left out of ``update``
    keep their value, those left out of ``insert`` are NULL.  A NULL key
    matches nothing.  Raises ValueError if several load rows match one row of
    the table, since either could win.
    """
    repeated = load.groupBy(*key).count().filter("count > 1")
    if not table.join(repeated, key, "left_semi").isEmpty():
        raise ValueError(f"several rows of the load match one row of the table by {', '.join(key)}")
    t, s = (df.withColumn("_in", F.lit(True)).alias(name) for df, name in ((table, "t"), (load, "s")))
    joined = t.join(s, reduce(lambda a, b: a & b, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in key]), "full_outer")
    hit = F.col("s._in").isNotNull() & F.expr(changed)
    return joined.select(*[
        F.when(F.col("t._in").isNull(), F.expr(insert.get(f.name, "NULL")).cast(f.dataType))
        .when(hit, F.expr(update.get(f.name, f"t.{f.name}")).cast(f.dataType))
        .otherwise(F.col(f"t.{f.name}")).alias(f.name)
        for f in table.schema.fields
    ])
