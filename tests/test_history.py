"""Dimension history and keyed merges: the one-pass rebuilds equal load-by-load merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.corrections import correct_entries, entries_from_loads
from paddock.operators.history import (
    CONSTRUCTOR_KEY,
    CONSTRUCTOR_TRACKED,
    DRIVER_KEY,
    DRIVER_TRACKED,
    apply_history_load,
    history_columns,
    history_from_loads,
    latest_per_key,
    literal_merge_from_loads,
    literal_merge_load,
    merge_rows,
    upsert_load,
)
from paddock.plans.inputs import FeedFolder
from paddock.sources.feeds import CONSTRUCTORS, DRIVERS, FEEDS, STAMP, bronze_to_silver_columns
from tests.compare import rows

UTC = dt.timezone.utc
T1, T2, T3 = (dt.datetime(2026, 1, d, 6, tzinfo=UTC) for d in (5, 6, 7))
SCHEMA = "constructor_id long, constructor_ref string, name string, nationality string, ingestion_date timestamp"


def _empty_history(spark, key, tracked, like):
    cols = history_columns(key, tracked)
    base = like.limit(0).select(key, *tracked, STAMP)
    return base.select(
        *base.columns,
        F.lit(True).alias("is_current"),
        F.col(STAMP).alias("start_date"),
        F.col(STAMP).alias("end_date"),
    ).select(*cols)


def _sequential(spark, rows_df, key, tracked, step):
    history = _empty_history(spark, key, tracked, rows_df)
    stamps = [r[0] for r in rows_df.select(STAMP).distinct().orderBy(STAMP).collect()]
    for stamp in stamps:
        history = step(history, rows_df.filter(F.col(STAMP) == F.lit(stamp)), key, tracked)
        history = spark.createDataFrame(history.collect(), history.schema)
    return history


def test_value_a_a_b_gives_two_versions(spark):
    df = spark.createDataFrame(
        [(1, "x", "A", "N", T1), (1, "x", "A", "N", T2), (1, "x", "B", "N", T3)], SCHEMA
    )
    got = sorted(history_from_loads(df, CONSTRUCTOR_KEY, CONSTRUCTOR_TRACKED).collect(), key=lambda r: r["start_date"])
    assert [(r["name"], r["start_date"], r["end_date"], r["is_current"]) for r in got] == [
        ("A", T1.replace(tzinfo=None), T3.replace(tzinfo=None), False),
        ("B", T3.replace(tzinfo=None), None, True),
    ]


def test_literal_merge_closes_without_successor(spark):
    df = spark.createDataFrame([(1, "x", "A", "N", T1), (1, "x", "A", "N", T2), (1, "x", "A", "N", T3)], SCHEMA)
    got = sorted(literal_merge_from_loads(df, CONSTRUCTOR_KEY, CONSTRUCTOR_TRACKED).collect(), key=lambda r: r["start_date"])
    # t1 inserts, t2 closes with no successor, t3 inserts again.
    assert [(r["start_date"], r["end_date"], r["is_current"]) for r in got] == [
        (T1.replace(tzinfo=None), T2.replace(tzinfo=None), False),
        (T3.replace(tzinfo=None), None, True),
    ]


def test_ties_within_a_load_pick_first_sorted_row(spark):
    df = spark.createDataFrame([(1, "x", "B", "N", T1), (1, "x", None, "N", T1), (1, "x", "A", "N", T1)], SCHEMA)
    got = history_from_loads(df, CONSTRUCTOR_KEY, CONSTRUCTOR_TRACKED).collect()
    assert len(got) == 1 and got[0]["name"] is None


def _history_laws(history, key):
    per_key = history.groupBy(key).agg(F.count_if("is_current").alias("c"))
    assert per_key.filter("c > 1").count() == 0
    w = Window.partitionBy(key).orderBy("start_date")
    overlap = history.withColumn("next", F.lead("start_date").over(w)).filter(
        F.col("next").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") > F.col("next")))
    )
    assert overlap.count() == 0


def test_driver_history_rebuild_equals_merging_load_by_load(spark, odd):
    feeds = FeedFolder(spark, odd)
    rows_df = bronze_to_silver_columns(DRIVERS, feeds.bronze("drivers")).filter(F.col(DRIVER_KEY).isNotNull())
    bulk = history_from_loads(rows_df, DRIVER_KEY, DRIVER_TRACKED).select(*history_columns(DRIVER_KEY, DRIVER_TRACKED))
    seq = _sequential(spark, rows_df, DRIVER_KEY, DRIVER_TRACKED, apply_history_load)
    cols = bulk.columns
    assert rows(bulk.toPandas(), cols) == rows(seq.select(*cols).toPandas(), cols)
    _history_laws(bulk, DRIVER_KEY)
    # Every distinct non-NULL id appears, and keys only ever start once as new.
    assert bulk.select(DRIVER_KEY).distinct().count() == rows_df.select(DRIVER_KEY).distinct().count()


def test_constructor_history_rebuild_equals_merging_load_by_load(spark, odd):
    feeds = FeedFolder(spark, odd)
    rows_df = bronze_to_silver_columns(CONSTRUCTORS, feeds.bronze("constructors")).filter(F.col(CONSTRUCTOR_KEY).isNotNull())
    bulk = history_from_loads(rows_df, CONSTRUCTOR_KEY, CONSTRUCTOR_TRACKED).select(
        *history_columns(CONSTRUCTOR_KEY, CONSTRUCTOR_TRACKED)
    )
    seq = _sequential(spark, rows_df, CONSTRUCTOR_KEY, CONSTRUCTOR_TRACKED, apply_history_load)
    cols = bulk.columns
    assert rows(bulk.toPandas(), cols) == rows(seq.select(*cols).toPandas(), cols)
    _history_laws(bulk, CONSTRUCTOR_KEY)


def test_literal_merge_replay_equals_load_by_load(spark, odd):
    feeds = FeedFolder(spark, odd)
    rows_df = bronze_to_silver_columns(DRIVERS, feeds.bronze("drivers")).dropDuplicates()
    bulk = literal_merge_from_loads(rows_df, DRIVER_KEY, DRIVER_TRACKED)
    seq = _sequential(spark, rows_df.filter(F.col(DRIVER_KEY).isNotNull()), DRIVER_KEY, DRIVER_TRACKED, literal_merge_load)
    cols = bulk.columns
    assert rows(bulk.toPandas(), cols) == rows(seq.select(*cols).toPandas(), cols)


def test_upsert_latest_equals_merging_load_by_load(spark, odd):
    feeds = FeedFolder(spark, odd)
    rows_df = bronze_to_silver_columns(FEEDS["results"], feeds.bronze("results"))
    bulk = latest_per_key(rows_df, "result_id")
    table = latest_per_key(rows_df.limit(0), "result_id")
    stamps = [r[0] for r in rows_df.select(STAMP).distinct().orderBy(STAMP).collect()]
    for stamp in stamps:
        table = upsert_load(table, rows_df.filter(F.col(STAMP) == F.lit(stamp)), "result_id")
        table = spark.createDataFrame(table.collect(), table.schema)
    cols = bulk.columns
    assert rows(bulk.toPandas(), cols) == rows(table.toPandas(), cols)
    assert bulk.count() == rows_df.filter(F.col("result_id").isNotNull()).select("result_id").distinct().count()


def test_as_of_after_last_load_gives_current_rows(spark, odd):
    from paddock.plans import silver as silver_jobs

    feeds = FeedFolder(spark, odd)
    history = feeds.driver_history()
    current = history.filter("is_current").select("driver_id", "driver_ref", "name", "dob", "nationality", "number", "start_date")
    later = dt.datetime(2030, 1, 1, tzinfo=UTC)
    as_of = silver_jobs.driver_history_as_of(spark, odd, later)
    cols = as_of.columns
    assert rows(as_of.toPandas(), cols) == rows(current.toPandas(), cols)
    before_any = silver_jobs.driver_history_as_of(spark, odd, dt.datetime(2020, 1, 1, tzinfo=UTC))
    assert before_any.count() == 0
    # One row per driver at any moment.
    mid = silver_jobs.driver_history_as_of(spark, odd, dt.datetime(2026, 6, 1, tzinfo=UTC))
    assert mid.count() == mid.select("driver_id").distinct().count()


def test_random_loads_rebuild_equals_load_by_load(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    names = st.sampled_from(["A", "B", "b", "B ", None])
    row = st.tuples(st.integers(1, 4), names, names)
    loads = st.lists(st.lists(row, min_size=0, max_size=6), min_size=1, max_size=5)

    @settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
    @given(loads)
    def check(batches):
        data = []
        for day, batch in enumerate(batches):
            stamp = dt.datetime(2026, 1, 5 + day, 6, tzinfo=UTC)
            data += [(k, "ref", name, nat, stamp) for k, name, nat in batch]
        df = spark.createDataFrame(data, SCHEMA) if data else spark.createDataFrame([], SCHEMA)
        bulk = history_from_loads(df, CONSTRUCTOR_KEY, CONSTRUCTOR_TRACKED).select(
            *history_columns(CONSTRUCTOR_KEY, CONSTRUCTOR_TRACKED)
        )
        seq = _sequential(spark, df, CONSTRUCTOR_KEY, CONSTRUCTOR_TRACKED, apply_history_load)
        cols = bulk.columns
        assert rows(bulk.toPandas(), cols) == rows(seq.select(*cols).toPandas(), cols)
        _history_laws(bulk, CONSTRUCTOR_KEY)

    check()


def test_qualifying_corrections_load_by_load_equal_one_replay(spark, odd):
    qualifying = bronze_to_silver_columns(FEEDS["qualifying"], FeedFolder(spark, odd).bronze("qualifying"))
    stamps = [r[0] for r in qualifying.select(F.unix_micros(STAMP)).distinct().orderBy(F.unix_micros(STAMP)).limit(6).collect()]
    loads = [qualifying.filter(F.unix_micros(STAMP) == s) for s in stamps]
    table = entries_from_loads(loads[0])
    for load in loads[1:]:
        table = spark.createDataFrame(correct_entries(table, load).collect(), table.schema)
    again = correct_entries(table, loads[-1])
    want = entries_from_loads(qualifying.filter(F.unix_micros(STAMP) <= stamps[-1]))
    assert sorted(map(str, table.collect())) == sorted(map(str, want.collect())) == sorted(map(str, again.collect()))


def test_merge_refuses_two_rows_for_one_match(spark):
    table = spark.createDataFrame([(1, "a"), (None, "b")], "k int, v string")
    load = spark.createDataFrame([(1, "c"), (1, "d")], "k int, v string")
    with pytest.raises(ValueError):
        merge_rows(table, load, ["k"], "true", {"v": "s.v"}, {"k": "s.k", "v": "s.v"})
    new = spark.createDataFrame([(2, "c"), (2, "d"), (None, "e"), (1, "f")], "k int, v string")
    merged = merge_rows(table, new, ["k"], "s.v > t.v", {"v": "s.v"}, {"k": "s.k"})
    assert sorted(map(str, map(tuple, merged.collect()))) == ["(1, 'f')", "(2, None)", "(2, None)", "(None, 'b')", "(None, None)"]
