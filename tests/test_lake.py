"""Table layout and incremental loads: compaction, clustering, resume, replay, reruns."""

from __future__ import annotations

import datetime as dt
import tempfile
import threading
from types import SimpleNamespace

from pyspark.sql import functions as F

from paddock.operators.tables import Lake
from paddock.plans import daily
from paddock.plans import silver as silver_jobs
from paddock.plans.inputs import CleanedOnce, FeedFolder
from paddock.sources.feeds import FEEDS
from paddock.streaming.ingest import Landing, replay_to_bronze, stream_to_bronze
from tests.compare import rows

UTC = dt.timezone.utc


def _lake(spark, label):
    return Lake(spark, tempfile.mkdtemp(prefix=f"paddock-{label}-"), namespace=f"t_{label}")


def _result_rows(spark, ids, stamp):
    data = [
        (i, 10, 20, 30, 1, 1, 1, "1", 1, 25.0, 50, "1:30:00.000", 5400000, 10, 1, "1:20.000", 200.0, 1, stamp)
        for i in ids
    ]
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEEDS["results"].schema.fields)
    return spark.createDataFrame(data, f"{ddl}, ingestion_date timestamp")


def test_compaction_keeps_rows_and_is_idempotent(spark):
    lake = _lake(spark, "compact")
    df = spark.range(0, 5000).withColumn("v", F.col("id") % 7)
    lake.overwrite(df.repartition(20), "gold", "t")
    before = rows(lake.read("gold", "t").toPandas(), ["id", "v"])
    files_before, _ = lake.file_stats("gold", "t")
    _, after = lake.compact("gold", "t", 1 << 30)
    assert after == 1 < files_before
    assert rows(lake.read("gold", "t").toPandas(), ["id", "v"]) == before
    assert lake.compact("gold", "t", 1 << 30) == (1, 1)


def test_clustering_gives_disjoint_file_ranges(spark):
    lake = _lake(spark, "cluster")
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 97 == 0, None).otherwise((F.col("id") * 7919) % 5000).alias("k"), F.col("id")
    )
    lake.overwrite(df.repartition(8), "gold", "t")
    lake.cluster("gold", "t", "k", 16 * 1024)
    per_file = (
        lake.read("gold", "t")
        .groupBy(F.col("_metadata.file_path").alias("f"))
        .agg(F.min("k").alias("lo"), F.max("k").alias("hi"), F.count("*").alias("n"), F.count_if(F.col("k").isNull()).alias("nulls"))
        .collect()
    )
    assert len(per_file) > 1
    assert sum(r["n"] for r in per_file) == 20000
    assert len([r for r in per_file if r["nulls"] > 0]) == 1
    ranges = sorted((r["lo"], r["hi"]) for r in per_file if r["lo"] is not None)
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_stream_resume_loads_only_new_files_and_replay_loses_nothing(spark):
    landing_dir = tempfile.mkdtemp(prefix="paddock-landing-")
    lake = _lake(spark, "stream")
    landing = Landing(landing_dir, "json")
    t1 = dt.datetime(2026, 1, 5, 6, 8, tzinfo=UTC)
    t2 = dt.datetime(2026, 1, 6, 6, 8, 0, 123456, tzinfo=UTC)
    opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    _result_rows(spark, [1, 2], t1).write.options(**opts).json(landing_dir, mode="append")
    stream_to_bronze(lake, FEEDS["results"], landing)
    assert lake.read("bronze", "results").count() == 2
    stream_to_bronze(lake, FEEDS["results"], landing)
    assert lake.read("bronze", "results").count() == 2
    _result_rows(spark, [3], t2).write.options(**opts).json(landing_dir, mode="append")
    stream_to_bronze(lake, FEEDS["results"], landing)
    table = lake.read("bronze", "results")
    assert table.count() == 3
    assert {r[0] for r in table.select("ingestion_date").collect()} == {t1.replace(tzinfo=None), t2.replace(tzinfo=None)}
    _result_rows(spark, [4], t2).write.options(**opts).json(landing_dir, mode="append")
    replay_to_bronze(lake, FEEDS["results"], landing)
    ids = sorted(r[0] for r in lake.read("bronze", "results").select("resultId").collect())
    assert ids == [1, 2, 3, 4]


def test_silver_rerun_same_day_appends_nothing(spark, odd):
    feeds = FeedFolder(spark, odd)
    lake = _lake(spark, "rerun")
    day = feeds.last_load_date("results")
    first = silver_jobs.load_silver_day(lake, feeds.bronze("results"), "results", day).count()
    second = silver_jobs.load_silver_day(lake, feeds.bronze("results"), "results", day).count()
    assert first == second == lake.read("silver", "results").count()


def _snapshot(lake, tables):
    out = {}
    for layer, name in tables:
        df = lake.read(layer, name)
        out[(layer, name)] = rows(df.toPandas(), df.columns)
    return out


def test_full_build_rerun_changes_no_table(spark, odd):
    from paddock.plans.daily import build_racing_lake
    from paddock.plans.gold import GOLD_TABLES

    lake = _lake(spark, "build")
    build_racing_lake(lake, odd)
    names = [("gold", t) for t in GOLD_TABLES] + [("silver", t) for t in silver_jobs.APPEND_FEEDS] + [
        ("silver", "driver_scd2"),
        ("silver", "constructor_scd2"),
    ]
    locations = {n: lake.location(*n) for n in names}
    before = _snapshot(lake, names)
    build_racing_lake(lake, odd)
    assert {n: lake.location(*n) for n in names} == locations
    assert _snapshot(lake, names) == before


def test_later_loads_are_cleaned_alone(spark, tmp_path):
    """Together with the earlier ones they give every row once; a row without a stamp is a later one."""
    day = dt.date(2026, 3, 1)
    early, late = (dt.datetime(2026, 3, d, 6, tzinfo=UTC) for d in (1, 2))
    loads = [_result_rows(spark, ids, stamp) for ids, stamp in (([1, 1, 2], early), ([2, 3, 3], late), ([4, 4], None))]
    loads[0].unionByName(loads[1]).unionByName(loads[2]).write.parquet(f"{tmp_path}/results.parquet")
    before = CleanedOnce(FeedFolder(spark, str(tmp_path), through=day), ("results",))
    after = FeedFolder(spark, str(tmp_path), after=day)
    assert sorted(r.result_id for r in after.silver("results").collect()) == [2, 3, 4]
    now = CleanedOnce(after, ("results",), earlier=before).silver("results")
    whole = FeedFolder(spark, str(tmp_path)).silver("results")
    assert now.count() == 5 and sorted(map(str, now.collect())) == sorted(map(str, whole.collect()))


def test_feeds_are_seeded_together(monkeypatch):
    """No feed is done before all others are under way."""
    under_way = threading.Barrier(len(FEEDS), timeout=20)
    lake = SimpleNamespace(append=lambda *_: under_way.wait())
    monkeypatch.setattr(daily.silver_jobs, "seed_silver", lambda *_: None)
    daily.seed_lake(lake, SimpleNamespace(bronze=lambda feed: feed))


def test_daily_run_rerun_for_same_date_changes_nothing(spark, odd):
    from paddock.plans.daily import daily_run, seed_lake

    feeds = FeedFolder(spark, odd)
    day = feeds.last_load_date("lap_times")
    lake = _lake(spark, "daily")
    seed_lake(lake, FeedFolder(spark, odd, through=day - dt.timedelta(days=1)))
    upto = FeedFolder(spark, odd, through=day)
    daily_run(lake, upto, day)
    names = [("silver", t) for t in silver_jobs.APPEND_FEEDS] + [("silver", "driver_scd2"), ("silver", "constructor_scd2"), ("gold", "driver_performance")]
    before = _snapshot(lake, names)
    gained = {r["table_name"]: r["rows_added"] for r in daily_run(lake, upto, day).collect()}
    assert set(gained.values()) == {0}
    assert _snapshot(lake, names) == before


def _bronze_rows(df, columns):
    return rows(df.select(*columns).toPandas(), columns)


def test_headerless_csv_binds_by_position(spark, odd):
    from paddock.plans.bronze import bronze_columns
    from paddock.plans.inputs import read_feed

    landing_dir = tempfile.mkdtemp(prefix="paddock-csv-")
    stamp = dt.datetime(2026, 4, 1, 6, 12, tzinfo=UTC)
    laps = read_feed(spark, odd, "lap_times").drop("ingestion_date")
    laps.write.mode("append").csv(landing_dir)
    lake = _lake(spark, "csvpos")
    stream_to_bronze(lake, FEEDS["lap_times"], Landing(landing_dir, "csv_positional"), as_of=F.lit(stamp))
    got = lake.read("bronze", "lap_times")
    cols = [c for c in bronze_columns("lap_times") if c not in ("ingestion_date", "_rescued_data")]
    blank = " AND ".join(f"`{c}` IS NULL" for c in laps.columns)
    want = laps.filter(f"NOT ({blank})")
    assert _bronze_rows(got, cols) == _bronze_rows(want, cols)
    assert {r[0] for r in got.select("ingestion_date").distinct().collect()} == {stamp.replace(tzinfo=None)}


def from_parquet_count(spark, odd):
    from paddock.plans.inputs import FeedFolder as Folder

    return Folder(spark, odd).bronze("pit_stops").count()


def test_multiline_json_pit_stops_match_the_parquet_landing(spark, odd):
    from paddock.plans.bronze import bronze_columns, parquet_landing
    from paddock.plans.inputs import read_feed

    # The pit-stop table written out as multi-line JSON: each file one array of objects.
    landing_dir = tempfile.mkdtemp(prefix="paddock-json-")
    pits = read_feed(spark, odd, "pit_stops")
    objects = pits.select(
        F.to_json(F.struct(*pits.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("o")
    )
    arrays = (
        objects.repartition(3)
        .groupBy(F.spark_partition_id().alias("p"))
        .agg(F.concat(F.lit("[\n"), F.array_join(F.collect_list("o"), ",\n"), F.lit("\n]")).alias("value"))
    )
    # One folder per array, so every file holds exactly one JSON document.
    arrays.select("p", "value").write.mode("append").partitionBy("p").text(landing_dir)
    from_json = _lake(spark, "jsonml")
    stream_to_bronze(from_json, FEEDS["pit_stops"], Landing(landing_dir, "json_multiline"))
    assert from_json.read("bronze", "pit_stops").count() == from_parquet_count(spark, odd)
    from_parquet = _lake(spark, "pq")
    stream_to_bronze(from_parquet, FEEDS["pit_stops"], parquet_landing(odd, "pit_stops"))
    cols = bronze_columns("pit_stops")
    assert _bronze_rows(from_json.read("bronze", "pit_stops"), cols) == _bronze_rows(
        from_parquet.read("bronze", "pit_stops"), cols
    )


def test_z_order_clustering_narrows_both_columns(spark):
    lake = _lake(spark, "zorder")
    df = spark.range(0, 40000).select((F.col("id") % 200).alias("a"), (F.col("id") * 7 % 200).alias("b"), "id")
    lake.overwrite(df.repartition(8), "gold", "t")
    before = rows(lake.read("gold", "t").toPandas(), ["a", "b", "id"])
    lake.cluster("gold", "t", ["a", "b"], 64 * 1024)
    assert rows(lake.read("gold", "t").toPandas(), ["a", "b", "id"]) == before
    spans = (
        lake.read("gold", "t")
        .groupBy(F.col("_metadata.file_path"))
        .agg((F.max("a") - F.min("a")).alias("sa"), (F.max("b") - F.min("b")).alias("sb"))
        .collect()
    )
    assert len(spans) > 2
    # Every file covers well under the full range in at least one column, most in both.
    assert all(min(r["sa"], r["sb"]) < 150 for r in spans)
    assert sum(r["sa"] + r["sb"] for r in spans) / len(spans) < 2 * 199


def test_json_rescue_keeps_unknown_fields_unfit_values_and_broken_records(spark):
    landing_dir = tempfile.mkdtemp(prefix="paddock-rescue-")
    # Made-up feed lines for the test: a clean row, a row with an unknown field and
    # an unfit grid value, a blank record and a line that is not JSON.
    lines = [
        '{"resultId": 1, "raceId": 10, "grid": 3, "points": 25.0, "ingestion_date": "2026-01-05T06:08:00Z"}',
        '{"resultId": 2, "raceId": 10, "grid": "x", "extra": 5, "ingestion_date": "2026-01-05T06:08:00Z"}',
        '{"ingestion_date": "2026-01-05T06:08:00Z"}',
        '{"resultId": 3, "raceId": ',
    ]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{landing_dir}/part")
    lake = _lake(spark, "rescue")
    stream_to_bronze(lake, FEEDS["results"], Landing(f"{landing_dir}/part", "json", rescue=True))
    got = {r["resultId"]: r for r in lake.read("bronze", "results").collect()}
    assert set(got) == {1, 2, None}
    assert got[1]["_rescued_data"] is None and got[1]["grid"] == 3
    assert got[2]["grid"] is None and got[2]["_rescued_data"] == '{"extra":"5","grid":"x"}'
    assert got[None]["_rescued_data"] == '{"_corrupt_record":"{\\"resultId\\": 3, \\"raceId\\": "}'


def test_multiline_json_rescue_reads_arrays_and_single_objects(spark):
    landing_dir = tempfile.mkdtemp(prefix="paddock-rescue-ml-")
    # Made-up pit-stop files for the test: one array of two stops, one bare object.
    files = [
        '[{"raceId": 1, "driverId": 2, "stop": 1, "duration": "23.5", "time": "14:00:00"},\n'
        ' {"raceId": 1, "driverId": 2, "stop": 2, "duration": "1:02.345", "time": "14:30:00"}]',
        '{"raceId": 1, "driverId": 3, "stop": 1, "duration": "20.1", "time": "bad", "pitLane": "A"}',
    ]
    lake = _lake(spark, "rescue_ml")
    stamp = dt.datetime(2026, 3, 1, 6, 10, tzinfo=UTC)
    for body in files:
        spark.createDataFrame([(body,)], "value string").coalesce(1).write.mode("append").text(landing_dir)
        stream_to_bronze(lake, FEEDS["pit_stops"], Landing(landing_dir, "json_multiline", rescue=True), as_of=F.lit(stamp))
    got = {(r["driverId"], r["stop"]): r for r in lake.read("bronze", "pit_stops").collect()}
    assert set(got) == {(2, 1), (2, 2), (3, 1)}
    assert got[(2, 1)]["duration"] == 23.5 and got[(2, 1)]["_rescued_data"] is None
    assert got[(2, 2)]["_rescued_data"] == '{"duration":"1:02.345"}'
    assert got[(3, 1)]["_rescued_data"] == '{"pitLane":"A","time":"bad"}'
