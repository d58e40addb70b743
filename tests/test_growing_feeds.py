"""Feeds that are folders of files: what lands after a build reaches every layer."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.operators.clean import bronze_from_feed
from paddock.operators.tables import Lake
from paddock.plans.daily import LakeSilver, build_racing_lake, daily_run
from paddock.plans.inputs import FeedFolder
from paddock.plans.silver import load_silver_day
from paddock.sources.feeds import FEEDS, STAMP

LAST = dt.date(2026, 12, 1)


def land(spark, source: str, folder, keep) -> None:
    """Add the rows that ``keep`` selects to each feed's folder of files."""
    for feed in FEEDS:
        spark.read.parquet(f"{source}/{feed}.parquet").filter(keep).write.mode("append").parquet(f"{folder}/{feed}.parquet")


def layers(lake: Lake) -> dict[str, list]:
    out = {f: sorted(map(str, LakeSilver(lake).silver(f).collect())) for f in ("results", "lap_times", "races")}
    for table in ("driver_performance", "constructor_standings"):
        columns = sorted(lake.read("gold", table).columns)
        rows = lake.read("gold", table).select(columns).collect()
        out[table] = sorted(str([round(x, 6) if isinstance(x, float) else x for x in r]) for r in rows)
    return out


@pytest.fixture(scope="module")
def whole(spark, sf0001, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("whole")), "grown_whole")
    build_racing_lake(lake, sf0001)
    return layers(lake)


def test_building_again_takes_in_new_files(spark, sf0001, tmp_path, whole):
    """The second half of the rows, which shares load stamps with the first, lands after the first build."""
    half = F.pmod(F.xxhash64(*["ingestion_date"]), F.lit(2)) == 0
    feeds, lake = tmp_path / "feeds", Lake(spark, str(tmp_path / "lake"), "grown_twice")
    land(spark, sf0001, feeds, half | (F.rand(3) < 0.5))
    stored = {f: spark.read.parquet(f"{feeds}/{f}.parquet") for f in FEEDS}
    rest = {f: spark.read.parquet(f"{sf0001}/{f}.parquet").exceptAll(stored[f]).collect() for f in FEEDS}
    build_racing_lake(lake, str(feeds))
    for f, rows in rest.items():
        spark.createDataFrame(rows, stored[f].schema).write.mode("append").parquet(f"{feeds}/{f}.parquet")
    build_racing_lake(lake, str(feeds))
    assert layers(lake) == whole


def test_daily_run_after_a_build(spark, sf0001, tmp_path, whole):
    last = FeedFolder(spark, sf0001).last_load_date("results")
    feeds, lake = tmp_path / "feeds", Lake(spark, str(tmp_path / "lake"), "grown_daily")
    early = F.col(STAMP) < F.lit(f"{last}").cast("timestamp")
    land(spark, sf0001, feeds, early)
    build_racing_lake(lake, str(feeds))
    land(spark, sf0001, feeds, ~early & (F.to_date(STAMP) == F.lit(last)))
    gained = {r.table_name: r.rows_added for r in daily_run(lake, FeedFolder(spark, str(feeds)), last).collect()}
    assert gained["results"] > 0
    assert layers(lake)["results"] == whole["results"]
    again = daily_run(lake, FeedFolder(spark, str(feeds)), last)
    assert again.agg(F.sum("rows_added")).first()[0] == 0


def test_a_day_with_many_races_is_written_by_several_tasks(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), "many_races")
    rows = spark.range(40).select(F.col("id").alias("resultId"), F.col("id").alias("raceId"), F.timestamp_seconds(F.lit(1767600000)).alias(STAMP))
    day = load_silver_day(lake, bronze_from_feed(FEEDS["results"], rows), "results", dt.date(2026, 1, 5))
    assert day.count() == 40
    writers = {p.name.split("-")[1] for p in tmp_path.rglob("race_id=*/*.parquet")}
    assert len(writers) > 1
