"""The racing lake end to end: feeds to bronze to silver to gold, and the daily run.

``build_racing_lake`` is the full job: every feed streamed into bronze, every
load not yet in silver cleaned and appended, the histories brought up
to date, the gold tables and views rebuilt, then the three summaries
compacted and clustered.  A load log in silver records which loads each
feed has had applied, and each gold table notes the state of that log it was
built from.  So a rerun with no new data changes no table, and a run that
stopped at any point is completed by the next one.

``daily_run`` is the scheduled job for one load date: that day's rows into
bronze and silver, that day's dimension loads merged into the histories,
and gold recomputed from everything loaded so far.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import marts
from paddock.operators.clean import on_load_date, silver_rows
from paddock.operators.tables import Lake
from paddock.plans import silver as silver_jobs
from paddock.plans.bronze import load_all_bronze, parquet_landing
from paddock.plans.gold import CLUSTER_KEYS, GOLD_TABLES, gold_frames, refresh_gold
from paddock.plans.inputs import FeedFolder
from paddock.session import at_once, run_lake
from paddock.sources.feeds import FEEDS, STAMP
from paddock.streaming.ingest import is_streamed, stream_to_bronze

LOAD_LOG = "load_log"


class LakeSilver:
    """Silver and bronze frames read from a lake's stored tables."""

    def __init__(self, lake: Lake):
        self.lake = lake

    def bronze(self, feed: str) -> DataFrame:
        return self.lake.read("bronze", feed)

    def silver(self, feed: str) -> DataFrame:
        return self.lake.read("silver", feed).select(*silver_jobs.silver_columns(feed))

    def race_lookup(self) -> DataFrame:
        return marts.race_lookup(self.silver("races"))


def _catch_up_feed(lake: Lake, feed: str, applied: DataFrame) -> list[tuple[int, int]]:
    """Clean and append one feed's bronze loads missing from the load log.

    A load is its stamp (in microseconds, free of time zones) and the rows
    bronze holds of it: one that gained rows since is applied again, and only
    its new rows are appended.
    """
    bronze = lake.read("bronze", feed)
    loads = bronze.groupBy(F.unix_micros(STAMP).alias("load_micros")).agg(F.count("*").alias("bronze_rows"))
    todo = sorted(tuple(r) for r in loads.join(applied, ["load_micros", "bronze_rows"], "left_anti").collect())
    if not todo:
        return []
    if feed in silver_jobs.HISTORIES:
        silver_jobs.rebuild_history(lake, LakeSilver(lake), feed)
        return todo
    # The missing loads are a short list: a stamp range the scan can push
    # down, then the exact stamps.
    stamps = [micros for micros, _ in todo]
    lo, hi = (F.timestamp_micros(F.lit(x)) for x in (stamps[0], stamps[-1]))
    in_todo = (F.col(STAMP) >= lo) & (F.col(STAMP) <= hi) & F.unix_micros(STAMP).isin(stamps)
    cols = silver_jobs.silver_columns(feed)
    rows = silver_rows(FEEDS[feed], bronze.filter(in_todo)).select(*cols)
    if lake.exists("silver", feed):
        # Rows of a load that has grown, or left by a run that stopped before logging its loads.  Only loads
        # that silver holds rows of are compared, again a short list.
        stored = lake.read("silver", feed).filter(in_todo).select(*cols)
        begun = [r[0] for r in stored.select(F.unix_micros(STAMP)).distinct().collect()]
        if begun:
            is_begun = F.coalesce(F.unix_micros(STAMP).isin(begun), F.lit(False))
            rows = rows.filter(~is_begun).unionByName(rows.filter(is_begun).exceptAll(stored))
    lake.append(rows, "silver", feed, silver_jobs.silver_partitioning(feed, partition_results=False))
    return todo


def catch_up_silver(lake: Lake, parallel: int = 8) -> dict[str, int]:
    """Apply every bronze load not yet in silver, for all feeds; returns loads applied per feed.

    Cleaning many loads at once equals cleaning them one by one, oldest
    first, because the load stamp is part of every compared row; the
    histories are rebuilt from every load, which equals merging them in
    order.  Feeds are independent, so their jobs are submitted from a few
    threads at once (one per feed).  The load log is written last, in one append; a run
    that stops before it is repaired by the next, which skips rows already
    stored for the loads it redoes.
    """
    log = lake.read("silver", LOAD_LOG) if lake.exists("silver", LOAD_LOG) else None

    def applied(feed: str) -> DataFrame:
        if log is None:
            return lake.spark.createDataFrame([], "load_micros bigint, bronze_rows bigint")
        return log.filter(F.col("feed") == feed).select("load_micros", "bronze_rows")

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        done = dict(zip(FEEDS, pool.map(lambda f: _catch_up_feed(lake, f, applied(f)), FEEDS)))
    entries = [(feed, *load) for feed, loads in done.items() for load in loads]
    if entries:
        lake.append(lake.spark.createDataFrame(entries, "feed string, load_micros bigint, bronze_rows bigint"), "silver", LOAD_LOG)
    return {feed: len(loads) for feed, loads in done.items()}


def build_silver(lake: Lake, data_dir: str) -> dict[str, int]:
    """Feeds to bronze to silver, histories included; returns loads applied per feed."""
    load_all_bronze(lake, data_dir)
    return catch_up_silver(lake)


def silver_state(lake: Lake) -> str:
    """Which loads silver holds, as their number and a hash that their order doesn't change."""
    log = lake.read("silver", LOAD_LOG)
    return "-".join(str(x) for x in log.agg(F.count("*"), F.sum(F.xxhash64(*log.columns).cast("decimal(38,0)"))).first())


def build_gold(lake: Lake, target_bytes: int = 128 * 1024 * 1024) -> list[str]:
    """Rebuild, compact and cluster each gold table that silver has moved on from; returns their names.

    A table notes the silver state it was built from only once it is finished,
    so one that a stopped run left old or half done is built again.
    """
    state = silver_state(lake)
    stale = [t for t in GOLD_TABLES if not lake.exists("gold", t) or lake.noted("gold", t, "built_from") != state]
    source = LakeSilver(lake)
    history = {"drivers": lake.read("silver", "driver_scd2"), "constructors": lake.read("silver", "constructor_scd2")}
    marts.enriched_results(source.silver("results"), history["drivers"], history["constructors"]).createOrReplaceTempView(
        f"{lake.namespace}_enriched_results"
    )
    marts.normalized_results(source.silver("results")).createOrReplaceTempView(f"{lake.namespace}_normalized_results")
    frames = gold_frames(source)

    def publish(name: str) -> None:
        lake.overwrite(frames[name](), "gold", name)
        if name in CLUSTER_KEYS:
            lake.compact("gold", name, target_bytes)
            lake.cluster("gold", name, CLUSTER_KEYS[name], target_bytes)
        lake.note("gold", name, "built_from", state)

    # The four tables are independent; their jobs share the cluster.
    with ThreadPoolExecutor(max_workers=len(GOLD_TABLES)) as pool:
        list(pool.map(publish, stale))
    return stale


def build_racing_lake(lake: Lake, data_dir: str, target_bytes: int = 128 * 1024 * 1024) -> None:
    """Feeds to bronze to silver to gold, then compaction and clustering of the summaries."""
    build_silver(lake, data_dir)
    build_gold(lake, target_bytes)


def racing_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole lake over a feed folder and return the stored driver performance."""
    lake = run_lake(spark, "racing")
    build_racing_lake(lake, data_dir)
    return lake.read("gold", "driver_performance").select(
        "driver_id", "season", "total_points", "wins", "podiums", "avg_position"
    )


# -- the daily run ------------------------------------------------------------------


def append_bronze_day(lake: Lake, feeds: FeedFolder, load_date: dt.date) -> None:
    """Bring each feed's rows stamped on ``load_date`` into bronze, skipping rows already there.

    A bronze table that streams fill takes the landed files it has not seen;
    any other has the day's rows appended.
    """
    def take(feed: str) -> None:
        if is_streamed(lake, FEEDS[feed]):
            stream_to_bronze(lake, FEEDS[feed], parquet_landing(feeds.data_dir, feed))
            return
        day = feeds.bronze(feed).filter(on_load_date(load_date))
        if lake.exists("bronze", feed):
            stored = lake.read("bronze", feed).filter(on_load_date(load_date)).select(*day.columns)
            day = day.exceptAll(stored)
        lake.append(day, "bronze", feed)

    at_once(take, FEEDS)


def seed_lake(lake: Lake, feeds: FeedFolder) -> None:
    """Bronze, silver and histories covering every load of ``feeds``, one pass per table."""
    at_once(lambda feed: lake.append(feeds.bronze(feed), "bronze", feed), FEEDS)
    silver_jobs.seed_silver(lake, feeds)


def daily_run(lake: Lake, feeds: FeedFolder, load_date: dt.date) -> DataFrame:
    """The scheduled run for one load date; returns rows each silver table gained."""
    append_bronze_day(lake, feeds, load_date)
    gained = silver_jobs.run_silver_day(lake, LakeSilver(lake), load_date)
    refresh_gold(lake, LakeSilver(lake))
    return gained


def daily_run_as_of(spark: SparkSession, data_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """Run the daily job for ``load_date`` (default: the latest load) after all earlier dates.

    Earlier dates are seeded in one pass each; the given date then runs as
    the daily job does.  Returns the stored driver performance.
    """
    feeds = FeedFolder(spark, data_dir)
    when = load_date or max((d for d in map(feeds.last_load_date, FEEDS) if d is not None), default=dt.date.today())
    lake = run_lake(spark, "daily")
    seed_lake(lake, FeedFolder(spark, data_dir, through=when - dt.timedelta(days=1)))
    daily_run(lake, FeedFolder(spark, data_dir, through=when), when)
    return lake.read("gold", "driver_performance").select(
        "driver_id", "season", "total_points", "wins", "podiums", "avg_position"
    )

