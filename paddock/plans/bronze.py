"""Bronze jobs: each feed's landed files streamed into its bronze table.

The feed folders used here land each feed as Parquet named after the feed;
the same jobs take JSON or CSV landings through ``Landing``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.tables import Lake
from paddock.plans.inputs import read_feed
from paddock.session import run_lake
from paddock.sources.feeds import FEEDS, RESCUED, STAMP, blank_record, conform
from paddock.streaming.ingest import Landing, replay_to_bronze, start_bronze_load, stream_to_bronze


def parquet_landing(data_dir: str, feed: str) -> Landing:
    """A feed landed as ``<feed>.parquet`` in ``data_dir``: one file, or a folder that gains files.

    Written as a pattern, which the file stream lists anew on every load and
    which fits a single file as well as a folder.
    """
    return Landing(f"{data_dir.rstrip('/')}/{feed}.parque[t]", "parquet")


def bronze_columns(feed: str) -> list[str]:
    cols = [*FEEDS[feed].columns, STAMP]
    if feed == "races":
        cols.append("timestamp")
    return [*cols, RESCUED]


def load_bronze(lake: Lake, data_dir: str, feed: str) -> DataFrame:
    stream_to_bronze(lake, FEEDS[feed], parquet_landing(data_dir, feed))
    return lake.read("bronze", feed).select(*bronze_columns(feed))


def _bronze_job(feed: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return load_bronze(run_lake(spark, f"bronze_{feed}"), data_dir, feed)

    job.__name__ = f"bronze_{feed}"
    job.__doc__ = f"Stream the landed {feed} feed into its bronze table and return the table."
    return job


bronze_drivers = _bronze_job("drivers")
bronze_constructors = _bronze_job("constructors")
bronze_circuits = _bronze_job("circuits")
bronze_races = _bronze_job("races")
bronze_results = _bronze_job("results")
bronze_pit_stops = _bronze_job("pit_stops")
bronze_lap_times = _bronze_job("lap_times")
bronze_qualifying = _bronze_job("qualifying")


def load_all_bronze(lake: Lake, data_dir: str) -> None:
    """Stream all eight feeds into bronze at once, one checkpoint each, each drained then stopped."""
    loads = [start_bronze_load(lake, FEEDS[feed], parquet_landing(data_dir, feed)) for feed in FEEDS]
    for load in loads:
        load.finish()


def bronze_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight feeds; per feed, rows the bronze table holds and blank records dropped."""
    lake = run_lake(spark, "bronze_all")
    load_all_bronze(lake, data_dir)
    parts = []
    for feed in FEEDS:
        loaded = lake.read("bronze", feed).agg(F.count("*").alias("rows_loaded"), F.lit(0).alias("blank_records"))
        blanks = conform(FEEDS[feed], read_feed(spark, data_dir, feed)).agg(
            F.lit(0).alias("rows_loaded"), F.count_if(blank_record(FEEDS[feed])).alias("blank_records")
        )
        parts += [loaded.withColumn("feed", F.lit(feed)), blanks.withColumn("feed", F.lit(feed))]
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("feed")
        .agg(F.sum("rows_loaded").cast("bigint").alias("rows_loaded"), F.sum("blank_records").cast("bigint").alias("blank_records"))
    )


def feed_replay_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lap times, then replay the feed from its first file into a table that replaces it."""
    lake = run_lake(spark, "lap_replay")
    landing = parquet_landing(data_dir, "lap_times")
    stream_to_bronze(lake, FEEDS["lap_times"], landing)
    replay_to_bronze(lake, FEEDS["lap_times"], landing)
    return lake.read("bronze", "lap_times").select(*bronze_columns("lap_times"))
