"""Feed tables read from a folder, and the silver frames derived from them.

A feed folder holds one Parquet table per feed, named after the feed
(``results.parquet`` and so on), each row carrying its load stamp in
``ingestion_date``.  The silver frames cover every load at once; see
``paddock.operators.clean`` for why that equals the daily loads combined.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import utc_day
from paddock.operators.clean import silver_from_feed, up_to_load_date
from paddock.operators.history import (
    CONSTRUCTOR_KEY,
    CONSTRUCTOR_TRACKED,
    DRIVER_KEY,
    DRIVER_TRACKED,
    history_from_loads,
)
from paddock.operators.marts import race_lookup
from paddock.session import stored
from paddock.sources.feeds import CONSTRUCTORS, DRIVERS, FEEDS, STAMP, bronze_to_silver_columns, conform, to_bronze


def feed_path(data_dir: str, feed: str) -> str:
    return f"{data_dir.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return spark.read.parquet(feed_path(data_dir, feed))


class FeedFolder:
    """Feed tables of one folder, optionally only the loads through or after a date.

    Rows without a load stamp come after every date.
    """

    def __init__(self, spark: SparkSession, data_dir: str, through: dt.date | None = None, after: dt.date | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.through = through
        self.after = after

    def raw(self, feed: str) -> DataFrame:
        df = read_feed(self.spark, self.data_dir, feed)
        if self.through is not None:
            df = df.filter(up_to_load_date(self.through))
        if self.after is not None:
            df = df.filter(~F.coalesce(up_to_load_date(self.after), F.lit(False)))
        return df

    def bronze(self, feed: str) -> DataFrame:
        return to_bronze(FEEDS[feed], conform(FEEDS[feed], self.raw(feed)))

    def silver(self, feed: str) -> DataFrame:
        return silver_from_feed(FEEDS[feed], self.raw(feed))

    def race_lookup(self) -> DataFrame:
        return race_lookup(self.silver("races"))

    def driver_history(self) -> DataFrame:
        rows = bronze_to_silver_columns(DRIVERS, self.bronze("drivers"))
        return history_from_loads(rows, DRIVER_KEY, DRIVER_TRACKED)

    def constructor_history(self) -> DataFrame:
        rows = bronze_to_silver_columns(CONSTRUCTORS, self.bronze("constructors"))
        return history_from_loads(rows, CONSTRUCTOR_KEY, CONSTRUCTOR_TRACKED)

    def load_dates(self, feed: str) -> list[dt.date]:
        """The UTC dates that hold a load of ``feed``, oldest first (one small aggregate)."""
        rows = self.raw(feed).select(utc_day(STAMP).alias("d")).distinct().orderBy("d").collect()
        return [r["d"] for r in rows]

    def last_load_date(self, feed: str) -> dt.date | None:
        row = self.raw(feed).agg(F.max(STAMP).alias("m")).select(utc_day("m")).first()
        return row[0] if row else None

    def last_stamp(self, feed: str) -> Column:
        """The latest load stamp as a literal, carried as microseconds so no time zone touches it."""
        return F.timestamp_micros(F.lit(self.raw(feed).agg(F.unix_micros(F.max(STAMP))).first()[0]).cast("bigint"))


class CleanedOnce:
    """Silver frames of ``feeds``, each cleaned and written once however many jobs then read it.

    With ``earlier`` the frames also hold the rows cleaned there, which must
    come from other loads.
    """

    def __init__(self, feeds: FeedFolder, names: tuple[str, ...], earlier: CleanedOnce | None = None):
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            self.frames = dict(zip(names, pool.map(lambda feed: stored(feeds.silver(feed), f"silver-{feed}"), names)))
        if earlier is not None:
            self.frames = {feed: earlier.silver(feed).unionByName(frame) for feed, frame in self.frames.items()}

    def silver(self, feed: str) -> DataFrame:
        return self.frames[feed]

    def race_lookup(self) -> DataFrame:
        return race_lookup(self.silver("races"))
