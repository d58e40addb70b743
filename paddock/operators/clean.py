"""Cleaning steps from bronze to silver.

A silver table holds each feed's non-blank rows in snake case, with rows that
are delivered equal in every column (the load stamp and columns that silver
drops included) kept once.  Because the
load stamp is part of a row, removing copies over many loads at once gives
exactly the union of removing them load by load, which lets a backfill or a
gold rebuild clean every load in one distributed pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import valid_coordinates
from paddock.sources.feeds import CIRCUITS, DRIVERS, RESCUED, STAMP, Feed, bronze_to_silver_columns, conform, to_bronze

UTC = dt.timezone.utc


def day_bounds(load_date: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """The UTC instants that open and close a load date."""
    start = dt.datetime(load_date.year, load_date.month, load_date.day, tzinfo=UTC)
    return start, start + dt.timedelta(days=1)


def on_load_date(load_date: dt.date, stamp: str = STAMP) -> Column:
    """Rows stamped on ``load_date`` in UTC, as a range the Parquet scan can push down."""
    lo, hi = day_bounds(load_date)
    return (F.col(stamp) >= F.lit(lo)) & (F.col(stamp) < F.lit(hi))


def up_to_load_date(load_date: dt.date, stamp: str = STAMP) -> Column:
    """Rows stamped on or before ``load_date`` in UTC."""
    _, hi = day_bounds(load_date)
    return F.col(stamp) < F.lit(hi)


def without_copies(rows: DataFrame) -> DataFrame:
    """Each distinct row once.

    Nearly all rows of the large feeds are distinct, so looking for copies
    before the shuffle would only fill memory and spill.  Their rows are
    brought together by race and driver first: neighbours stay neighbours,
    which compresses well.  Rows with neither are dealt by their whole content.
    """
    keys = [c for c in rows.columns if c in ("raceId", "driverId", "race_id", "driver_id")]
    if len(keys) < 2:
        return rows.dropDuplicates()
    spread = F.when(F.coalesce(*keys).isNull(), F.xxhash64(*rows.columns))
    return rows.withColumn("_spread", spread).repartition(*keys, "_spread").dropDuplicates().drop("_spread")


def silver_rows(feed: Feed, bronze: DataFrame) -> DataFrame:
    """Silver rows of a bronze frame: free of exact copies, reshaped and validated.

    Two deliveries that differ only in a column that silver drops are two rows.
    """
    df = bronze_to_silver_columns(feed, without_copies(bronze.drop(RESCUED)))
    if feed.name == CIRCUITS.name:
        df = df.filter(valid_coordinates("latitude", "longitude"))
    return df


def bronze_from_feed(feed: Feed, raw: DataFrame) -> DataFrame:
    """Bronze rows straight from a feed table, as the streaming load stores them."""
    return to_bronze(feed, conform(feed, raw))


def silver_from_feed(feed: Feed, raw: DataFrame) -> DataFrame:
    """Silver rows covering every load of a feed table."""
    return silver_rows(feed, bronze_from_feed(feed, raw))


def refined_drivers(bronze: DataFrame) -> DataFrame:
    """Driver rows flattened for the history merge, exact copies removed."""
    return bronze_to_silver_columns(DRIVERS, bronze).dropDuplicates()
