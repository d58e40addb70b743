"""Silver jobs: one load date of a feed cleaned and appended, and the histories.

A daily load takes the bronze rows stamped on the load date (a range on the
stamp that the Parquet scan pushes down), cleans them, and appends only the
rows not already stored for that date, so a rerun appends nothing.  The
dimension histories take one load at a time in the daily job and every load
at once in a rebuild; both give the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.functions.columns import bad_coordinate, utc_day
from paddock.operators.clean import on_load_date, refined_drivers, silver_rows
from paddock.operators.corrections import correct_entries, entries_from_loads
from paddock.operators.history import (
    CONSTRUCTOR_KEY,
    CONSTRUCTOR_TRACKED,
    DRIVER_KEY,
    DRIVER_TRACKED,
    apply_history_load,
    changes_per_load,
    history_columns,
    history_from_loads,
    latest_per_key,
    literal_merge_from_loads,
    upsert_load,
    valid_at,
)
from paddock.operators.tables import Lake
from paddock.plans.inputs import FeedFolder
from paddock.session import at_once, run_lake, stored
from paddock.sources.feeds import CONSTRUCTORS, DRIVERS, FEEDS, STAMP, bronze_to_silver_columns

APPEND_FEEDS = ("circuits", "races", "results", "pit_stops", "lap_times", "qualifying")
HISTORIES = {
    "drivers": ("driver_scd2", DRIVER_KEY, DRIVER_TRACKED),
    "constructors": ("constructor_scd2", CONSTRUCTOR_KEY, CONSTRUCTOR_TRACKED),
}
HISTORY_DDL = {
    "driver_scd2": (
        "driver_id BIGINT, driver_ref STRING, name STRING, dob STRING, nationality STRING, number BIGINT, "
        "ingestion_date TIMESTAMP, is_current BOOLEAN, start_date TIMESTAMP, end_date TIMESTAMP"
    ),
    "constructor_scd2": (
        "constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING, "
        "ingestion_date TIMESTAMP, is_current BOOLEAN, start_date TIMESTAMP, end_date TIMESTAMP"
    ),
}


def silver_columns(feed: str) -> list[str]:
    """Silver column order of a feed, as its daily load writes it."""
    spec = FEEDS[feed]
    cols = [c for c in spec.columns if c not in spec.silver_drop]
    cols = [spec.silver_rename.get(c, c) for c in cols] + [STAMP]
    if spec.silver_order:
        cols = list(spec.silver_order)
    return cols


def load_silver_day(
    lake: Lake,
    bronze: DataFrame,
    feed: str,
    load_date: dt.date,
    partition: bool = True,
    date_is_new: bool = False,
) -> DataFrame:
    """Append one load date of a feed to its silver table; return its rows for that date.

    Rows already stored for that date are skipped (a null-safe difference,
    row by row, against the stored rows of the same date only, which the scan
    prunes by stamp), so rerunning a date appends nothing.  A caller that
    knows the date holds no stored rows (a backfill of missed dates) passes
    ``date_is_new`` to skip that check.
    """
    spec = FEEDS[feed]
    parts = spec.silver_partition if partition else ()
    cols = silver_columns(feed)
    day = silver_rows(spec, bronze.filter(on_load_date(load_date))).select(*cols)
    if lake.exists("silver", feed) and not date_is_new:
        stored = lake.read("silver", feed).filter(on_load_date(load_date)).select(*cols)
        day = day.exceptAll(stored)
    lake.append(day, "silver", feed, parts, small=True)
    return lake.read("silver", feed).filter(on_load_date(load_date)).select(*cols)


def _silver_day_job(feed: str):
    def job(spark: SparkSession, data_dir: str, load_date: dt.date | None = None) -> DataFrame:
        feeds = FeedFolder(spark, data_dir)
        when = load_date or feeds.last_load_date(feed) or dt.date.today()
        lake = run_lake(spark, f"silver_{feed}")
        return load_silver_day(lake, feeds.bronze(feed), feed, when)

    job.__name__ = f"silver_{feed}"
    job.__doc__ = f"Clean one load date (default: the latest) of {feed} into silver and return the rows appended."
    return job


silver_circuits = _silver_day_job("circuits")
silver_races = _silver_day_job("races")
silver_results = _silver_day_job("results")
silver_pit_stops = _silver_day_job("pit_stops")
silver_lap_times = _silver_day_job("lap_times")
silver_qualifying = _silver_day_job("qualifying")


def silver_results_rerun_same_day(spark: SparkSession, data_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """Run the silver results load twice for one date; the second run appends nothing."""
    feeds = FeedFolder(spark, data_dir)
    when = load_date or feeds.last_load_date("results")
    lake = run_lake(spark, "silver_rerun")
    bronze = feeds.bronze("results")
    load_silver_day(lake, bronze, "results", when)
    return load_silver_day(lake, bronze, "results", when)


def backfill_silver(lake: Lake, feeds: FeedFolder, feed: str) -> list[dt.date]:
    """Run the daily silver load for every date with a load not yet stored, oldest first.

    The feed is put in load order once, so that each run reads the rows of its own date and few others.
    """
    def loads(df: DataFrame) -> dict[int, dt.date]:
        return dict(df.select(F.unix_micros(STAMP), utc_day(STAMP)).distinct().collect())

    done = loads(lake.read("silver", feed)) if lake.exists("silver", feed) else {}
    missing = sorted({day for micros, day in loads(feeds.raw(feed)).items() if micros not in done})
    bronze = stored(feeds.bronze(feed).repartitionByRange(STAMP).sortWithinPartitions(STAMP), f"{feed}-by-load")
    for day in missing:
        load_silver_day(lake, bronze, feed, day, date_is_new=day not in done.values())
    return missing


def silver_backfill_missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every results load date into an empty silver table, oldest first."""
    feeds = FeedFolder(spark, data_dir)
    lake = run_lake(spark, "silver_backfill")
    backfill_silver(lake, feeds, "results")
    return lake.read("silver", "results").select(*silver_columns("results"))


# -- histories -----------------------------------------------------------------


def ensure_history(lake: Lake, table: str) -> None:
    lake.create_if_absent("silver", table, StructType.fromDDL(HISTORY_DDL[table]))


def merge_history_day(lake: Lake, bronze: DataFrame, feed: str, load_date: dt.date) -> int:
    """Apply one date's dimension load(s) to the stored history; returns rows added.

    Each distinct load stamp on that date is merged in stamp order, and the
    history table is rewritten after each.
    """
    table, key, tracked = HISTORIES[feed]
    ensure_history(lake, table)
    spec = DRIVERS if feed == "drivers" else CONSTRUCTORS
    rows = bronze_to_silver_columns(spec, bronze.filter(on_load_date(load_date)))
    before = lake.read("silver", table).count()
    stamps = sorted(r[0] for r in rows.select(F.unix_micros(STAMP)).distinct().collect())
    for stamp in stamps:
        history = lake.read("silver", table)
        batch = rows.filter(F.col(STAMP) == F.timestamp_micros(F.lit(stamp)))
        merged = apply_history_load(history, batch, key, tracked).select(*history_columns(key, tracked))
        lake.overwrite(merged, "silver", table)
    return lake.read("silver", table).count() - before


def rebuild_history(lake: Lake, feeds: FeedFolder, feed: str) -> DataFrame:
    """Rebuild a dimension history from every load at once and store it."""
    table, key, tracked = HISTORIES[feed]
    ensure_history(lake, table)
    spec = DRIVERS if feed == "drivers" else CONSTRUCTORS
    rows = bronze_to_silver_columns(spec, feeds.bronze(feed))
    lake.overwrite(history_from_loads(rows, key, tracked).select(*history_columns(key, tracked)), "silver", table)
    return lake.read("silver", table)


def silver_drivers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The driver type-2 history after every drivers load, oldest first."""
    return rebuild_history(run_lake(spark, "driver_history"), FeedFolder(spark, data_dir), "drivers")


def silver_constructors_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The constructor type-2 history after every constructors load, oldest first."""
    return rebuild_history(run_lake(spark, "constructor_history"), FeedFolder(spark, data_dir), "constructors")


def driver_history_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The driver version valid at ``as_of`` (default: the latest load stamp), one per driver."""
    feeds = FeedFolder(spark, data_dir)
    when = F.lit(as_of) if as_of is not None else feeds.last_stamp("drivers")
    return valid_at(feeds.driver_history(), when).select(
        "driver_id", "driver_ref", "name", "dob", "nationality", "number", "start_date"
    )


def constructor_history_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The constructor version valid at ``as_of`` (default: the latest load stamp), one per team."""
    feeds = FeedFolder(spark, data_dir)
    when = F.lit(as_of) if as_of is not None else feeds.last_stamp("constructors")
    return valid_at(feeds.constructor_history(), when).select(
        "constructor_id", "constructor_ref", "name", "nationality", "start_date"
    )


def driver_history_changes_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drivers load: keys added, changed and unchanged by it."""
    feeds = FeedFolder(spark, data_dir)
    rows = bronze_to_silver_columns(DRIVERS, feeds.bronze("drivers"))
    return changes_per_load(rows, feeds.raw("drivers"), DRIVER_KEY, DRIVER_TRACKED)


def constructor_history_changes_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per constructors load: teams added, changed and unchanged by it."""
    feeds = FeedFolder(spark, data_dir)
    rows = bronze_to_silver_columns(CONSTRUCTORS, feeds.bronze("constructors"))
    return changes_per_load(rows, feeds.raw("constructors"), CONSTRUCTOR_KEY, CONSTRUCTOR_TRACKED)


def plain_driver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain update-or-insert driver merge replayed over every load."""
    feeds = FeedFolder(spark, data_dir)
    rows = refined_drivers(feeds.bronze("drivers"))
    return literal_merge_from_loads(rows, DRIVER_KEY, DRIVER_TRACKED)


def driver_load_refined(spark: SparkSession, data_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """One date's driver load flattened and cleaned, as the history merge takes it."""
    feeds = FeedFolder(spark, data_dir)
    when = load_date or feeds.last_load_date("drivers")
    return refined_drivers(feeds.bronze("drivers").filter(on_load_date(when)))


def results_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results merged load by load into a table keyed by result id; stored and returned."""
    feeds = FeedFolder(spark, data_dir)
    lake = run_lake(spark, "results_upsert")
    rows = bronze_to_silver_columns(FEEDS["results"], feeds.bronze("results"))
    lake.overwrite(latest_per_key(rows, "result_id"), "silver", "results_by_id")
    return lake.read("silver", "results_by_id")


def qualifying_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying entries per race and driver: earlier loads replayed at once, the latest merged into the stored table."""
    feeds = FeedFolder(spark, data_dir)
    lake = run_lake(spark, "qualifying_entries")
    rows = bronze_to_silver_columns(FEEDS["qualifying"], feeds.bronze("qualifying"))
    last = feeds.last_stamp("qualifying")
    lake.overwrite(entries_from_loads(rows.filter(F.col(STAMP) < last)), "silver", "qualifying_entries")
    lake.overwrite(correct_entries(lake.read("silver", "qualifying_entries"), rows.filter(F.col(STAMP) == last)), "silver", "qualifying_entries")
    return lake.read("silver", "qualifying_entries")


def upsert_results_day(lake: Lake, bronze: DataFrame, load_date: dt.date) -> None:
    """Merge one date's results load into the keyed table and rewrite it."""
    rows = bronze_to_silver_columns(FEEDS["results"], bronze.filter(on_load_date(load_date)))
    if lake.exists("silver", "results_by_id"):
        merged = upsert_load(lake.read("silver", "results_by_id"), rows, "result_id")
    else:
        merged = latest_per_key(rows, "result_id")
    lake.overwrite(merged, "silver", "results_by_id")


def silver_daily_refresh(spark: SparkSession, data_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """Run every silver load for one date after all earlier dates; report rows each table gained."""
    feeds = FeedFolder(spark, data_dir)
    when = load_date or max((d for d in map(feeds.last_load_date, FEEDS) if d is not None), default=dt.date.today())
    lake = run_lake(spark, "silver_daily")
    earlier = FeedFolder(spark, data_dir, through=when - dt.timedelta(days=1))
    seed_silver(lake, earlier)
    return run_silver_day(lake, feeds, when)


def silver_partitioning(feed: str, partition_results: bool) -> tuple[str, ...]:
    """Partition columns of a silver table; results by race only when asked.

    One folder per race makes many tiny files on large data, so the full
    build and the daily run keep silver results unpartitioned by default.
    """
    if feed == "results" and not partition_results:
        return ()
    return FEEDS[feed].silver_partition


def seed_silver(lake: Lake, feeds: FeedFolder, partition_results: bool = False) -> None:
    """Store silver tables and histories covering every load of ``feeds`` in one pass each."""
    def seed(feed: str) -> None:
        if feed in HISTORIES:
            rebuild_history(lake, feeds, feed)
        else:
            lake.append(feeds.silver(feed).select(*silver_columns(feed)), "silver", feed, silver_partitioning(feed, partition_results))

    at_once(seed, (*APPEND_FEEDS, *HISTORIES))


def run_silver_day(lake: Lake, feeds: FeedFolder, load_date: dt.date, partition_results: bool = False) -> DataFrame:
    """The six silver appends and both history merges for one date; rows gained per table."""
    def run(feed: str) -> tuple[str, int]:
        if feed in HISTORIES:
            return HISTORIES[feed][0], merge_history_day(lake, feeds.bronze(feed), feed, load_date)
        before = lake.read("silver", feed).count() if lake.exists("silver", feed) else 0
        load_silver_day(lake, feeds.bronze(feed), feed, load_date, partition=bool(silver_partitioning(feed, partition_results)))
        return feed, lake.read("silver", feed).count() - before

    return lake.spark.createDataFrame(at_once(run, (*APPEND_FEEDS, *HISTORIES)), "table_name string, rows_added bigint")


def circuit_coordinate_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circuit rows failing the coordinate check, flagged per coordinate; stored as a quarantine."""
    feeds = FeedFolder(spark, data_dir)
    spec = FEEDS["circuits"]
    rows = bronze_to_silver_columns(spec, feeds.bronze("circuits").dropDuplicates())
    flagged = rows.select(
        "circuit_id",
        "circuit_ref",
        "latitude",
        "longitude",
        STAMP,
        bad_coordinate("latitude", 90).alias("bad_latitude"),
        bad_coordinate("longitude", 180).alias("bad_longitude"),
    ).filter(F.col("bad_latitude") | F.col("bad_longitude"))
    lake = run_lake(spark, "circuit_rejects")
    lake.overwrite(flagged, "silver", "circuits_rejected")
    return lake.read("silver", "circuits_rejected")
