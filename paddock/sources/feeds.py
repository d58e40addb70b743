"""The eight racing feeds, declared as data.

Each feed states how its files land, the typed columns bronze keeps, the type
hints laid over an inferred schema, and the drops and renames that turn a
bronze row into a silver row.  Loading and cleaning code reads these specs
instead of repeating one hand-written cell per feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.functions.columns import at_clock_time, lost_text, plain_decimal, rescued_text, utc_day

STAMP = "ingestion_date"
RESCUED = "_rescued_data"


@dataclass(frozen=True)
class Feed:
    """One landed feed and its bronze and silver shape."""

    name: str
    # How the real files land: json, json_multiline, csv_header or csv_positional.
    landing_format: str
    # Bronze columns as delivered, in feed order (``ingestion_date`` excluded).
    columns_ddl: str
    # Type hints laid over an inferred schema (name -> SQL type).
    hints: dict[str, str] = field(default_factory=dict)
    # Silver: columns dropped and renamed (bronze name -> silver name).
    silver_drop: tuple[str, ...] = ()
    silver_rename: dict[str, str] = field(default_factory=dict)
    # Silver column order, when it differs from bronze order after renames.
    silver_order: tuple[str, ...] = ()
    silver_partition: tuple[str, ...] = ()
    # Columns read as text and typed by the bronze load, which rescues unfit text.
    typed_from_text: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return _parse_ddl(self.columns_ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


@lru_cache(maxsize=None)
def _parse_ddl(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


DRIVERS = Feed(
    name="drivers",
    landing_format="json",
    columns_ddl=(
        "driverId BIGINT, driverRef STRING, number BIGINT, "
        "name STRUCT<forename: STRING, surname: STRING>, dob STRING, nationality STRING, url STRING"
    ),
    silver_drop=("url",),
    silver_rename={"driverId": "driver_id", "driverRef": "driver_ref"},
)

CONSTRUCTORS = Feed(
    name="constructors",
    landing_format="json",
    columns_ddl="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    silver_drop=("url",),
    silver_rename={"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
)

CIRCUITS = Feed(
    name="circuits",
    landing_format="csv_header",
    columns_ddl=(
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    silver_drop=("url",),
    silver_rename={
        "circuitId": "circuit_id",
        "circuitRef": "circuit_ref",
        "lat": "latitude",
        "lng": "longitude",
        "alt": "altitude",
    },
)

RACES = Feed(
    name="races",
    landing_format="csv_header",
    columns_ddl=(
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, time STRING, url STRING"
    ),
    silver_drop=("url", "date", "time"),
    silver_rename={
        "raceId": "race_id",
        "year": "race_year",
        "circuitId": "circuit_id",
        "timestamp": "race_timestamp",
    },
    silver_order=("race_id", "race_year", "round", "circuit_id", "name", "race_timestamp", STAMP),
    silver_partition=("race_year",),
)

RESULTS = Feed(
    name="results",
    landing_format="json",
    columns_ddl=(
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number BIGINT, grid INT, "
        "position INT, positionText STRING, positionOrder INT, points DOUBLE, laps INT, time STRING, "
        "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed DOUBLE, statusId INT"
    ),
    hints={"fastestLap": "INT", "fastestLapSpeed": "DOUBLE", "fastestLapTime": "STRING", "milliseconds": "INT"},
    silver_drop=("statusId",),
    silver_rename={
        "resultId": "result_id",
        "raceId": "race_id",
        "driverId": "driver_id",
        "constructorId": "constructor_id",
        "positionText": "position_text",
        "positionOrder": "position_order",
        "fastestLap": "fastest_lap",
        "fastestLapTime": "fastest_lap_time",
        "fastestLapSpeed": "fastest_lap_speed",
    },
    silver_partition=("race_id",),
)

# Pit stops land with duration and clock time as text; bronze types both.
PIT_STOPS = Feed(
    name="pit_stops",
    landing_format="json_multiline",
    columns_ddl=(
        "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, milliseconds INT"
    ),
    hints={"duration": "DOUBLE", "time": "TIMESTAMP"},
    silver_rename={"raceId": "race_id", "driverId": "driver_id"},
    typed_from_text=("duration", "time"),
)

# Lap times land as headerless CSV whose six fields bind by position.
LAP_TIMES = Feed(
    name="lap_times",
    landing_format="csv_positional",
    columns_ddl="raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds DOUBLE",
    silver_rename={"raceId": "race_id", "driverId": "driver_id"},
)

QUALIFYING = Feed(
    name="qualifying",
    landing_format="json_multiline",
    columns_ddl=(
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number BIGINT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
    silver_rename={
        "qualifyId": "qualify_id",
        "raceId": "race_id",
        "driverId": "driver_id",
        "constructorId": "constructor_id",
    },
)

FEEDS: dict[str, Feed] = {
    f.name: f for f in (DRIVERS, CONSTRUCTORS, CIRCUITS, RACES, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}


def blank_record(feed: Feed) -> Column:
    """True for a record whose delivered columns are all NULL.

    Written as a count of filled columns rather than a chain of ``IS NULL``
    terms: the optimizer's constraint inference expands long boolean chains
    combinatorially once the frame is joined.
    """
    filled = sum((F.col(c).isNotNull().cast("int") for c in feed.columns[1:]), F.col(feed.columns[0]).isNotNull().cast("int"))
    return filled == 0


def conform(feed: Feed, landed: DataFrame, by_position: bool = False) -> DataFrame:
    """Bind landed columns to the feed's declared columns and types.

    Columns bind by name, or by position for headerless feeds.  A landed
    ``ingestion_date`` is kept as the row's own load stamp.
    """
    names = landed.columns
    types = dict(landed.dtypes)
    payload = []
    for i, f in enumerate(feed.schema.fields):
        source = names[i] if by_position else f.name
        if source == f.name and types.get(source) == f.dataType.simpleString():
            # Already bound: pass the column through without an alias, which
            # keeps the optimizer's constraint bookkeeping small.
            payload.append(F.col(source))
        elif source in types:
            # A placeholder such as \\N in a number becomes NULL instead of ending the load.
            payload.append(F.col(source).try_cast(f.dataType).alias(f.name))
        else:
            payload.append(F.lit(None).cast(f.dataType).alias(f.name))
    if types.get(STAMP) == "timestamp":
        stamp = F.col(STAMP)
    elif STAMP in types:
        stamp = F.col(STAMP).cast("timestamp").alias(STAMP)
    else:
        stamp = F.current_timestamp().alias(STAMP)
    return landed.select(*payload, stamp)


def to_bronze(feed: Feed, rows: DataFrame, as_of: Column | None = None, rescued: Column | None = None) -> DataFrame:
    """Bronze rows from conformed feed rows: typed, derived, blanks dropped.

    Works on batch and streaming frames alike; it only uses row-wise
    expressions.  ``as_of`` replaces the load stamp when given.  ``rescued``
    is a map of text the reader already set aside (unknown or unfit fields);
    it is merged with text lost while typing into ``_rescued_data``.
    """
    if as_of is not None:
        rows = rows.withColumn(STAMP, as_of)
    keep = ~blank_record(feed)
    if rescued is not None:
        # A record holding only unknown fields is not blank: its text is kept.
        keep = keep | (F.size(rescued) > 0)
    rows = rows.filter(keep)
    maps = [rescued] if rescued is not None else []
    typed: dict[str, Column] = {}
    if feed.name == "pit_stops":
        typed = {
            "duration": plain_decimal("duration"),
            "time": at_clock_time(utc_day(STAMP), "time"),
        }
        maps.insert(0, lost_text({k: F.col(k) for k in typed}, typed))
    text = rescued_text(*maps) if maps else F.lit(None).cast("string")
    payload = [typed[c].alias(c) if c in typed else F.col(c) for c in feed.columns]
    derived = [at_clock_time("date", "time").alias("timestamp")] if feed.name == "races" else []
    return rows.select(*payload, F.col(STAMP), *derived, text.alias(RESCUED))


def bronze_to_silver_columns(feed: Feed, bronze: DataFrame, drop: bool = True) -> DataFrame:
    """Drop (unless told not to) and rename bronze columns into the silver shape (no filtering)."""
    df = bronze.drop(RESCUED, *(feed.silver_drop if drop else ()))
    if feed.name == "drivers":
        df = df.withColumn("name", F.concat_ws(" ", F.col("name.forename"), F.col("name.surname")))
    df = df.withColumnsRenamed(feed.silver_rename)
    if feed.silver_order:
        df = df.select(*feed.silver_order)
    return df
