"""Scalar column expressions used by the cleaning and loading steps.

Every function returns a ``Column`` built from Spark's own expressions, so it
stays inside whole-stage code generation and never round-trips through Python.
Time handling is independent of the session time zone: load stamps are
converted to UTC days through epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A plain decimal number: digits, optionally a decimal point followed by digits.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
# A wall-clock time of day, HH:MM:SS on a 24-hour clock.
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# A lap or qualifying time, M:SS.fff (minutes, seconds, milliseconds).
LAP_TIME = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(*parts: str | Column) -> Column:
    """Join name parts with one space, skipping NULL parts; all NULL gives ''."""
    return F.concat_ws(" ", *[_col(p) for p in parts])


def plain_decimal(text: str | Column) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def clock_seconds(text: str | Column) -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` text; NULL for anything else."""
    t = _col(text)
    secs = (
        F.substring(t, 1, 2).cast("long") * 3600
        + F.substring(t, 4, 2).cast("long") * 60
        + F.substring(t, 7, 2).cast("long")
    )
    return F.when(t.rlike(CLOCK_TIME), secs)


def lap_time_ms(text: str | Column) -> Column:
    """Milliseconds of an ``M:SS.fff`` time; NULL for ``\\N``, empty or other text."""
    t = _col(text)
    ms = (
        F.regexp_extract(t, LAP_TIME, 1).cast("long") * 60000
        + F.regexp_extract(t, LAP_TIME, 2).cast("long") * 1000
        + F.regexp_extract(t, LAP_TIME, 3).cast("long")
    )
    return F.when(t.rlike(LAP_TIME), ms)


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def at_clock_time(day: str | Column, text: str | Column) -> Column:
    """A UTC timestamp at the clock time ``text`` on ``day``.

    NULL when the day is NULL or the text is NULL, ``\\N`` or not a valid
    ``HH:MM:SS`` clock time.
    """
    secs = clock_seconds(text)
    micros = (F.unix_date(_col(day)).cast("long") * 86400 + secs) * F.lit(1_000_000)
    return F.timestamp_micros(micros)


def normalize_time(position: str | Column, time: str | Column) -> Column:
    """The winner's time as is; any other row's time without its first character.

    A NULL position counts as "other".  The first character is removed whatever
    it is, so ``+5.500`` gives ``5.500`` and ``\\N`` gives ``N``.
    """
    t = _col(time)
    return F.when(_col(position) == 1, t).otherwise(F.substring(t, 2, 2_147_483_647))


def valid_coordinates(lat: str | Column, lon: str | Column) -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180]; NULL and NaN fail."""
    la, lo = _col(lat), _col(lon)
    ok_lat = la.isNotNull() & ~F.isnan(la) & la.between(-90, 90)
    ok_lon = lo.isNotNull() & ~F.isnan(lo) & lo.between(-180, 180)
    return ok_lat & ok_lon


def bad_coordinate(value: str | Column, bound: float) -> Column:
    """True when the value is NULL, NaN or outside [-bound, bound]."""
    v = _col(value)
    return v.isNull() | F.isnan(v) | ~v.between(-bound, bound)


def lost_text(originals: dict[str, Column], typed: dict[str, Column]) -> Column:
    """A map of the fields whose non-NULL text became NULL when typed, to that text."""
    entries = [
        F.when(originals[k].isNotNull() & typed[k].isNull(), F.struct(F.lit(k).alias("key"), originals[k].alias("value")))
        for k in sorted(originals)
    ]
    return F.map_from_entries(F.filter(F.array(*entries), lambda e: e.isNotNull()))


def rescued_text(*maps: Column) -> Column:
    """JSON object text of the merged rescue maps, keys sorted; NULL when all are empty."""
    merged = maps[0] if len(maps) == 1 else F.map_concat(*maps)
    ordered = F.map_from_entries(F.array_sort(F.map_entries(merged)))
    return F.when(F.size(merged) > 0, F.to_json(ordered))


def rescued_json(originals: dict[str, Column], typed: dict[str, Column]) -> Column:
    """A JSON object of the fields whose non-NULL text became NULL when typed.

    Keys are sorted, values are the original text; NULL when nothing was lost.
    """
    return rescued_text(lost_text(originals, typed))


def with_load_stamp(df: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Add ``ingestion_date`` as the load run's timestamp (default: now)."""
    return df.withColumn("ingestion_date", as_of if as_of is not None else F.current_timestamp())


def with_load_date(df: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Add ``ingestion_date`` as the UTC date of the run (default: now)."""
    return df.withColumn("ingestion_date", utc_day(as_of if as_of is not None else F.current_timestamp()))


def z_order(values: list[tuple[str | Column, float, float]], bits: int = 16) -> Column:
    """A Z-order (Morton) key interleaving the bits of several numeric columns.

    Each entry is (column, low, high): the column is scaled from [low, high]
    to an integer of ``bits`` bits, and bit b of column i lands at position
    ``b * len(values) + i``.  Sorting by the key keeps rows close in every
    column close in storage.  NULL values take the lowest cell.
    """
    n = len(values)
    if n * bits > 62:
        raise ValueError("too many bits for a 64-bit key")
    top = (1 << bits) - 1
    scaled = []
    for c, low, high in values:
        span = max(float(high) - float(low), 1e-300)
        cell = F.floor((_col(c).cast("double") - F.lit(float(low))) / F.lit(span) * F.lit(top)).cast("long")
        scaled.append(F.coalesce(F.greatest(F.lit(0), F.least(F.lit(top), cell)), F.lit(0)))
    key = F.lit(0).cast("long")
    for b in range(bits):
        for i, v in enumerate(scaled):
            key = key + F.shiftleft(F.shiftright(v, b).bitwiseAND(F.lit(1)), b * n + i)
    return key
