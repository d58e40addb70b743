"""Reading JSON and CSV feeds without losing what does not fit the stored schema.

A typed JSON reader turns a value of the wrong type into NULL and ignores
fields it does not know.  Here each record is first parsed as a map of
field name to text (nested objects stay JSON text), then every declared
field is cast with ``try_cast``.  Text that does not fit, fields the schema
does not declare, and records that cannot be parsed at all (kept whole under
``_corrupt_record``) go to a rescue map, which the bronze load writes to
``_rescued_data``.  A multi-line file holding one object instead of an array
is parsed as that one object.  CSV fields are read as text and go the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.sources.feeds import STAMP, Feed

RESCUE_MAP = "_rescue_map"
TEXT_MAP = "map<string,string>"


def json_records(text: DataFrame, multiline: bool) -> DataFrame:
    """One map per JSON record from a ``value`` text column (a line, or a whole file)."""
    value = F.col("value")
    if multiline:
        many = F.from_json(value, f"array<{TEXT_MAP}>")
        one = F.from_json(value, TEXT_MAP)
        parsed = F.coalesce(many, F.when(one.isNotNull(), F.array(one)))
        return text.select(value, F.explode_outer(parsed).alias("m"))
    return text.filter(F.trim(value) != "").select(value, F.from_json(value, TEXT_MAP).alias("m"))


def csv_records(text: DataFrame, feed: Feed) -> DataFrame:
    """CSV records with the feed's fields as text columns and a map of any others; empty unquoted fields are absent."""
    known = [c for c in text.columns if c in feed.columns or c == STAMP]
    others = [F.struct(F.lit(c).alias("key"), F.col(c).alias("value")) for c in text.columns if c not in known]
    others = F.map_from_entries(F.filter(F.array(*others), lambda f: f["value"].isNotNull())) if others else F.create_map().cast(TEXT_MAP)
    return text.select(*known, F.lit(None).cast("string").alias("value"), others.alias("m"))


def typed_with_rescue(records: DataFrame, feed: Feed) -> DataFrame:
    """Declared feed columns typed from their text columns or else the record maps, plus the rescue map."""
    m = F.col("m")
    fields = list(feed.schema.fields)
    text = {name: F.col(name) if name in records.columns else m[name] for name in (*feed.columns, STAMP)}
    typed = {}
    for f in fields:
        raw = text[f.name]
        typed[f.name] = F.from_json(raw, f.dataType) if isinstance(f.dataType, StructType) else raw.try_cast(f.dataType)
    stamp = F.coalesce(text[STAMP].try_cast("timestamp"), F.current_timestamp())
    known = F.array(*[F.lit(f.name) for f in fields], F.lit(STAMP))
    unknown = F.map_filter(m, lambda k, v: ~F.array_contains(known, k))
    unfit = F.map_from_entries(
        F.filter(
            F.array(
                *[
                    F.when(text[f.name].isNotNull() & typed[f.name].isNull(), F.struct(F.lit(f.name).alias("key"), text[f.name].alias("value")))
                    for f in fields
                ]
            ),
            lambda e: e.isNotNull(),
        )
    )
    corrupt = F.create_map(F.lit("_corrupt_record"), F.col("value"))
    rescue = F.when(m.isNull(), corrupt).otherwise(F.map_concat(unknown, unfit))
    return records.select(*[typed[f.name].alias(f.name) for f in fields], stamp.alias(STAMP), rescue.alias(RESCUE_MAP))
