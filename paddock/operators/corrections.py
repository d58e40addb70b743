"""One qualifying entry per race and driver, kept up to date by corrections.

A load inserts entries for new keys whole.  For a known key it changes the
entry only if the position or a session time differs; team, car number and the
first load's stamp stay.  ``entries_from_loads`` replays many loads at once:
since those four columns always hold the values of the key's previous load, an
entry changes exactly where they differ from the load before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.history import merge_rows
from paddock.sources.feeds import STAMP

KEY = ["race_id", "driver_id"]
CORRECTED = ["position", "q1", "q2", "q3"]
ENTRY = [*KEY, "qualify_id", "constructor_id", "number", *CORRECTED, "first_loaded", "last_changed"]


def chosen_entries(rows: DataFrame) -> DataFrame:
    """Per key and load stamp the row with the highest qualify_id; ties go to the row that sorts first."""
    rest = ["constructor_id", "number", *CORRECTED]
    order = F.struct(F.col("qualify_id").isNull().alias("none"), (-F.col("qualify_id")).alias("id"), *rest)
    best = rows.filter("race_id IS NOT NULL AND driver_id IS NOT NULL").groupBy(*KEY, STAMP).agg(F.min(order).alias("b"))
    return best.select(*KEY, (-F.col("b.id")).alias("qualify_id"), *[f"b.{c}" for c in rest], STAMP)


def entries_from_loads(rows: DataFrame) -> DataFrame:
    """The entries after every load in ``rows``, oldest first."""
    now = F.struct(*CORRECTED)
    before = F.lag(now).over(Window.partitionBy(*KEY).orderBy(STAMP))
    changes = chosen_entries(rows).withColumn("_at", F.when(before.isNull() | ~before.eqNullSafe(now), F.col(STAMP)))
    merged = changes.groupBy(*KEY).agg(
        F.min_by(F.struct("constructor_id", "number", F.col(STAMP).alias("first_loaded")), STAMP).alias("first"),
        F.max_by(F.struct("qualify_id", *CORRECTED, F.col(STAMP).alias("last_changed")), "_at").alias("last"),
    )
    return merged.select(*KEY, "first.*", "last.*").select(*ENTRY)


def correct_entries(entries: DataFrame, load: DataFrame) -> DataFrame:
    """Merge one load into stored entries."""
    stamps = {"last_changed": f"s.{STAMP}"}
    return merge_rows(
        entries, chosen_entries(load), KEY,
        changed=" OR ".join(f"NOT (t.{c} <=> s.{c})" for c in CORRECTED),
        update={c: f"s.{c}" for c in ["qualify_id", *CORRECTED]} | stamps,
        insert={c: f"s.{c}" for c in ENTRY[:-2]} | stamps | {"first_loaded": f"s.{STAMP}"},
    )
