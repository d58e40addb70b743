"""Incremental loads of landed feed files into bronze with Structured Streaming.

A load drains every file not seen before and stops (``availableNow``), so
the same job serves a daily schedule: its checkpoint records which files were
taken, and a rerun loads only new ones.  Each bronze table lives in a
*generation* folder holding its data and its checkpoint together.  A replay
starts a new generation (new checkpoint and new output folder at once) and
then repoints the table; reusing an output folder under a new checkpoint
would make the file sink skip batch ids it has already committed and lose
rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from paddock.operators.tables import Lake
from paddock.sources.feeds import Feed, conform, to_bronze
from paddock.sources.json_rescue import RESCUE_MAP, csv_records, json_records, typed_with_rescue
from paddock.sources.schemas import LANDING_READERS, stored_schema


#: Quotes are doubled inside quoted fields; only an unquoted empty field is NULL (no field holds the NUL character).
CSV_TEXT = {"escape": '"', "nullValue": "\0", "emptyValue": ""}


@dataclass(frozen=True)
class Landing:
    """Where a feed's files land: a folder, their format and an optional file name filter."""

    path: str
    landing_format: str
    file_glob: str | None = None
    max_files_per_trigger: int | None = None
    # JSON and CSV: keep unknown fields, unfit values and unparsable records in _rescued_data.
    rescue: bool = False


def landed_stream(spark: SparkSession, landing: Landing, schema) -> DataFrame:
    fmt, options = LANDING_READERS[landing.landing_format]
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if landing.file_glob:
        reader = reader.option("pathGlobFilter", landing.file_glob)
    if landing.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(landing.max_files_per_trigger))
    return reader.load(landing.path)


def feed_schema(lake: Lake, feed: Feed, landing: Landing) -> StructType:
    """The stored schema of a feed's landed files (inferred and hinted on first use)."""
    return stored_schema(
        lake.spark,
        f"{lake.home('bronze', feed.name)}/_schema",
        landing.path,
        landing.landing_format,
        feed.hints,
        landing.file_glob,
    )


def reader_schema(feed: Feed, stored: StructType) -> StructType:
    """The stored schema with text columns, and those bronze types itself, read as text.

    Inference may take a column of clock times for timestamps, and reading a
    column with its final type would turn unfit text into NULL before it
    could be rescued.
    """
    text = {f.name for f in feed.schema.fields if isinstance(f.dataType, StringType)} | set(feed.typed_from_text)
    return StructType(
        [
            StructField(f.name, StringType(), f.nullable) if f.name in text else f
            for f in stored.fields
        ]
    )


def rescued_json_stream(spark: SparkSession, feed: Feed, landing: Landing, as_of: Column | None = None) -> DataFrame:
    """Bronze rows of a JSON landing read as text, so nothing that does not fit is lost."""
    multiline = landing.landing_format == "json_multiline"
    reader = spark.readStream.format("text").option("wholetext", str(multiline).lower())
    if landing.file_glob:
        reader = reader.option("pathGlobFilter", landing.file_glob)
    if landing.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(landing.max_files_per_trigger))
    records = json_records(reader.load(landing.path), multiline)
    rows = typed_with_rescue(records, feed)
    return to_bronze(feed, rows, as_of, rescued=F.col(RESCUE_MAP))


def rescued_csv_stream(spark: SparkSession, feed: Feed, landing: Landing, stored: StructType, as_of: Column | None = None) -> DataFrame:
    """Bronze rows of a CSV landing read as text, so nothing that does not fit is lost.

    Fields bind by the names of the header line, or else by position.  Files
    may lie in folders named ``ingestion_date=<stamp>``, one for each load.
    """
    by_position = landing.landing_format == "csv_positional"
    names = stored.names
    if by_position:
        names = [*feed.columns, *names[len(feed.columns):]]
    text = StructType([StructField(name, StringType()) for name in names])
    # Only feeds with a header hold free text, whose quoted fields may span lines.
    reader = spark.readStream.schema(text).options(**CSV_TEXT, header=not by_position, multiLine=not by_position)
    if landing.file_glob:
        reader = reader.option("pathGlobFilter", landing.file_glob)
    if landing.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(landing.max_files_per_trigger))
    rows = typed_with_rescue(csv_records(reader.csv(landing.path), feed), feed)
    return to_bronze(feed, rows, as_of, rescued=F.col(RESCUE_MAP))


def current_generation(lake: Lake, feed: Feed) -> str | None:
    """The generation folder the bronze table reads, if the table exists."""
    if not lake.exists("bronze", feed.name):
        return None
    loc = lake.location("bronze", feed.name)
    return loc.rsplit("/", 1)[0]


def is_streamed(lake: Lake, feed: Feed) -> bool:
    """Whether the bronze table is written by streaming loads.

    Readers of such a folder see only the files its stream has committed, so
    rows may only be added by a further load.
    """
    generation = current_generation(lake, feed)
    return generation is not None and generation.rsplit("/", 1)[1].startswith("gen-")


@dataclass
class BronzeLoad:
    """A started bronze load: its streaming query and the generation it writes."""

    lake: Lake
    feed: Feed
    generation: str
    query: StreamingQuery

    def finish(self) -> int:
        """Wait for the load to drain, publish the table; returns micro-batches run."""
        self.query.awaitTermination()
        lake, name = self.lake, self.feed.name
        if not lake.exists("bronze", name) or current_generation(lake, self.feed) != self.generation:
            lake.register("bronze", name, f"{self.generation}/data")
        else:
            lake.spark.catalog.refreshTable(lake.name("bronze", name))
        return len(self.query.recentProgress)


def start_bronze_load(
    lake: Lake,
    feed: Feed,
    landing: Landing,
    as_of: Column | None = None,
    generation: str | None = None,
) -> BronzeLoad:
    """Start loading every landed file not yet seen into the feed's bronze table.

    Blank records are dropped and each row keeps its load stamp (``as_of``
    when given).  Several loads can run at once; call ``finish`` on each.
    """
    spark = lake.spark
    gen = generation or current_generation(lake, feed) or f"{lake.home('bronze', feed.name)}/gen-{uuid.uuid4().hex[:8]}"
    if landing.rescue and landing.landing_format.startswith("json"):
        bronze = rescued_json_stream(spark, feed, landing, as_of)
    elif landing.rescue and landing.landing_format.startswith("csv"):
        bronze = rescued_csv_stream(spark, feed, landing, feed_schema(lake, feed, landing), as_of)
    else:
        schema = reader_schema(feed, feed_schema(lake, feed, landing))
        rows = conform(feed, landed_stream(spark, landing, schema), by_position=landing.landing_format == "csv_positional")
        bronze = to_bronze(feed, rows, as_of)
    query = (
        bronze.writeStream.format("parquet")
        .queryName(f"{lake.namespace}_bronze_{feed.name}")
        .outputMode("append")
        .option("checkpointLocation", f"{gen}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{gen}/data")
    )
    return BronzeLoad(lake, feed, gen, query)


def stream_to_bronze(
    lake: Lake,
    feed: Feed,
    landing: Landing,
    as_of: Column | None = None,
    generation: str | None = None,
) -> int:
    """Load every landed file not yet seen into the feed's bronze table, then stop."""
    return start_bronze_load(lake, feed, landing, as_of, generation).finish()


def replay_to_bronze(lake: Lake, feed: Feed, landing: Landing, as_of: Column | None = None) -> str:
    """Reload a feed from its first file into a new generation, then repoint the table.

    Readers keep the old table until the new one is complete; the old
    checkpoint is never used again.
    """
    gen = f"{lake.home('bronze', feed.name)}/gen-{uuid.uuid4().hex[:8]}"
    stream_to_bronze(lake, feed, landing, as_of, generation=gen)
    return gen
