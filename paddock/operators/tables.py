"""Named Parquet tables in layers (bronze, silver, gold) under one storage root.

Tables live in the session catalog, one database per layer.  Rewriting a
table in place never overwrites the directory it is read from: the new rows
go to a fresh version directory and the table is then pointed at it with
``ALTER TABLE ... SET LOCATION``, a single catalog update, so readers see
either the old or the new table and never a partial one.
"""

from __future__ import annotations

import math
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.functions.columns import z_order

LAYERS = ("bronze", "silver", "gold")


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


class Lake:
    """Layered tables under ``root``; database names are ``<namespace>_<layer>``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "racing"):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", namespace):
            raise ValueError(f"namespace must be an identifier: {namespace!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        # Store timestamps as INT64 micros: Parquet keeps min/max statistics for
        # them (not for INT96), so a filter on the load stamp skips every file
        # and row group of other days.
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        for layer in LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.db(layer)}` LOCATION '{self.root}/{layer}'")

    # -- naming -----------------------------------------------------------
    def db(self, layer: str) -> str:
        return f"{self.namespace}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.db(layer)}.{table}"

    def home(self, layer: str, table: str) -> str:
        """Directory under which a table's versions and checkpoints live."""
        return f"{self.root}/{layer}/{table}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.table(self.name(layer, table))

    def location(self, layer: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(self.name(layer, table))}")
        loc = rows.filter(F.col("col_name") == "Location").select("data_type").first()
        return loc[0]

    def partition_columns(self, layer: str, table: str) -> list[str]:
        cols = self.spark.catalog.listColumns(self.name(layer, table))
        return [c.name for c in cols if c.isPartition]

    def new_version_path(self, layer: str, table: str, label: str = "v") -> str:
        return f"{self.home(layer, table)}/{label}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"

    # -- creation and appends ------------------------------------------------
    def create_if_absent(
        self, layer: str, table: str, schema: StructType, partition_by: tuple[str, ...] = ()
    ) -> None:
        """Create an empty typed table unless one of that name exists."""
        if self.exists(layer, table):
            return
        path = self.new_version_path(layer, table)
        empty = self.spark.createDataFrame([], schema)
        writer = empty.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.option("path", path).saveAsTable(self.name(layer, table))

    def append(self, df: DataFrame, layer: str, table: str, partition_by: tuple[str, ...] = (), small: bool = False) -> None:
        """Append rows, creating the table (at a fresh location) on first use.

        Rows of a partitioned table are first brought together by partition,
        so each gets one file, or several where one partition is large.  A
        ``small`` batch of many partitions takes as long as it has files, so
        these are dealt over all cores whatever their size.
        """
        if partition_by and small:
            df = df.repartition(self.spark.sparkContext.defaultParallelism, *partition_by)
        elif partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.format("parquet").mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if not self.exists(layer, table):
            writer = writer.option("path", self.new_version_path(layer, table))
        writer.saveAsTable(self.name(layer, table))

    def register(self, layer: str, table: str, path: str) -> None:
        """Point a table at ``path``, creating it if needed, in one catalog step."""
        name = _quote(self.name(layer, table))
        if self.exists(layer, table):
            if self.partition_columns(layer, table):
                raise ValueError(f"{self.name(layer, table)} is partitioned; it cannot be repointed")
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        else:
            self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.name(layer, table))

    def overwrite(self, df: DataFrame, layer: str, table: str) -> str:
        """Replace a table's rows: write a new version, then repoint the table.

        The frame may read the table it replaces.  Old versions stay on
        storage for readers that still hold them.
        """
        path = self.new_version_path(layer, table)
        df.write.format("parquet").mode("errorifexists").save(path)
        self.register(layer, table, path)
        return path

    def note(self, layer: str, table: str, key: str, value: str) -> None:
        """Keep a remark on a table's current version."""
        state = f"{value} {self.location(layer, table)}"
        self.spark.sql(f"ALTER TABLE {_quote(self.name(layer, table))} SET TBLPROPERTIES ('{key}' = '{state}')")

    def noted(self, layer: str, table: str, key: str) -> str | None:
        """The remark kept under ``key``, unless the table has been rewritten since."""
        found = self.spark.sql(f"SHOW TBLPROPERTIES {_quote(self.name(layer, table))}").filter(F.col("key") == key).select("value").first()
        value, _, at = found[0].rpartition(" ") if found else ("", "", "")
        return value if at and at == self.location(layer, table) else None

    # -- layout --------------------------------------------------------------
    def file_stats(self, layer: str, table: str) -> tuple[int, int]:
        """(number of data files, total bytes) of a table's current version.

        A file listing only: no row of the table is read.
        """
        listing = (
            self.spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(self.location(layer, table))
        )
        row = listing.agg(F.count("*"), F.sum("length")).first()
        return int(row[0] or 0), int(row[1] or 0)

    def compact(self, layer: str, table: str, target_bytes: int) -> tuple[int, int]:
        """Rewrite a table's files as about ``total / target_bytes`` files.

        Rows are unchanged.  A table that already has no more files than the
        target count is left alone, and so is one that was compacted to the
        same target and has gained no file since.  Returns (files before,
        files after).
        """
        before, total = self.file_stats(layer, table)
        if self.noted(layer, table, "compacted") == f"{target_bytes} {before}":
            return before, before
        want = max(1, math.ceil(total / max(1, target_bytes)))
        if before <= want:
            return before, before
        self.overwrite(self.read(layer, table).repartition(want), layer, table)
        after = self.file_stats(layer, table)[0]
        self.note(layer, table, "compacted", f"{target_bytes} {after}")
        return before, after

    def cluster(self, layer: str, table: str, column: str | list[str], target_bytes: int) -> None:
        """Rewrite a table range-partitioned and sorted by ``column``.

        Each file then holds a disjoint key range (NULL keys all in the first
        file), so Parquet min/max statistics let scans skip files.  Several
        numeric columns are clustered together by their Z-order key, whose
        scaling bounds come from one small min/max aggregate.
        """
        _, total = self.file_stats(layer, table)
        want = max(1, math.ceil(total / max(1, target_bytes)))
        df = self.read(layer, table)
        columns = [column] if isinstance(column, str) else list(column)
        if len(columns) == 1:
            key = F.col(columns[0])
        else:
            bounds = df.agg(*[F.min(c) for c in columns], *[F.max(c) for c in columns]).first()
            n = len(columns)
            key = z_order([(c, bounds[i] or 0, bounds[n + i] or 0) for i, c in enumerate(columns)])
        clustered = (
            df.withColumn("_cluster_key", key)
            .repartitionByRange(want, F.col("_cluster_key").asc_nulls_first())
            .sortWithinPartitions("_cluster_key")
            .drop("_cluster_key")
        )
        self.overwrite(clustered, layer, table)
