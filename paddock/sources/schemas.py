"""Feed schemas: inferred once from landed files, overlaid with hints, stored.

A file stream needs its schema up front.  The first run infers it with a
batch read of the landed files, applies the feed's type hints and stores the
result as JSON beside the bronze table; later runs reuse the stored schema,
so a file with new or odd fields cannot silently change a table's types.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Reader options per landing format.
LANDING_READERS = {
    "json": ("json", {}),
    "json_multiline": ("json", {"multiLine": "true"}),
    "csv_header": ("csv", {"header": "true"}),
    "csv_positional": ("csv", {"header": "false"}),
    "parquet": ("parquet", {}),
}


def infer_schema(spark: SparkSession, path: str, landing_format: str, file_glob: str | None = None) -> StructType:
    """Infer a schema from every landed file (a batch read over the executors)."""
    fmt, options = LANDING_READERS[landing_format]
    reader = spark.read.format(fmt).options(**options)
    if fmt == "csv":
        reader = reader.option("inferSchema", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(path).schema


def apply_hints(inferred: StructType, hints_ddl: str | dict[str, str]) -> StructType:
    """Hinted columns take the hint's type; the rest keep theirs; none added or removed."""
    if isinstance(hints_ddl, dict):
        hints_ddl = ", ".join(f"{k} {v}" for k, v in hints_ddl.items())
    hinted = {f.name: f.dataType for f in StructType.fromDDL(hints_ddl).fields} if hints_ddl else {}
    return StructType(
        [StructField(f.name, hinted.get(f.name, f.dataType), f.nullable, f.metadata) for f in inferred.fields]
    )


def store_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.mode("overwrite").text(path)


def load_schema(spark: SparkSession, path: str) -> StructType | None:
    try:
        row = spark.read.text(path).first()
    except Exception as err:  # a missing path surfaces as an analysis error
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    return StructType.fromJson(json.loads(row[0])) if row else None


def stored_schema(
    spark: SparkSession,
    schema_path: str,
    landing: str,
    landing_format: str,
    hints: dict[str, str] | None = None,
    file_glob: str | None = None,
) -> StructType:
    """The feed's stored schema, inferring and storing it on first use."""
    schema = load_schema(spark, schema_path)
    if schema is None:
        schema = apply_hints(infer_schema(spark, landing, landing_format, file_glob), hints or {})
        store_schema(spark, schema, schema_path)
    return schema


def schema_table(spark: SparkSession, schemas: dict[str, StructType]) -> DataFrame:
    """One row per (feed, column): type name and 1-based ordinal."""
    rows = [
        (feed, f.name, f.dataType.simpleString(), i + 1)
        for feed, schema in schemas.items()
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(rows, "feed string, column_name string, data_type string, ordinal int")


def inventory(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Landed files under ``path``: file path, size in bytes and modification time (Spark passes over empty files)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(path)
    return files.select(F.col("path"), F.col("length").alias("size"), F.col("modificationTime").alias("modified"))


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV folder queried in place with no options: string columns ``_c0…``, headers as data."""
    return spark.read.csv(path)


def scan_json(spark: SparkSession, path: str, multiline: bool = True, recursive: bool = True) -> DataFrame:
    """A JSON folder queried in place, optionally multi-line and including subfolders."""
    return (
        spark.read.option("multiLine", str(multiline).lower())
        .option("recursiveFileLookup", str(recursive).lower())
        .json(path)
    )
