"""Session settings and the shared storage root for jobs that write tables.

Jobs write their tables and stream checkpoints under the folder the cluster
names in ``spark.checkpoint.dir``, which every executor can reach.  Only when
that setting is absent (a laptop or a test) is a scratch folder made and set.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from paddock.operators.tables import Lake

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet timestamps as INT64 micros so min/max statistics allow row-group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Wide feeds renamed column by column make constraint inference grow
    # exponentially in the number of aliases; the jobs do not rely on it.
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(
    master: str | None = "local[*]", app: str = "paddock", shuffle_partitions: int | None = None
) -> SparkSession:
    """A session with the settings the racing jobs expect (UTC, adaptive execution).

    Pass ``master=None`` under ``spark-submit`` so the cluster's master is used.
    """
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master is not None:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", "8g")
    for k, v in SESSION_DEFAULTS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; on a local master, a fresh scratch folder if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="paddock-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared root and read back.

    Unlike a checkpoint, which keeps the size that the planner guessed, this
    gives later joins the true one; guesses grow with every round of a loop.
    """
    path = f"{shared_root(df.sparkSession)}/paddock/{label}-{uuid.uuid4().hex[:10]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def at_once(job: Callable, items: Iterable) -> list:
    """``job`` of every item, in their order; the jobs are independent, run together and share the cluster."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        return list(pool.map(job, items))


def run_lake(spark: SparkSession, label: str) -> Lake:
    """A lake of its own for one job run, under the shared root.

    Each run gets fresh databases and folders, so reruns and concurrent
    jobs never see each other's tables.
    """
    run = uuid.uuid4().hex[:10]
    return Lake(spark, f"{shared_root(spark)}/paddock/{label}-{run}", namespace=f"{label}_{run}")
