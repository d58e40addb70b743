"""Gold jobs: summaries recomputed in full from silver and stored by overwrite.

Each ``build_*`` function takes a session and a feed folder, derives the
silver tables covering every load, computes its summary, overwrites the
stored gold table and returns the stored table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import marts
from paddock.operators.history import latest_per_key
from paddock.operators.tables import Lake
from paddock.plans.inputs import CleanedOnce, FeedFolder
from paddock.session import run_lake
from paddock.sources.feeds import FEEDS, bronze_to_silver_columns

GOLD_TABLES = ("consolidated_race_data", "driver_performance", "constructor_standings", "circuit_insights")
#: Feeds that the gold tables are computed from, and those of the three clustered ones.
GOLD_FEEDS = ("results", "races", "pit_stops", "lap_times", "qualifying")
CLUSTER_FEEDS = GOLD_FEEDS[:4]
CLUSTER_KEYS = {
    "driver_performance": "driver_id",
    "constructor_standings": "constructor_id",
    "circuit_insights": "circuit_id",
}


def gold_frames(feeds) -> dict[str, Callable[[], DataFrame]]:
    """The four stored summaries over a silver source, each built only when called."""
    return {
        "consolidated_race_data": lambda: marts.consolidated_race_data(
            feeds.silver("pit_stops"), feeds.silver("lap_times"), feeds.silver("qualifying")
        ),
        "driver_performance": lambda: marts.driver_performance(feeds.silver("results"), feeds.race_lookup()),
        "constructor_standings": lambda: marts.constructor_standings(feeds.silver("results"), feeds.race_lookup()),
        "circuit_insights": lambda: marts.circuit_insights(
            feeds.silver("pit_stops"), feeds.silver("lap_times"), feeds.silver("results"), feeds.race_lookup()
        ),
    }


def refresh_gold(lake: Lake, feeds, tables: tuple[str, ...] = GOLD_TABLES) -> None:
    """Overwrite each named gold table with its recomputed rows (independent jobs, run together)."""
    frames = gold_frames(feeds)
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        list(pool.map(lambda name: lake.overwrite(frames[name](), "gold", name), tables))


def _stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    lake = run_lake(spark, table)
    feeds = FeedFolder(spark, data_dir)
    refresh_gold(lake, feeds, (table,))
    return lake.read("gold", table)


def build_driver_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and season: total points, wins, podiums, mean finishing position."""
    return _stored(spark, data_dir, "driver_performance")


def build_constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per constructor and season: total points and wins, unranked."""
    return _stored(spark, data_dir, "constructor_standings")


def build_circuit_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per circuit: pit stops, mean lap time and mean finishing position."""
    return _stored(spark, data_dir, "circuit_insights")


def build_consolidated_race_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race and driver: pit and lap measures beside each qualifying entry."""
    return _stored(spark, data_dir, "consolidated_race_data")


def lap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race and driver: mean lap time in ms and laps recorded."""
    return marts.lap_summary(FeedFolder(spark, data_dir).silver("lap_times"))


def pitstop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race and driver: pit stops and mean stop duration in seconds."""
    return marts.pitstop_summary(FeedFolder(spark, data_dir).silver("pit_stops"))


def normalized_results(spark: SparkSession, data_dir: str, view: str = "normalized_results") -> DataFrame:
    """Silver results plus ``normalized_time``, exposed as a temporary view."""
    df = marts.normalized_results(FeedFolder(spark, data_dir).silver("results"))
    df.createOrReplaceTempView(view)
    return spark.table(view)


def enriched_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results joined to every driver and constructor version."""
    feeds = FeedFolder(spark, data_dir)
    return marts.enriched_results(feeds.silver("results"), feeds.driver_history(), feeds.constructor_history())


def enriched_results_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results joined to current driver and constructor versions, one row per result."""
    feeds = FeedFolder(spark, data_dir)
    return marts.enriched_results(
        feeds.silver("results"), feeds.driver_history(), feeds.constructor_history(), current_only=True
    )


def season_driver_points_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver performance labelled with each driver's current name and nationality."""
    feeds = FeedFolder(spark, data_dir)
    perf = marts.driver_performance(feeds.silver("results"), feeds.race_lookup())
    return marts.season_driver_points_named(perf, feeds.driver_history())


def constructor_standings_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constructor standings labelled with each team's current name and nationality."""
    feeds = FeedFolder(spark, data_dir)
    standings = marts.constructor_standings(feeds.silver("results"), feeds.race_lookup())
    return marts.constructor_standings_named(standings, feeds.constructor_history())


def approx_distinct_drivers_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct drivers with results per season, within about 1 % standard error."""
    feeds = FeedFolder(spark, data_dir)
    # Exact copies do not change a distinct count, so the non-blank feed rows are
    # sketched directly, without the full-row shuffle that removing copies costs.
    results = feeds.bronze("results").select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
    return marts.approx_distinct_drivers_per_season(results, feeds.race_lookup())


def driver_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver across all seasons: seasons raced, totals, mean position, best season."""
    feeds = FeedFolder(spark, data_dir)
    return marts.driver_career_summary(feeds.silver("results"), feeds.race_lookup())


def driver_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's driver standings: place by points then wins, with the totals."""
    feeds = FeedFolder(spark, data_dir)
    return marts.driver_season_standings(marts.driver_performance(feeds.silver("results"), feeds.race_lookup()))


def constructor_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's team standings: place by points then wins, with the totals."""
    feeds = FeedFolder(spark, data_dir)
    return marts.constructor_season_standings(marts.constructor_standings(feeds.silver("results"), feeds.race_lookup()))


def race_podiums_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race, the top three classified finishers with current driver and team names."""
    feeds = FeedFolder(spark, data_dir)
    latest = latest_per_key(feeds.silver("results"), "result_id")
    return marts.race_podiums_named(latest, feeds.driver_history(), feeds.constructor_history())


def pit_stop_loss_per_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per circuit: median pit-stop duration, mean lap time and the stop's share of a lap."""
    feeds = FeedFolder(spark, data_dir)
    return marts.pit_stop_loss_per_circuit(feeds.silver("pit_stops"), feeds.silver("lap_times"), feeds.race_lookup())


def driver_points_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and season: points race by race and the running total, in round order."""
    feeds = FeedFolder(spark, data_dir)
    return marts.points_progression(feeds.silver("results"), feeds.silver("races"), "driver_id")


def constructor_points_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season: points race by race and the running total, in round order."""
    feeds = FeedFolder(spark, data_dir)
    found = marts.points_progression(feeds.silver("results"), feeds.silver("races"), "constructor_id", unnumbered_first=True)
    return found.withColumnRenamed("points_to_date", "total_points")


def race_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race, driver and lap: elapsed race time and gap to the leader at that lap."""
    return marts.race_trace(FeedFolder(spark, data_dir).bronze("lap_times"))


def stint_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race, driver and stint between pit stops: laps, mean lap time and drift per lap."""
    feeds = FeedFolder(spark, data_dir)
    return marts.stint_pace(feeds.bronze("lap_times"), feeds.bronze("pit_stops"))


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, team and pair of teammates: shared races and how often each finished ahead."""
    feeds = FeedFolder(spark, data_dir)
    results = latest_per_key(bronze_to_silver_columns(FEEDS["results"], feeds.bronze("results")), "result_id")
    return marts.teammate_head_to_head(results, feeds.silver("races"))


def qualifying_gap_to_pole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race and driver: best qualifying time, pole time and the gap in milliseconds."""
    return marts.qualifying_gap_to_pole(FeedFolder(spark, data_dir).silver("qualifying"))


def lap_time_quantiles_per_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile lap time per circuit."""
    feeds = FeedFolder(spark, data_dir)
    return marts.lap_time_quantiles_per_circuit(feeds.silver("lap_times"), feeds.race_lookup())


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and overwrite the four gold tables; report their row counts."""
    lake = run_lake(spark, "gold_refresh")
    feeds = CleanedOnce(FeedFolder(spark, data_dir), GOLD_FEEDS)
    refresh_gold(lake, feeds)
    return _row_counts(lake, GOLD_TABLES)


def _row_counts(lake: Lake, tables: tuple[str, ...]) -> DataFrame:
    frames = [
        lake.read("gold", t).agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def gold_compaction(spark: SparkSession, data_dir: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Store the three summaries, then rewrite each as files of about ``target_bytes``."""
    lake = run_lake(spark, "gold_compaction")
    feeds = CleanedOnce(FeedFolder(spark, data_dir), CLUSTER_FEEDS)
    tables = tuple(CLUSTER_KEYS)
    refresh_gold(lake, feeds, tables)
    counts = {}
    for t in tables:
        _, after = lake.compact("gold", t, target_bytes)
        counts[t] = after
    frames = [
        lake.read("gold", t)
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count", F.lit(counts[t]).cast("bigint").alias("file_count"))
        for t in tables
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def gold_clustering(spark: SparkSession, data_dir: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Store the three summaries clustered by id; report each file's id range and rows."""
    lake = run_lake(spark, "gold_clustering")
    feeds = CleanedOnce(FeedFolder(spark, data_dir), CLUSTER_FEEDS)
    refresh_gold(lake, feeds, tuple(CLUSTER_KEYS))
    out = None
    for t, key in CLUSTER_KEYS.items():
        lake.cluster("gold", t, key, target_bytes)
        per_file = (
            lake.read("gold", t)
            .groupBy(F.col("_metadata.file_path").alias("file"))
            .agg(F.min(key).alias("min_id"), F.max(key).alias("max_id"), F.count("*").alias("row_count"))
            .select(F.lit(t).alias("table_name"), F.col("min_id").cast("bigint"), F.col("max_id").cast("bigint"), "row_count")
        )
        out = per_file if out is None else out.unionByName(per_file)
    return out
