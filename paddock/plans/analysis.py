"""Analysis jobs over a feed folder: strength, pace, overtakes, pit lane, identities and cross-checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import entrants, race_analysis
from paddock.operators.history import latest_per_key
from paddock.plans.inputs import FeedFolder
from paddock.sources.feeds import FEEDS, bronze_to_silver_columns, conform


def _delivered(feeds: FeedFolder, feed: str) -> DataFrame:
    """A feed's rows as delivered, text untyped and copies included, in snake case."""
    return bronze_to_silver_columns(FEEDS[feed], conform(FEEDS[feed], feeds.raw(feed)))


def _latest_results(feeds: FeedFolder) -> DataFrame:
    return latest_per_key(_delivered(feeds, "results"), "result_id")


def driver_and_team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected finishing position of every driver in an average car and every team with an average driver."""
    return entrants.driver_and_team_strength(_latest_results(FeedFolder(spark, data_dir)))


def results_named_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results with the driver and team details that were valid when each was loaded."""
    feeds = FeedFolder(spark, data_dir)
    return entrants.results_named_as_of_load(feeds.silver("results"), feeds.driver_history(), feeds.constructor_history())


def driver_identity_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver ids that stand for one person whose name is spelled in different ways."""
    return entrants.driver_identity_matches(_delivered(FeedFolder(spark, data_dir), "drivers"))


def pit_lane_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit stops of one race that overlapped in time, and whether one crew had to serve both."""
    feeds = FeedFolder(spark, data_dir)
    return race_analysis.pit_lane_overlaps(_delivered(feeds, "pit_stops"), _delivered(feeds, "results"))


def overtakes_per_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overtakes on each lap of every race, without places that changed through pit stops."""
    feeds = FeedFolder(spark, data_dir)
    return race_analysis.overtakes_per_lap(_delivered(feeds, "lap_times"), _delivered(feeds, "pit_stops"))


def pace_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phases of even pace in every driver's race."""
    feeds = FeedFolder(spark, data_dir)
    return race_analysis.pace_change_points(_delivered(feeds, "lap_times"), _delivered(feeds, "pit_stops"))


def driver_relative_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and season, the typical lap time relative to the typical lap of the same race."""
    feeds = FeedFolder(spark, data_dir)
    return race_analysis.relative_pace(_delivered(feeds, "lap_times"), feeds.race_lookup())


def results_against_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers and races whose result disagrees with the recorded laps."""
    feeds = FeedFolder(spark, data_dir)
    return race_analysis.results_against_laps(_latest_results(feeds), _delivered(feeds, "lap_times"))
