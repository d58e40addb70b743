"""Questions about drivers and teams over all seasons: their strength, their details at a moment, and who is who."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.session import stored
from paddock.sources.feeds import STAMP


def driver_and_team_strength(latest_results: DataFrame) -> DataFrame:
    """Split finishing positions into a base, an effect per driver and one per team.

    The effects minimise the squared errors plus the squared effects.  Given
    the teams' effects, each driver's follows from that driver's own sums, so
    the drivers, whose number grows with the data, are eliminated in Spark.
    What is left is one equation per team: the sums for pairs of teams are
    gathered and solved at once.  They are few, as teams are.
    """
    used = latest_results.dropna(subset=["driver_id", "constructor_id", "position"])
    pairs = used.groupBy("driver_id", F.col("constructor_id").alias("team")).agg(F.count("*").alias("n"), F.sum("position").alias("s"))
    pairs = stored(pairs, "driver-team-sums")
    drivers = pairs.groupBy("driver_id").agg(F.sum("n").alias("all_n"), F.sum("s").alias("all_s"))
    # The base is one more column that every result is in; its team is NULL.
    columns = pairs.select("driver_id", "team", "n").unionByName(drivers.select("driver_id", F.lit(None).cast("bigint").alias("team"), F.col("all_n").alias("n")))
    shared = columns.join(drivers, "driver_id").withColumn("part", F.col("n") / (F.col("all_n") + 1))
    taken = shared.groupBy("team").agg(F.sum(F.col("part") * F.col("all_s")).alias("s")).toPandas()
    other = columns.withColumnsRenamed({"team": "other", "n": "m"})
    products = shared.join(other, "driver_id").groupBy("team", "other").agg(F.sum(F.col("part") * F.col("m")).alias("x")).toPandas()
    teams = pairs.groupBy("team").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).orderBy("team").toPandas()

    place = {team: i for i, team in enumerate(teams["team"], 1)}
    at = lambda column: np.array([0 if pd.isna(team) else place[team] for team in column], int)
    left, right = np.zeros((len(place) + 1,) * 2), np.zeros(len(place) + 1)
    n, s = teams["n"].to_numpy(float), teams["s"].to_numpy(float)
    left[0, 0], left[0, 1:], left[1:, 0], right[0], right[1:] = n.sum(), n, n, s.sum(), s
    left[np.arange(1, len(n) + 1), np.arange(1, len(n) + 1)] = n + 1
    left[at(products["team"]), at(products["other"])] -= products["x"].to_numpy(float)
    right[at(taken["team"])] -= taken["s"].to_numpy(float)
    base, *effects = np.linalg.solve(left, right).tolist() if place else [0.0]

    effect = latest_results.sparkSession.createDataFrame(list(zip(place, effects)), "team bigint, effect double")
    of_driver = pairs.join(F.broadcast(effect), "team").groupBy("driver_id").agg(
        F.sum("n").alias("results"), F.sum("s").alias("s"), F.sum(F.col("n") * F.col("effect")).alias("e"))
    own = (F.col("s") - F.col("results") * base - F.col("e")) / (F.col("results") + 1)
    of_team = pairs.groupBy("team").agg(F.sum("n").alias("results"), F.sum("s").alias("s")).join(F.broadcast(effect), "team")
    mean = (F.col("s") / F.col("results")).alias("avg_position")
    return of_driver.select(F.lit("driver").alias("entity"), F.col("driver_id").alias("entity_id"), "results", mean, (base + own).alias("adjusted_position")).unionByName(
        of_team.select(F.lit("team").alias("entity"), F.col("team").alias("entity_id"), "results", mean, (base + F.col("effect")).alias("adjusted_position")))


def _valid_then(rows: DataFrame, history: DataFrame, who: str) -> DataFrame:
    """``rows`` with name and nationality of the version of ``who`` that was valid at their load."""
    label = who.removesuffix("_id")
    versions = history.select(
        F.col(who).alias("_id"), "start_date", "end_date", F.col("name").alias(f"{label}_name"), F.col("nationality").alias(f"{label}_nationality"))
    then = (F.col("start_date") <= F.col(STAMP)) & (F.col("end_date").isNull() | (F.col("end_date") > F.col(STAMP)))
    return rows.join(versions, (F.col(who) == F.col("_id")) & then, "left").drop("_id", "start_date", "end_date")


def results_named_as_of_load(results: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Every result with the driver and team details valid when it was loaded; NULL where none were.

    An id's versions follow each other without overlap, so no row is multiplied.
    """
    rows = results.select("result_id", "race_id", "driver_id", "constructor_id", "position", "points", STAMP)
    return _valid_then(_valid_then(rows, drivers, "driver_id"), constructors, "constructor_id")


@F.pandas_udf(StringType())
def plain_name(name: pd.Series) -> pd.Series:
    """Names without regard to case, accents and white space."""
    def plain(text: str) -> str:
        letters = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
        return "".join(c for c in letters if not unicodedata.category(c).startswith("M") and not c.isspace())
    return name.map(plain, na_action="ignore")


def smallest_linked(links: DataFrame) -> DataFrame:
    """Per ``node`` of ``links`` (node, hub) the smallest node that it is linked to through any hubs.

    In each round a node takes the smallest label around its hubs, and then
    that label's own label, until none changes.
    """
    labels = stored(links.select("node", F.col("node").alias("label")).distinct(), "labels")
    while True:
        around = links.join(labels, "node").groupBy("hub").agg(F.min("label").alias("label"))
        nearest = stored(links.join(around, "hub").groupBy("node").agg(F.min("label").alias("label")), "labels")
        onward = nearest.select(F.col("node").alias("label"), F.col("label").alias("further"))
        now = stored(nearest.join(onward, "label").select("node", F.col("further").alias("label")), "labels")
        if now.join(labels, ["node", "label"], "left_anti").isEmpty():
            return now
        labels = now


def driver_identity_matches(drivers: DataFrame) -> DataFrame:
    """Per driver id: the lowest id of the same person, and how many ids that person has.

    Ids belong to one person if they share a plain name and date of birth,
    directly or through other ids.  Takes driver rows with one full name.
    """
    rows = drivers.filter("driver_id IS NOT NULL").select("driver_id", "name", "dob").distinct()
    named = rows.filter("dob IS NOT NULL AND dob <> '\\\\N'").withColumn("name", plain_name("name")).filter("name <> ''")
    links = stored(named.select(F.col("driver_id").alias("node"), F.struct("name", "dob").alias("hub")).distinct(), "names")
    person = rows.select("driver_id").distinct().join(smallest_linked(links), F.col("driver_id") == F.col("node"), "left").select(
        "driver_id", F.coalesce("label", "driver_id").alias("person_id"))
    return person.join(person.groupBy("person_id").agg(F.count("*").alias("ids")), "person_id").select("driver_id", "person_id", "ids")
