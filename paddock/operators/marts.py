"""Joins and aggregates that turn silver tables into summaries.

Facts are reduced before they are joined: each fact table is first
aggregated per race (or per race and driver) with map-side partial
aggregation, and only those small partials meet the race lookup.  A race that
holds a large share of all laps is therefore combined inside each map task
and never lands whole on one reducer, and joins move partials rather than
raw rows.  Sums and counts of partials are exact; means are sum over count.

The race lookup gives each race the attributes of its latest delivered row
(latest load stamp; ties go to the largest value).  It is one row per race
and is joined without a broadcast hint: adaptive execution broadcasts it only
when its measured size is under the threshold and otherwise plans a shuffle
join, with skew splitting for hot races.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_ms, normalize_time
from paddock.sources.feeds import STAMP


def _ratio(total: Column, count: Column) -> Column:
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def race_lookup(races: DataFrame) -> DataFrame:
    """Per race: season and circuit from its latest delivered row."""
    return (
        races.filter(F.col("race_id").isNotNull())
        .groupBy("race_id")
        .agg(
            F.max(F.struct(STAMP, "race_year")).alias("_y"),
            F.max(F.struct(STAMP, "circuit_id")).alias("_c"),
        )
        .select("race_id", F.col("_y.race_year").alias("season"), F.col("_c.circuit_id").alias("circuit_id"))
    )


def lap_summary(laps: DataFrame) -> DataFrame:
    """Per race and driver: mean lap time in ms and number of laps."""
    return laps.groupBy("race_id", "driver_id").agg(
        F.avg("milliseconds").alias("avg_lap_time"),
        F.count("lap").alias("total_laps"),
    )


def pitstop_summary(pits: DataFrame) -> DataFrame:
    """Per race and driver: number of stops and mean stop duration in seconds."""
    return pits.groupBy("race_id", "driver_id").agg(
        F.count("stop").alias("total_pitstops"),
        F.avg("duration").alias("avg_pitstop_duration"),
    )


def _per_race_results(results: DataFrame, who: str) -> DataFrame:
    return results.groupBy("race_id", who).agg(
        F.sum("points").alias("_points"),
        F.count_if(F.col("position") == 1).alias("_wins"),
        F.count_if(F.col("position").between(1, 3)).alias("_podiums"),
        F.sum("position").alias("_pos_sum"),
        F.count("position").alias("_pos_n"),
    )


def driver_performance(results: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per driver and season: total points, wins, podiums and mean finishing position."""
    partial = _per_race_results(results, "driver_id").join(lookup.select("race_id", "season"), "race_id")
    return partial.groupBy("driver_id", "season").agg(
        F.sum("_points").alias("total_points"),
        F.sum("_wins").cast("bigint").alias("wins"),
        F.sum("_podiums").cast("bigint").alias("podiums"),
        _ratio(F.sum("_pos_sum"), F.sum("_pos_n")).alias("avg_position"),
    )


def constructor_standings(results: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per constructor and season: total points and wins (unranked)."""
    partial = _per_race_results(results, "constructor_id").join(lookup.select("race_id", "season"), "race_id")
    return partial.groupBy("constructor_id", "season").agg(
        F.sum("_points").alias("total_points"),
        F.sum("_wins").cast("bigint").alias("wins"),
    )


NULL_KEY_SPREAD = "_null_key_spread"


def driver_career_summary(results: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per driver over every season: span, totals and the best season by points.

    Built from the same per-race partials as driver performance, then per
    (driver, season), then per driver, so each level is a partial
    aggregation.  The best season has the most points (ties: the earlier).
    """
    per_season = (
        _per_race_results(results, "driver_id")
        .join(lookup.select("race_id", "season"), "race_id")
        .groupBy("driver_id", "season")
        .agg(
            F.sum("_points").alias("points"),
            F.sum("_wins").alias("wins"),
            F.sum("_podiums").alias("podiums"),
            F.sum("_pos_sum").alias("pos_sum"),
            F.sum("_pos_n").alias("pos_n"),
        )
    )
    best = F.max(
        F.when(
            F.col("season").isNotNull(),
            F.struct(F.coalesce(F.col("points"), F.lit(float("-inf"))).alias("p"), (-F.col("season")).alias("s")),
        )
    )
    return per_season.groupBy("driver_id").agg(
        F.count("season").alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.sum("points").alias("total_points"),
        F.sum("wins").cast("bigint").alias("wins"),
        F.sum("podiums").cast("bigint").alias("podiums"),
        _ratio(F.sum("pos_sum"), F.sum("pos_n")).alias("avg_position"),
        (-best["s"]).cast("int").alias("best_season"),
    )


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Per race and driver: best qualifying time, the race's pole time and the gap, in ms.

    The best time is the fastest valid ``M:SS.fff`` time over the driver's
    q1, q2 and q3 in every entry for that race.  The pole is a per-race
    minimum (a partial aggregation), joined back rather than computed in a
    window, so a race with very many entries is not gathered in one task.
    """
    best = (
        qualifying.filter(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())
        .select("race_id", "driver_id", F.least(*[lap_time_ms(q) for q in ("q1", "q2", "q3")]).alias("t"))
        .groupBy("race_id", "driver_id")
        .agg(F.min("t").alias("best_ms"))
    )
    pole = best.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    return best.join(pole, "race_id").select(
        "race_id", "driver_id", "best_ms", "pole_ms", (F.col("best_ms") - F.col("pole_ms")).alias("gap_ms")
    )


def season_standings(summary: DataFrame, who: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Entrants ranked within each season by total points, then wins (ties share a place).

    Ranking is done over score levels, not entrants: entrants are first
    counted per (season, points, wins) with a partial aggregation, the
    window runs over those few levels per season, and the place is joined
    back.  A season with very many entrants therefore never sends all of its
    rows through one window task.  A place is one more than the number of
    entrants with more points, or as many points and more wins; NULL points
    rank last.
    """
    # Totals may differ in their last digit from one computation to the next.
    summary = summary.withColumn("_points", F.col("total_points").cast("decimal(24,4)"))
    levels = summary.groupBy("season", "_points", "wins").agg(F.count("*").alias("_n"))
    w = (
        Window.partitionBy("season")
        .orderBy(F.col("_points").desc_nulls_last(), F.col("wins").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    places = levels.select(
        "season", "_points", "wins", (F.sum("_n").over(w) - F.col("_n") + 1).alias("standing")
    )
    s, lv = summary.alias("s"), places.alias("l")
    on = [F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}")) for c in ("season", "_points", "wins")]
    return s.join(lv, on).select(
        "s.season",
        F.col("l.standing").cast("bigint").alias("standing"),
        f"s.{who}",
        "s.total_points",
        "s.wins",
        *[f"s.{c}" for c in extra],
    )


def driver_season_standings(performance: DataFrame) -> DataFrame:
    """Each season's drivers placed by points then wins, with points, wins and podiums."""
    return season_standings(performance, "driver_id", ("podiums",))


def constructor_season_standings(standings: DataFrame) -> DataFrame:
    """Each season's teams placed by points then wins, with points and wins."""
    return season_standings(standings, "constructor_id")


def race_podiums_named(latest_results: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Per race, the classified top three with current driver and team names.

    Takes one row per result (the latest delivery of each), keeps positions
    1 to 3, then labels them; a filter, not a per-race window, so no race is
    gathered in one task.  Drivers or teams without a history keep NULL names.
    """
    d = drivers.filter(F.col("is_current")).select("driver_id", F.col("name").alias("driver_name"))
    c = constructors.filter(F.col("is_current")).select("constructor_id", F.col("name").alias("constructor_name"))
    podium = latest_results.filter(F.col("race_id").isNotNull() & F.col("position").between(1, 3))
    return (
        podium.select("race_id", "position", "result_id", "driver_id", "constructor_id", "points")
        .join(d, "driver_id", "left")
        .join(c, "constructor_id", "left")
        .select("race_id", "position", "result_id", "driver_id", "driver_name", "constructor_id", "constructor_name", "points")
    )


def pit_stop_loss_per_circuit(pits: DataFrame, laps: DataFrame, lookup: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per circuit: median stop duration (s), mean lap time (ms) and the stop's share of a lap.

    The median comes from a mergeable quantile sketch per circuit; the mean
    lap time from per-race partial sums, as in the circuit insights.  The
    share is the median stop in milliseconds over the mean lap time.
    """
    circuits = lookup.select("race_id", "circuit_id")
    stops = (
        pits.select("race_id", "duration")
        .filter(F.col("duration").isNotNull())
        .join(circuits, "race_id")
        .groupBy("circuit_id")
        .agg(F.percentile_approx("duration", 0.5, accuracy).alias("median_stop_s"))
    )
    lap = (
        laps.groupBy("race_id").agg(F.sum("milliseconds").alias("_s"), F.count("milliseconds").alias("_n"))
        .join(circuits, "race_id")
        .groupBy("circuit_id").agg(_ratio(F.sum("_s"), F.sum("_n")).alias("avg_lap_ms"))
    )
    merged = full_outer_merge([stops, lap], ["circuit_id"])
    return merged.select(
        "circuit_id",
        "median_stop_s",
        "avg_lap_ms",
        F.when(F.col("avg_lap_ms") > 0, F.col("median_stop_s") * 1000 / F.col("avg_lap_ms")).alias("stop_share_of_lap"),
    )


def race_calendar(races: DataFrame) -> DataFrame:
    """Season and round of each race from its latest delivered row (ties: the larger value)."""
    return (
        races.filter(F.col("race_id").isNotNull())
        .groupBy("race_id")
        .agg(F.max(F.struct(STAMP, "race_year", "round")).alias("_r"))
        .select("race_id", F.col("_r.race_year").alias("season"), F.col("_r.round").alias("round"))
    )


def points_progression(results: DataFrame, races: DataFrame, who: str, unnumbered_first: bool = False) -> DataFrame:
    """Per entrant (``who``) and season: points in each race and the running total, in round order.

    Results are first summed per race and entrant with a partial aggregation,
    so an entrant's rows in a season are at most the season's races however
    many result rows arrive; the running total is then a window over that
    short calendar.  Races that the calendar lacks drop out;
    those without a round come last, or first if asked.
    """
    calendar = race_calendar(races)
    by_round = F.col("round").asc_nulls_first() if unnumbered_first else F.col("round").asc_nulls_last()
    per_race = results.groupBy("race_id", who).agg(F.sum("points").alias("race_points"))
    w = (
        Window.partitionBy(who, "season")
        .orderBy(by_round, F.col("race_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_race.join(calendar, "race_id").select(
        who, "season", "round", "race_id", "race_points", F.sum("race_points").over(w).alias("points_to_date")
    )


def full_outer_merge(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Full outer join of frames on ``keys``, one merged key column each.

    NULL keys never match.  Rows with a NULL key also carry a spread value
    (a hash of the whole row) in an extra join column, so they are hashed
    across partitions instead of all landing in the one partition NULL
    hashes to; rows with full keys carry a constant there and match as
    usual.  The value is deterministic, so a recomputed task after a lost
    executor sends every row where it went before.  Each frame is read once:
    no branch is split off and recomputed.
    """
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    on = [*keys, NULL_KEY_SPREAD]
    joined = None
    for df in frames:
        tagged = df.withColumn(NULL_KEY_SPREAD, F.when(any_null, F.xxhash64(*df.columns)).otherwise(F.lit(-1)))
        joined = tagged if joined is None else joined.join(tagged, on, "full")
    return joined.drop(NULL_KEY_SPREAD)


def circuit_insights(pits: DataFrame, laps: DataFrame, results: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per circuit over all seasons: pit-stop count, mean lap time, mean finishing position."""
    circuits = lookup.select("race_id", "circuit_id")
    pit = (
        pits.groupBy("race_id").agg(F.count("stop").alias("_n"))
        .join(circuits, "race_id")
        .groupBy("circuit_id").agg(F.sum("_n").cast("bigint").alias("total_pitstops"))
    )
    lap = (
        laps.groupBy("race_id").agg(F.sum("milliseconds").alias("_s"), F.count("milliseconds").alias("_n"))
        .join(circuits, "race_id")
        .groupBy("circuit_id").agg(_ratio(F.sum("_s"), F.sum("_n")).alias("avg_lap_time"))
    )
    pos = (
        results.groupBy("race_id").agg(F.sum("position").alias("_s"), F.count("position").alias("_n"))
        .join(circuits, "race_id")
        .groupBy("circuit_id").agg(_ratio(F.sum("_s"), F.sum("_n")).alias("avg_position"))
    )
    return full_outer_merge([pit, lap, pos], ["circuit_id"]).select(
        "circuit_id", "total_pitstops", "avg_lap_time", "avg_position"
    )


def consolidated_race_data(pits: DataFrame, laps: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Per race and driver: pit and lap measures beside every qualifying entry.

    The two summaries have one row per key and are merged first, then
    written once to the checkpoint folder.  Qualifying rows are not
    aggregated, so a key with k entries gives k rows; one key may hold a
    large share of them.  The full outer join is therefore done as a left
    join of qualifying to the measures (a join adaptive execution splits
    when a key, or the NULL key, is hot) plus the measures whose key has no
    qualifying entry (an anti join against the distinct qualifying keys).
    NULL keys never match.
    """
    keys = ["race_id", "driver_id"]
    measures = full_outer_merge([pitstop_summary(pits), lap_summary(laps)], keys).checkpoint()
    q = qualifying.select("race_id", "driver_id", "constructor_id", "position")
    with_entries = q.join(measures, keys, "left")
    without_entries = measures.join(q.select(*keys).distinct(), keys, "left_anti")
    return with_entries.unionByName(without_entries, allowMissingColumns=True).select(
        "race_id",
        "driver_id",
        "total_pitstops",
        "avg_pitstop_duration",
        "avg_lap_time",
        "total_laps",
        "constructor_id",
        "position",
    )


def normalized_results(results: DataFrame) -> DataFrame:
    """Results with ``normalized_time``: winner's time as is, others minus the first character."""
    return results.withColumn("normalized_time", normalize_time("position", "time"))


ENRICHED_COLUMNS = (
    "result_id",
    "race_id",
    "driver_id",
    "constructor_id",
    "position",
    "points",
    "laps",
    "time",
    "fastest_lap",
    "fastest_lap_speed",
)


def enriched_results(results: DataFrame, drivers: DataFrame, constructors: DataFrame, current_only: bool = False) -> DataFrame:
    """Results joined to driver and constructor versions (inner joins).

    With ``current_only`` only current versions join, so each result appears
    at most once; otherwise every version joins, as a plain star join does.
    """
    if current_only:
        drivers = drivers.filter(F.col("is_current"))
        constructors = constructors.filter(F.col("is_current"))
    d = drivers.select(
        "driver_id",
        "driver_ref",
        F.col("name").alias("driver_name"),
        F.col("nationality").alias("driver_nationality"),
    )
    c = constructors.select(
        "constructor_id",
        "constructor_ref",
        F.col("name").alias("constructor_name"),
        F.col("nationality").alias("constructor_nationality"),
    )
    return (
        results.select(*ENRICHED_COLUMNS)
        .join(d, "driver_id")
        .join(c, "constructor_id")
        .select(
            *ENRICHED_COLUMNS,
            "driver_ref",
            "driver_name",
            "driver_nationality",
            "constructor_ref",
            "constructor_name",
            "constructor_nationality",
        )
    )


def season_driver_points_named(performance: DataFrame, drivers: DataFrame) -> DataFrame:
    """Driver performance rows labelled with each driver's current name and nationality."""
    current = drivers.filter(F.col("is_current")).select(
        "driver_id", F.col("name").alias("driver_name"), "nationality"
    )
    return performance.join(current, "driver_id", "left").select(
        "driver_id", "season", "driver_name", "nationality", "total_points", "wins", "podiums", "avg_position"
    )


def constructor_standings_named(standings: DataFrame, constructors: DataFrame) -> DataFrame:
    """Constructor standings labelled with each team's current name and nationality."""
    current = constructors.filter(F.col("is_current")).select(
        "constructor_id", F.col("name").alias("constructor_name"), "nationality"
    )
    return standings.join(current, "constructor_id", "left").select(
        "constructor_id", "season", "constructor_name", "nationality", "total_points", "wins"
    )


def approx_distinct_drivers_per_season(results: DataFrame, lookup: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct drivers with results per season (HyperLogLog++ sketches)."""
    return (
        results.select("race_id", "driver_id")
        .join(lookup.select("race_id", "season"), "race_id")
        .groupBy("season")
        .agg(F.approx_count_distinct("driver_id", rsd).cast("bigint").alias("drivers"))
    )


def lap_time_quantiles_per_circuit(laps: DataFrame, lookup: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile lap time per circuit from mergeable quantile sketches."""
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return (
        laps.select("race_id", "milliseconds")
        .filter(F.col("milliseconds").isNotNull())
        .join(lookup.select("race_id", "circuit_id"), "race_id")
        .groupBy("circuit_id")
        .agg(q.alias("_q"))
        .select("circuit_id", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"))
    )


def orphan_results(results: DataFrame, race_ids: DataFrame, driver_ids: DataFrame, constructor_ids: DataFrame) -> DataFrame:
    """Results whose race, driver or constructor id is NULL or unknown to its feed."""
    def marker(ids: DataFrame, col: str, flag: str) -> DataFrame:
        return ids.filter(F.col(col).isNotNull()).select(col).distinct().withColumn(flag, F.lit(True))

    flagged = (
        results.select("result_id", "race_id", "driver_id", "constructor_id", STAMP)
        .join(marker(race_ids, "race_id", "_r"), "race_id", "left")
        .join(marker(driver_ids, "driver_id", "_d"), "driver_id", "left")
        .join(marker(constructor_ids, "constructor_id", "_c"), "constructor_id", "left")
    )
    out = flagged.select(
        "result_id",
        "race_id",
        "driver_id",
        "constructor_id",
        STAMP,
        F.col("_r").isNull().alias("missing_race"),
        F.col("_d").isNull().alias("missing_driver"),
        F.col("_c").isNull().alias("missing_constructor"),
    )
    return out.filter(F.col("missing_race") | F.col("missing_driver") | F.col("missing_constructor"))


def repeated_qualifying_entries(qualifying: DataFrame) -> DataFrame:
    """(race, driver) pairs with more than one qualifying entry."""
    return (
        qualifying.filter(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.count("*").alias("entries"), F.count_distinct("position").alias("distinct_positions"))
        .filter(F.col("entries") > 1)
    )


def latest_laps(laps: DataFrame) -> DataFrame:
    """One row per race, driver and lap of bronze lap rows: the latest delivery's time (ties: the fastest)."""
    newest = F.struct(STAMP, (-F.col("milliseconds")).alias("_ms"))
    return (
        laps.filter(F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & F.col("lap").isNotNull())
        .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap")
        .agg((-F.max(newest)["_ms"]).alias("_ms"))
    )


def stint_pace(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Per race, driver and stint: its laps, mean lap time and the drift of lap times in ms per lap.

    Takes bronze lap and pit-stop rows.  A stop ends the stint with the lap it
    is recorded on.  Each driver's stop laps in a race fit in one short list,
    so laps find their stint by one join.  The drift is the slope of a
    least-squares line through the timed laps, NULL for fewer than two.
    """
    ends = (
        stops.filter(F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & F.col("lap").isNotNull())
        .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
        .agg(F.collect_set("lap").alias("_ends"))
    )
    # Sums of whole milliseconds are exact, so the slope does not depend on the order of rows.
    slope = F.expr("(count(_ms) * sum(_ms * lap) - sum(_ms) * sum(if(_ms is null, null, lap)))"
                   " / (count(_ms) * sum(if(_ms is null, null, lap * lap)) - pow(sum(if(_ms is null, null, lap)), 2))")
    before = F.filter(F.coalesce("_ends", F.array().cast("array<int>")), lambda end: end < F.col("lap"))
    return (
        latest_laps(laps).join(ends, ["race_id", "driver_id"], "left")
        .groupBy("race_id", "driver_id", (F.size(before) + 1).alias("stint"))
        .agg(
            F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").alias("laps"), F.avg("_ms").alias("avg_lap_time"),
            F.when(F.count("_ms") > 1, slope).alias("drift_ms"),
        )
    )


def race_trace(laps: DataFrame) -> DataFrame:
    """Per race, driver and lap: elapsed time and gap to the smallest elapsed time at that lap.

    Takes bronze lap rows; of repeated laps the latest delivery counts (ties:
    the fastest).  Elapsed time is NULL from the first missing or untimed lap
    on.  The running sum is a window over one driver's laps in one race; the
    leader is a partially aggregated minimum per lap, joined back.
    """
    once = latest_laps(laps.filter(F.col("lap") >= 1))
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    elapsed = once.select(
        "race_id", "driver_id", "lap", F.when(F.count("_ms").over(w) == F.col("lap"), F.sum("_ms").over(w)).alias("elapsed_ms")
    )
    leader = elapsed.groupBy("race_id", "lap").agg(F.min("elapsed_ms").alias("_first"))
    return elapsed.join(leader, ["race_id", "lap"]).select(
        "race_id", "driver_id", "lap", "elapsed_ms", (F.col("elapsed_ms") - F.col("_first")).alias("gap_ms")
    )


def teammate_head_to_head(latest_results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, team and pair of drivers: races together and how often each finished ahead.

    A driver with several results for one race and team counts with the best
    position.  Pairs form within one team in one race, a handful of drivers.
    """
    entries = (
        latest_results.filter(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
        .groupBy("race_id", "constructor_id", "driver_id").agg(F.min("position_order").alias("place"))
    )
    a = entries.withColumnsRenamed({"driver_id": "driver_a", "place": "_a"})
    b = entries.withColumnsRenamed({"driver_id": "driver_b", "place": "_b"})
    return (
        a.join(b, ["race_id", "constructor_id"]).filter("driver_a < driver_b")
        .join(race_calendar(races), "race_id")
        .groupBy("season", "constructor_id", "driver_a", "driver_b")
        .agg(F.count("*").alias("races"), F.count_if(F.col("_a") < F.col("_b")).alias("a_ahead"), F.count_if(F.col("_b") < F.col("_a")).alias("b_ahead"))
    )
