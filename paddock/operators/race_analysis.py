"""Questions about single races and laps: overtakes, pit-lane overlaps, pace and where feeds disagree.

The functions take typed feed rows in snake case, before copies are removed,
because a lap, stop or result that was delivered again counts once, as its
latest delivery has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import clock_seconds, with_load_date
from paddock.session import stored
from paddock.sources.feeds import STAMP

LAP = ["race_id", "driver_id", "lap"]
#: Length of the time buckets through which overlapping pit stops meet.
BUCKET_MS = 60_000


def latest_delivery(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key (none for NULL keys) with ``values`` from its latest load.

    Of several rows in that load the one with the lowest values counts, NULL
    last.  A partial aggregation, so a key that was delivered very often costs
    no more than others.
    """
    order = [x for c in values for x in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    first = F.min(F.struct((-F.unix_micros(STAMP)).alias("_age"), *order))
    return rows.dropna(subset=keys).groupBy(*keys).agg(first.alias("_first")).select(*keys, *[f"_first.{c}" for c in values])


def _by_driver(laps: DataFrame, *values: str) -> DataFrame:
    """Laps with a full key, each driver's laps of one race in one place: what follows needs no further shuffle."""
    return laps.dropna(subset=LAP).select(*LAP, *values, STAMP).repartition("race_id", "driver_id")


def exact_median(rows: DataFrame, keys: list[str], value: str, name: str, count: str | None = None) -> DataFrame:
    """The exact median of ``value`` per key: the middle value or the mean of the two middle ones.

    ``count`` names a further column for the number of values, if wanted.

    Equal values are counted first, within each task, so what is put in order
    for a key is its different values: for lap times to the millisecond, few,
    however many laps a race has.  NULL keys are a group of their own.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({"_upto": F.sum("_n").over(upto), "_all": F.sum("_n").over(group)})
    middle = [F.min(F.when(2 * F.col("_upto") >= F.col("_all") + more, F.col(value))) for more in (0, 1)]
    number = [F.max("_all").alias(count)] if count else []
    return ranked.groupBy(*keys).agg(((middle[0] + middle[1]) / 2).alias(name), *number)


def relative_pace(laps: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per driver and season: used laps and the median of lap time over the race's median lap time.

    ``lookup`` gives each race its season; laps of other races are left out,
    and so are those without a time above 0.
    """
    used = latest_delivery(_by_driver(laps, "milliseconds"), LAP, ["milliseconds"]).filter((F.col("milliseconds") > 0) & ~F.isnan("milliseconds"))
    used = stored(used.drop("lap"), "used-laps")
    typical = exact_median(used, ["race_id"], "milliseconds", "_typical").join(lookup.select("race_id", "season"), "race_id")
    # Stored, so that the join knows how small this table is and can leave the laps where they are.
    typical = stored(typical, "typical-laps")
    ratios = used.join(typical, "race_id").select("driver_id", "season", (F.col("milliseconds") / F.col("_typical")).alias("_ratio"))
    # Hardly any two ratios are equal, so a driver's season is brought together before they are counted.
    pace = exact_median(ratios.repartition("driver_id", "season"), ["driver_id", "season"], "_ratio", "relative_pace", "laps")
    return pace.select("driver_id", "season", "laps", "relative_pace")


def overtakes_per_lap(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Per race and lap: drivers compared with the lap before, and pairs of them whose order was reversed.

    Drivers with a stop on either lap are left out.  The compared drivers of
    one lap, a race's field at most, are put in their old order; each is then
    held against those who were ahead.
    """
    order = latest_delivery(laps.filter("position IS NOT NULL"), LAP, ["position"])
    before = order.select("race_id", "driver_id", (F.col("lap") + 1).alias("lap"), F.col("position").alias("was"))
    stopped = stops.dropna(subset=LAP).select("race_id", "driver_id", F.explode(F.array("lap", F.col("lap") + 1)).alias("lap"))
    field = order.join(before, LAP).join(stopped.distinct(), LAP, "left_anti").groupBy("race_id", "lap").agg(
        F.sort_array(F.collect_list(F.struct("was", "position"))).alias("_field"))
    passed = F.transform("_field", lambda b: F.size(F.filter("_field", lambda a: (a["was"] < b["was"]) & (a["position"] > b["position"]))))
    count = F.aggregate(passed, F.lit(0).cast("bigint"), lambda total, n: total + n)
    return field.select("race_id", "lap", F.size("_field").cast("bigint").alias("drivers"), count.alias("overtakes"))


def pit_lane_overlaps(stops: DataFrame, results: DataFrame) -> DataFrame:
    """Pairs of stops by different drivers of a race that overlapped, and whether both drive for one team.

    ``stops`` has the clock time as text.  Every stop is put into each time
    bucket that it touches, and a pair meets in the bucket where its later stop
    starts, so a race's stops are not all compared with each other.
    """
    stop = latest_delivery(stops, ["race_id", "driver_id", "stop"], ["time", "milliseconds"])
    start = clock_seconds("time") * 1000
    stop = stop.filter("milliseconds > 0").select("race_id", "driver_id", "stop", start.alias("start"), (start + F.col("milliseconds")).alias("end")).dropna()
    bucket = lambda c: F.floor(F.col(c) / BUCKET_MS)
    early, late = (stop.withColumnsRenamed({c: f"{side}_{c}" for c in ("driver_id", "stop", "start", "end")}) for side in ("e", "l"))
    early = early.withColumn("bucket", F.explode(F.sequence(bucket("e_start"), bucket("e_end"))))
    late = late.withColumn("bucket", bucket("l_start"))
    # Of two that start together, the one of the lower driver counts as early.
    first = (F.col("e_start") < F.col("l_start")) | (F.col("e_start") == F.col("l_start")) & (F.col("e_driver_id") < F.col("l_driver_id"))
    met = early.join(late, ["race_id", "bucket"]).filter(first & (F.col("e_end") > F.col("l_start")) & (F.col("e_driver_id") != F.col("l_driver_id")))
    lower = F.col("e_driver_id") < F.col("l_driver_id")
    pairs = met.select(
        "race_id",
        F.least("e_driver_id", "l_driver_id").alias("driver_a"), F.when(lower, F.col("e_stop")).otherwise(F.col("l_stop")).alias("stop_a"),
        F.greatest("e_driver_id", "l_driver_id").alias("driver_b"), F.when(lower, F.col("l_stop")).otherwise(F.col("e_stop")).alias("stop_b"),
        (F.least("e_end", "l_end") - F.col("l_start")).cast("bigint").alias("overlap_ms"))
    teams = results.select("race_id", "constructor_id", "driver_id").dropna().distinct()
    mates = teams.withColumnRenamed("driver_id", "driver_a").join(teams.withColumnRenamed("driver_id", "driver_b"), ["race_id", "constructor_id"])
    mates = mates.filter("driver_a < driver_b").select("race_id", "driver_a", "driver_b").distinct().withColumn("_mates", F.lit(True))
    return pairs.join(mates, ["race_id", "driver_a", "driver_b"], "left").select(
        "race_id", "driver_a", "stop_a", "driver_b", "stop_b", "overlap_ms", F.coalesce("_mates", F.lit(False)).alias("same_team"))


def results_against_laps(latest_results: DataFrame, laps: DataFrame) -> DataFrame:
    """Drivers and races whose result and recorded laps disagree on laps or time, stamped with the run's date.

    Takes one row per result.  Only races that both sides know are compared.
    """
    known = latest_results.dropna(subset=["race_id", "driver_id"])
    order = F.struct(F.col("position_order").isNull().alias("_no"), "position_order", "result_id", "laps", "milliseconds")
    result = known.groupBy("race_id", "driver_id").agg(F.min(order).alias("r")).select(
        "race_id", "driver_id", F.col("r.laps").alias("result_laps"), F.col("r.milliseconds").alias("result_ms"), F.lit(True).alias("_result"))
    time = F.when(~F.isnan("milliseconds"), F.col("milliseconds"))
    lap = latest_delivery(laps, LAP, ["milliseconds"]).groupBy("race_id", "driver_id").agg(
        F.count("*").alias("recorded_laps"), F.when(F.count(time) == F.count("*"), F.sum(time)).alias("recorded_ms"))
    races = result.select("race_id").distinct().join(lap.select("race_id").distinct(), "race_id")
    both = result.join(lap, ["race_id", "driver_id"], "full").join(races, "race_id", "left_semi")
    differs = ~F.col("result_laps").eqNullSafe(F.col("recorded_laps")) | (F.abs(F.col("result_ms") - F.col("recorded_ms")) >= 1)
    return with_load_date(both.filter(F.coalesce(differs, F.lit(False))).select("race_id", "driver_id", "result_laps", "recorded_laps", "result_ms", "recorded_ms"))


def phase_ends(times: np.ndarray) -> np.ndarray:
    """Per run (a row of successive lap times) and lap: where a phase that starts there ends, so that the total cost is smallest.

    A phase costs the squared differences from its mean, plus 2 * v * ln(n)
    with v half the mean squared difference between successive laps.  Ties go
    to fewer phases, then to earlier changes.
    """
    runs, n = times.shape
    if n < 2:
        return np.full((runs, n), n)
    penalty = np.mean(np.diff(times) ** 2, axis=1) * np.log(n)
    centred = times - times.mean(axis=1, keepdims=True)
    total, squares = (np.concatenate([np.zeros((runs, 1)), x.cumsum(axis=1)], axis=1) for x in (centred, centred**2))
    slack = 1e-12 * np.maximum(squares[:, -1], 1.0)  # what rounding may make of equal costs
    cost, number, end = np.zeros((runs, n + 1)), np.zeros((runs, n + 1), int), np.zeros((runs, n), int)
    every = np.arange(runs)
    for i in range(n - 1, -1, -1):  # the cheapest way from lap i to the end
        ways = squares[:, i + 1 :] - squares[:, i, None] - (total[:, i + 1 :] - total[:, i, None]) ** 2 / np.arange(1, n - i + 1) + cost[:, i + 1 :]
        near = ways <= (ways.min(axis=1) + slack)[:, None]
        best = np.where(near, number[:, i + 1 :], n + 1).argmin(axis=1)
        end[:, i] = i + 1 + best
        cost[:, i], number[:, i] = ways[every, best] + penalty, number[every, i + 1 + best] + 1
    return end


def phases(times: np.ndarray) -> list[int]:
    """Where each phase of successive lap times ends."""
    ends, at, end = [], 0, phase_ends(np.asarray(times, float)[None])[0]
    while at < len(end):
        at = int(end[at])
        ends.append(at)
    return ends


def _phases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Splits all runs of a batch that have equally many laps at once."""
    for batch in batches:
        run = batch["run"].flatten()
        lap, times = (run.field(c).to_numpy(zero_copy_only=False) for c in ("lap", "milliseconds"))
        sizes = batch["run"].value_lengths().to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        opens = np.zeros(len(times), bool)  # laps that open a phase
        for n in np.unique(sizes[sizes > 0]):
            at = starts[sizes == n]
            end, going, i = phase_ends(times[at[:, None] + np.arange(n)]), np.arange(len(at)), np.zeros(len(at), int)
            while len(going):
                opens[at[going] + i] = True
                i = end[going, i]
                going, i = going[i < n], i[i < n]
        first = np.flatnonzero(opens)
        after = np.append(first[1:], len(times))
        of = np.repeat(np.arange(len(sizes)), sizes)[first]
        phase = np.arange(len(first)) - np.searchsorted(of, of) + 1
        mean = np.add.reduceat(times, first) / (after - first) if len(first) else np.zeros(0)
        keys = [batch[c].take(pa.array(of, pa.int64())) for c in ("race_id", "driver_id")]
        found = [pa.array(x, kind) for x, kind in (
            (phase, pa.int32()), (lap[first], pa.int32()), (lap[after - 1], pa.int32()), (after - first, pa.int64()), (mean, pa.float64()))]
        yield pa.RecordBatch.from_arrays([*keys, *found], names=["race_id", "driver_id", "phase", "first_lap", "last_lap", "laps", "avg_lap_time"])


def pace_change_points(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Per race and driver: phases of even pace, without laps that have no time or a stop on them or just before.

    Spark brings each driver's laps of one race together; the splits of such
    short runs are found in Python.
    """
    driver = ["race_id", "driver_id"]
    timed = latest_delivery(_by_driver(laps, "milliseconds"), LAP, ["milliseconds"]).filter(F.col("milliseconds").isNotNull() & ~F.isnan("milliseconds"))
    runs = timed.groupBy(*driver).agg(F.sort_array(F.collect_list(F.struct("lap", "milliseconds"))).alias("run"))
    stopped = stops.dropna(subset=LAP).groupBy(*driver).agg(F.collect_set("lap").alias("_stops"))
    left_out = lambda r: F.array_contains("_stops", r["lap"]) | F.array_contains("_stops", r["lap"] - 1)
    run = F.when(F.col("_stops").isNull(), F.col("run")).otherwise(F.filter("run", lambda r: ~left_out(r)))
    runs = runs.join(stopped, driver, "left").select(*driver, run.alias("run"))
    return runs.mapInArrow(_phases, "race_id long, driver_id long, phase int, first_lap int, last_lap int, laps long, avg_lap_time double")
