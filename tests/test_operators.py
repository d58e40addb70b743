"""Small hand-built cases for the scalar functions, cleaning and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions.columns import (
    at_clock_time,
    full_name,
    normalize_time,
    plain_decimal,
    rescued_json,
    valid_coordinates,
)
from paddock.operators import marts
from paddock.sources.feeds import FEEDS, blank_record, conform, to_bronze

UTC = dt.timezone.utc


def test_full_name_skips_null_parts(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None), (None, None)], "f string, s string")
    assert [r[0] for r in df.select(full_name("f", "s")).collect()] == ["A B", "A", ""]


def test_clock_time_on_a_date(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 1, 1), "06:00:00"), (dt.date(2020, 1, 1), None), (dt.date(2020, 1, 1), "\\N"),
         (dt.date(2020, 1, 1), "24:00:00"), (None, "06:00:00")],
        "d date, t string",
    )
    got = [r[0] for r in df.select(at_clock_time("d", "t")).collect()]
    assert got == [dt.datetime(2020, 1, 1, 6, 0), None, None, None, None]


def test_normalize_time_strips_first_character_unless_winner(spark):
    df = spark.createDataFrame(
        [(1, "1:30:00.000"), (2, "+5.500"), (2, "15.5"), (None, "\\N"), (3, None), (4, "+")],
        "p int, t string",
    )
    got = [r[0] for r in df.select(normalize_time("p", "t")).collect()]
    assert got == ["1:30:00.000", "5.500", "5.5", "N", None, ""]


def test_plain_decimal(spark):
    df = spark.createDataFrame([("23.456",), ("1:02.345",), ("\\N",), ("25",), (".5",), (None,)], "d string")
    assert [r[0] for r in df.select(plain_decimal("d")).collect()] == [23.456, None, None, 25.0, None, None]


def test_coordinate_bounds(spark):
    rows = [(90.0, 180.0), (-90.0, -180.0), (90.01, 0.0), (0.0, -180.01), (None, 0.0), (float("nan"), 0.0)]
    df = spark.createDataFrame(rows, "lat double, lon double")
    assert [r[0] for r in df.select(valid_coordinates("lat", "lon")).collect()] == [True, True, False, False, False, False]


def test_rescued_json_lists_lost_text_sorted(spark):
    df = spark.createDataFrame([("1:02.345", "xx"), ("23.4", "12:00:00"), (None, None)], "duration string, time string")
    typed = {"duration": plain_decimal("duration"), "time": F.lit(None).cast("timestamp")}
    originals = {"time": F.col("time"), "duration": F.col("duration")}
    got = [r[0] for r in df.select(rescued_json(originals, typed)).collect()]
    assert got == ['{"duration":"1:02.345","time":"xx"}', '{"time":"12:00:00"}', None]


def test_pit_stop_bronze_types_and_rescues(spark):
    stamp = dt.datetime(2026, 3, 1, 6, 10, tzinfo=UTC)
    raw = spark.createDataFrame(
        [(1, 2, 1, 10, "14:05:00", "23.456", 23456, stamp), (1, 2, 2, 20, "14:30:00", "1:02.345", 62345, stamp),
         (None, None, None, None, None, None, None, stamp)],
        "raceId long, driverId long, stop int, lap int, time string, duration string, milliseconds int, ingestion_date timestamp",
    )
    out = to_bronze(FEEDS["pit_stops"], conform(FEEDS["pit_stops"], raw)).orderBy("stop").collect()
    assert len(out) == 2
    assert out[0]["duration"] == 23.456 and out[0]["_rescued_data"] is None
    assert out[0]["time"] == dt.datetime(2026, 3, 1, 14, 5)
    assert out[1]["duration"] is None and out[1]["_rescued_data"] == '{"duration":"1:02.345"}'


def test_blank_record_ignores_the_stamp(spark):
    stamp = dt.datetime(2026, 3, 1, tzinfo=UTC)
    raw = spark.createDataFrame(
        [(None, None, None, None, None, None, stamp), (1, None, None, None, None, None, stamp)],
        "raceId long, driverId long, lap int, position int, time string, milliseconds double, ingestion_date timestamp",
    )
    assert [r[0] for r in raw.select(blank_record(FEEDS["lap_times"])).collect()] == [True, False]


def test_driver_performance_small_case(spark):
    results = spark.createDataFrame(
        [(10, 7, 1, 25.0), (11, 7, 3, 15.0), (12, 7, 8, 4.0), (13, 7, None, 0.0), (14, 8, None, None)],
        "race_id long, driver_id long, position int, points double",
    )
    lookup = spark.createDataFrame([(r, 2020, 1) for r in (10, 11, 12, 13, 14)], "race_id long, season int, circuit_id long")
    got = {r["driver_id"]: r for r in marts.driver_performance(results, lookup).collect()}
    assert (got[7]["total_points"], got[7]["wins"], got[7]["podiums"], got[7]["avg_position"]) == (44.0, 1, 2, 4.0)
    assert (got[8]["total_points"], got[8]["wins"], got[8]["podiums"], got[8]["avg_position"]) == (None, 0, 0, None)


def test_pitstop_summary_ignores_nulls(spark):
    pits = spark.createDataFrame([(1, 1, 1, 20.0), (1, 1, 2, None), (1, 1, None, 30.0)], "race_id long, driver_id long, stop int, duration double")
    row = marts.pitstop_summary(pits).first()
    assert (row["total_pitstops"], row["avg_pitstop_duration"]) == (2, 25.0)


def test_consolidated_keeps_lonely_and_null_keys(spark):
    pits = spark.createDataFrame([(1, 1, 1, 20.0), (None, 2, 1, 10.0)], "race_id long, driver_id long, stop int, duration double")
    laps = spark.createDataFrame([(1, 1, 1, 90000.0)], "race_id long, driver_id long, lap int, milliseconds double")
    qual = spark.createDataFrame(
        [(1, 1, 5, 3), (1, 1, 5, 4), (2, 9, 6, 1), (None, 2, 7, 2)],
        "race_id long, driver_id long, constructor_id long, position int",
    )
    out = marts.consolidated_race_data(pits, laps, qual).collect()
    keyed = [r for r in out if r["race_id"] == 1]
    assert len(keyed) == 2 and {r["position"] for r in keyed} == {3, 4}
    only_q = [r for r in out if r["race_id"] == 2]
    assert len(only_q) == 1 and only_q[0]["total_pitstops"] is None and only_q[0]["total_laps"] is None
    # NULL keys never match: the pit row and the qualifying row stay apart.
    assert len([r for r in out if r["race_id"] is None]) == 2
    assert len(out) == 5


def test_full_outer_merge_null_keys_never_match(spark):
    a = spark.createDataFrame([(None, 1)], "k long, a int")
    b = spark.createDataFrame([(None, 2)], "k long, b int")
    assert marts.full_outer_merge([a, b], ["k"]).count() == 2


def test_race_lookup_takes_latest_row(spark):
    t1 = dt.datetime(2026, 1, 5, tzinfo=UTC)
    t2 = dt.datetime(2026, 2, 5, tzinfo=UTC)
    races = spark.createDataFrame(
        [(1, 2020, 3, t1), (1, 2021, 4, t2), (2, 2019, 5, t2), (2, 2018, 6, t2), (None, 2000, 1, t1)],
        "race_id long, race_year int, circuit_id long, ingestion_date timestamp",
    )
    got = {r["race_id"]: (r["season"], r["circuit_id"]) for r in marts.race_lookup(races).collect()}
    assert got == {1: (2021, 4), 2: (2019, 6)}


def test_lap_time_parsing(spark):
    from paddock.functions.columns import lap_time_ms

    df = spark.createDataFrame([("1:23.456",), ("\\N",), ("",), (None,), ("12:05.001",), ("1:75.000",)], "q string")
    assert [r[0] for r in df.select(lap_time_ms("q")).collect()] == [83456, None, None, None, 725001, None]


def test_gap_to_pole_spans_all_entries(spark):
    q = spark.createDataFrame(
        [(1, 1, "1:30.000", "1:29.500", None), (1, 1, "1:31.000", None, None), (1, 2, "1:29.900", "\\N", ""),
         (1, 3, "\\N", None, None), (2, 4, None, None, None)],
        "race_id long, driver_id long, q1 string, q2 string, q3 string",
    )
    got = {(r["race_id"], r["driver_id"]): (r["best_ms"], r["pole_ms"], r["gap_ms"]) for r in marts.qualifying_gap_to_pole(q).collect()}
    assert got == {
        (1, 1): (89500, 89500, 0),
        (1, 2): (89900, 89500, 400),
        (1, 3): (None, 89500, None),
        (2, 4): (None, None, None),
    }


def test_season_standings_share_places_on_ties(spark):
    perf = spark.createDataFrame(
        [(1, 2020, 50.0, 2, 3), (2, 2020, 50.0, 2, 2), (3, 2020, 50.0, 1, 4), (4, 2020, 10.0, 0, 0),
         (5, 2020, None, 0, 0), (6, 2021, 5.0, 0, 1)],
        "driver_id long, season int, total_points double, wins long, podiums long",
    )
    got = {r["driver_id"]: r["standing"] for r in marts.driver_season_standings(perf).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 1}


def test_points_progression_runs_in_round_order(spark):
    t1 = dt.datetime(2026, 1, 5, tzinfo=UTC)
    t2 = dt.datetime(2026, 2, 5, tzinfo=UTC)
    races = spark.createDataFrame(
        [(10, 2020, 2, t1), (11, 2020, 1, t1), (12, 2020, None, t1), (11, 2020, 3, t2), (13, 2021, 1, t1)],
        "race_id long, race_year int, round int, ingestion_date timestamp",
    )
    results = spark.createDataFrame(
        [(10, 7, 10.0), (10, 7, 5.0), (11, 7, 1.0), (12, 7, 2.0), (13, 7, 4.0), (99, 7, 8.0)],
        "race_id long, driver_id long, points double",
    )
    got = [
        (r["season"], r["round"], r["race_id"], r["race_points"], r["points_to_date"])
        for r in marts.points_progression(results, races, "driver_id").orderBy("season", "points_to_date").collect()
    ]
    # Race 11 was re-delivered as round 3; race 12 has no round and comes last; race 99 is unknown.
    assert got == [(2020, 2, 10, 15.0, 15.0), (2020, 3, 11, 1.0, 16.0), (2020, None, 12, 2.0, 18.0), (2021, 1, 13, 4.0, 4.0)]
