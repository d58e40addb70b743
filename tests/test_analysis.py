"""Estimates and searches against brute force, on the odd folder and on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from paddock.operators import entrants, race_analysis
from paddock.plans import analysis, silver


def test_strength_equals_a_dense_solution(spark, odd):
    found = {(r.entity, r.entity_id): r for r in analysis.driver_and_team_strength(spark, odd).collect()}
    rows = silver.results_upsert_latest(spark, odd).select("driver_id", "constructor_id", "position").dropna().collect()
    drivers, teams = (sorted({r[i] for r in rows}) for i in (0, 1))
    size = 1 + len(drivers) + len(teams)
    table = np.zeros((len(rows), size))
    for line, r in zip(table, rows):
        line[[0, 1 + drivers.index(r[0]), 1 + len(drivers) + teams.index(r[1])]] = 1
    places = np.array([r[2] for r in rows], float)
    penalty = np.diag([0.0] + [1.0] * (size - 1))
    base, *effects = np.linalg.solve(table.T @ table + penalty, table.T @ places)
    entities = [("driver", d) for d in drivers] + [("team", t) for t in teams]
    assert set(found) == set(entities)
    for i, (entity, effect) in enumerate(zip(entities, effects), 1):
        mine = places[table[:, i] == 1]
        assert found[entity].results == len(mine) and found[entity].avg_position == pytest.approx(mine.mean())
        assert found[entity].adjusted_position == pytest.approx(base + effect, abs=1e-8)


def test_strength_of_nobody(spark):
    none = spark.createDataFrame([(None, 1, 1), (1, 1, None)], "driver_id long, constructor_id long, position int")
    assert entrants.driver_and_team_strength(none).count() == 0


def _cheapest_split(times):
    """All splits, cheapest first, then fewest phases, then earliest changes."""
    n = len(times)
    penalty = float(np.mean(np.diff(times) ** 2) * np.log(n)) if n > 1 else 0.0
    found = []
    for cuts in range(2 ** (n - 1)):
        ends = [i + 1 for i in range(n - 1) if cuts >> i & 1] + [n]
        cost = sum(((times[a:b] - times[a:b].mean()) ** 2).sum() + penalty for a, b in zip([0, *ends], ends))
        found.append((round(cost, 6), len(ends), ends))
    return min(found)[2]


def test_phases_are_the_cheapest_split():
    rng = random.Random(2)
    for _ in range(150):
        level, times = 0, []
        for _ in range(rng.randint(1, 10)):
            level = rng.choice([level, level, level, 0, 50])
            times.append(90_000.0 + level + rng.randint(0, 3))
        assert race_analysis.phases(np.array(times)) == _cheapest_split(np.array(times))
    assert race_analysis.phases(np.full(40, 9.0)) == [40] and race_analysis.phases(np.array([])) == []


def test_phases_leave_out_laps_around_stops_and_without_time(spark, odd):
    laps = {(r.race_id, r.driver_id): 0 for r in analysis.pace_change_points(spark, odd).collect()}
    for r in analysis.pace_change_points(spark, odd).collect():
        laps[r.race_id, r.driver_id] += r.laps
    rows = {}
    for r in sorted(spark.read.parquet(f"{odd}/lap_times.parquet").dropna(subset=["raceId", "driverId", "lap"]).collect(), key=lambda r: (r.ingestion_date, -(r.milliseconds if r.milliseconds == r.milliseconds and r.milliseconds is not None else float("inf")))):
        rows[r.raceId, r.driverId, r.lap] = r.milliseconds
    stops = {(r.raceId, r.driverId, r.lap + i) for r in spark.read.parquet(f"{odd}/pit_stops.parquet").dropna(subset=["raceId", "driverId", "lap"]).collect() for i in (0, 1)}
    want = {}
    for key, ms in rows.items():
        if ms is not None and ms == ms and key not in stops:
            want[key[:2]] = want.get(key[:2], 0) + 1
    assert laps == want


def test_medians_are_exact(spark):
    rng = random.Random(4)
    groups = {k: [float(rng.randint(0, 9)) for _ in range(n)] for k, n in ((1, 1), (2, 2), (3, 301), (4, 100), (None, 7))}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in [*values, None]], "k int, v double")
    found = dict(race_analysis.exact_median(rows, ["k"], "v", "m").collect())
    assert found == {k: float(np.median(values)) for k, values in groups.items()}


def test_names_are_one_through_other_ids(spark):
    rows = [(9, "José  Pérez", "1990-01-01"), (4, "JOSE PEREZ", "1990-01-01"), (4, "Pepe", "1990-01-01"), (7, "pe pe", "1990-01-01"), (2, "Pepe", "1991-01-01"),
            (1, "Groß", "\\N"), (3, "GROSS", "\\N"), (5, "Groß", "1"), (6, "GROSS", "1"), (8, " ", "1"), (10, "", "1"), (None, "Pepe", "1991-01-01"), (11, None, None)]
    found = entrants.driver_identity_matches(spark.createDataFrame(rows, "driver_id long, name string, dob string")).collect()
    assert {r.driver_id: (r.person_id, r.ids) for r in found} == {
        9: (4, 3), 4: (4, 3), 7: (4, 3), 2: (2, 1), 1: (1, 1), 3: (3, 1), 5: (5, 2), 6: (5, 2), 8: (8, 1), 10: (10, 1), 11: (11, 1)}


def test_long_chains_of_links_end_at_their_smallest_node(spark):
    order = random.Random(1).sample(range(60), 60)
    links = spark.createDataFrame([(n, hub) for hub, pair in enumerate(zip(order, order[1:])) for n in pair], "node long, hub long")
    assert {r.label for r in entrants.smallest_linked(links).collect()} == {0}


def test_runs_of_equal_length_are_split_together():
    rng = np.random.default_rng(5)
    runs = np.where(rng.random((30, 1)) < 0.5, 90.0, 80.0) + rng.integers(0, 3, (30, 7)) + np.arange(7) // 3 * rng.integers(0, 9, (30, 1))
    ends = race_analysis.phase_ends(runs)
    for times, end in zip(runs, ends):
        found, at = [], 0
        while at < len(times):
            at = int(end[at])
            found.append(at)
        assert found == _cheapest_split(times)


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_laps_are_shuffled_once_for_phases_and_once_more_for_pace(spark):
    stamp = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    laps = spark.createDataFrame(
        [(1, d, lap, 90.0 + d + (lap > 4), stamp) for d in (1, 2) for lap in range(1, 9)],
        "race_id long, driver_id long, lap int, milliseconds double, ingestion_date timestamp")
    stops = spark.createDataFrame([(1, 1, 4)], "race_id long, driver_id long, lap int")
    phases = race_analysis.pace_change_points(laps, stops)
    assert _shuffles(phases) <= 2  # laps and stops
    assert sorted((r.driver_id, r.first_lap, r.last_lap, r.laps) for r in phases.collect()) == [(1, 1, 3, 3), (1, 6, 8, 3), (2, 1, 4, 4), (2, 5, 8, 4)]
    pace = race_analysis.relative_pace(laps, spark.createDataFrame([(1, 2026)], "race_id long, season int"))
    assert _shuffles(pace) <= 1
    assert {r.driver_id: (r.season, r.laps, round(r.relative_pace, 6)) for r in pace.collect()} == {
        1: (2026, 8, round(91.5 / 92, 6)), 2: (2026, 8, round(92.5 / 92, 6))}
