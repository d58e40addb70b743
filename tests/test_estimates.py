"""Sketch-based estimates stay within their stated error of brute-force answers."""

from __future__ import annotations

import math

from paddock.plans import gold
from tests.compare import duckdb_frame

SILVER_LAPS_WITH_CIRCUIT = """
WITH laps AS (
  SELECT DISTINCT raceId, driverId, lap, position, time, milliseconds, ingestion_date FROM lap_times
  WHERE NOT (raceId IS NULL AND driverId IS NULL AND lap IS NULL AND position IS NULL AND time IS NULL AND milliseconds IS NULL)
), races_latest AS (
  SELECT raceId, max(circuitId) AS circuit_id FROM (
    SELECT *, max(ingestion_date) OVER (PARTITION BY raceId) AS latest FROM (
      SELECT DISTINCT * FROM races
      WHERE NOT (raceId IS NULL AND year IS NULL AND round IS NULL AND circuitId IS NULL AND name IS NULL
                 AND date IS NULL AND time IS NULL AND url IS NULL)
    ) WHERE raceId IS NOT NULL
  ) WHERE ingestion_date = latest GROUP BY raceId
)
SELECT r.circuit_id, l.milliseconds FROM laps l JOIN races_latest r ON l.raceId = r.raceId
WHERE l.milliseconds IS NOT NULL
"""

EXACT_DRIVERS = """
WITH races_latest AS (
  SELECT raceId, max(year) AS season FROM (
    SELECT *, max(ingestion_date) OVER (PARTITION BY raceId) AS latest FROM races WHERE raceId IS NOT NULL
  ) WHERE ingestion_date = latest GROUP BY raceId
)
SELECT s.season, count(DISTINCT r.driverId) AS drivers FROM results r JOIN races_latest s ON r.raceId = s.raceId
GROUP BY s.season
"""


def test_distinct_drivers_within_five_percent(spark, sf001):
    exact = {r.season: r.drivers for r in duckdb_frame(EXACT_DRIVERS, sf001).itertuples()}
    got = {r["season"]: r["drivers"] for r in gold.approx_distinct_drivers_per_season(spark, sf001).collect()}
    assert set(got) == set(exact)
    for season, n in exact.items():
        assert abs(got[season] - n) <= 0.05 * n, (season, got[season], n)


def test_lap_time_quantiles_within_rank_error(spark, sf001):
    laps = duckdb_frame(SILVER_LAPS_WITH_CIRCUIT, sf001)
    got = {r["circuit_id"]: (r["p50_ms"], r["p90_ms"]) for r in gold.lap_time_quantiles_per_circuit(spark, sf001).collect()}
    assert set(got) == set(laps["circuit_id"].dropna().unique())
    for circuit, values in laps.groupby("circuit_id")["milliseconds"]:
        ordered = sorted(values)
        n = len(ordered)
        for q, estimate in zip((0.5, 0.9), got[circuit]):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == estimate]
            assert ranks, (circuit, q, estimate)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (circuit, q)


SILVER_STOPS_WITH_CIRCUIT = """
WITH stops AS (
  SELECT DISTINCT raceId, driverId, stop, lap,
         CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN time END AS clock,
         CASE WHEN regexp_full_match(duration, '[0-9]+(\\.[0-9]+)?') THEN CAST(duration AS DOUBLE) END AS duration,
         milliseconds, ingestion_date
  FROM pit_stops
  WHERE NOT (raceId IS NULL AND driverId IS NULL AND stop IS NULL AND lap IS NULL AND time IS NULL
             AND duration IS NULL AND milliseconds IS NULL)
), races_latest AS (
  SELECT raceId, max(circuitId) AS circuit_id FROM (
    SELECT *, max(ingestion_date) OVER (PARTITION BY raceId) AS latest FROM races WHERE raceId IS NOT NULL
  ) WHERE ingestion_date = latest GROUP BY raceId
)
SELECT r.circuit_id, s.duration FROM stops s JOIN races_latest r ON s.raceId = r.raceId WHERE s.duration IS NOT NULL
"""


def test_median_pit_stop_within_rank_error(spark, sf001):
    stops = duckdb_frame(SILVER_STOPS_WITH_CIRCUIT, sf001)
    got = {r["circuit_id"]: r for r in gold.pit_stop_loss_per_circuit(spark, sf001).collect()}
    for circuit, values in stops.groupby("circuit_id")["duration"]:
        ordered = sorted(values)
        n = len(ordered)
        estimate = got[circuit]["median_stop_s"]
        ranks = [i + 1 for i, v in enumerate(ordered) if v == estimate]
        assert ranks and min(abs(r - math.ceil(0.5 * n)) for r in ranks) <= 0.01 * n + 1e-9, circuit
        share = got[circuit]["stop_share_of_lap"]
        lap = got[circuit]["avg_lap_ms"]
        assert share is None or abs(share - estimate * 1000 / lap) < 1e-9
