WITH once AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds AS ms
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY ingestion_date DESC, milliseconds ASC NULLS LAST) AS n
        FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)
  WHERE n = 1
),
placed AS (
  SELECT *, CAST(1 + (SELECT count(DISTINCT p.lap) FROM pit_stops p WHERE p.raceId = race_id AND p.driverId = driver_id AND p.lap < once.lap) AS INT) AS stint
  FROM once
)
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps, avg(ms) AS avg_lap_time,
  CASE WHEN count(ms) > 1 THEN (count(ms) * sum(ms * lap) - sum(ms) * sum(lap) FILTER (ms IS NOT NULL)) / (count(ms) * sum(lap * lap) FILTER (ms IS NOT NULL) - pow(sum(lap) FILTER (ms IS NOT NULL), 2)) END AS drift_ms
FROM placed GROUP BY race_id, driver_id, stint
