WITH once AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds AS ms
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY ingestion_date DESC, milliseconds ASC NULLS LAST) AS n
        FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap >= 1)
  WHERE n = 1
),
elapsed AS (
  SELECT race_id, driver_id, lap, CASE WHEN count(ms) OVER w = lap THEN sum(ms) OVER w END AS elapsed_ms
  FROM once WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap)
)
SELECT race_id, driver_id, lap, elapsed_ms, elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms FROM elapsed
