WITH laps AS (
  SELECT raceId, driverId, lap, position, CASE WHEN NOT isnan(milliseconds) THEN milliseconds END AS ms FROM lap_times
  WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY ingestion_date DESC, position NULLS LAST, ms NULLS LAST) = 1
), board AS (
  SELECT raceId, driverId, lap, position, ms, min(ms) OVER (PARTITION BY raceId, driverId) AS best FROM laps
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId ORDER BY lap DESC) = 1
)
SELECT raceId AS race_id, driverId AS driver_id, rank() OVER (PARTITION BY raceId ORDER BY lap DESC, position NULLS LAST) AS race_order,
  lap AS last_lap, ms AS last_lap_ms, best AS best_lap_ms
FROM board
