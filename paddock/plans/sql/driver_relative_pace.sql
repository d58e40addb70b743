WITH latest AS (
  SELECT raceId, driverId, lap, milliseconds FROM lap_times
  WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY ingestion_date DESC, milliseconds NULLS LAST) = 1
), used AS (
  SELECT * FROM latest WHERE milliseconds > 0 AND NOT isnan(milliseconds)
), typical AS (
  SELECT raceId, median(milliseconds) AS ms FROM used GROUP BY raceId
), season AS (
  SELECT raceId, year FROM races WHERE raceId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY ingestion_date DESC, year DESC NULLS LAST) = 1
)
SELECT u.driverId AS driver_id, s.year AS season, count(*) AS laps, median(u.milliseconds / t.ms) AS relative_pace
FROM used u JOIN typical t ON u.raceId = t.raceId JOIN season s ON u.raceId = s.raceId
GROUP BY u.driverId, s.year
