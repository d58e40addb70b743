WITH latest AS (
  SELECT raceId, driverId, lap, milliseconds FROM lap_times
  WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY ingestion_date DESC, milliseconds NULLS LAST) = 1
), recorded AS (
  SELECT raceId, driverId, count(*) AS laps, CASE WHEN count(*) = count(CASE WHEN NOT isnan(milliseconds) THEN 1 END) THEN sum(milliseconds) END AS ms
  FROM latest GROUP BY raceId, driverId
), by_id AS (
  WITH rows AS (
    SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps, time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed, ingestion_date FROM results WHERE resultId IS NOT NULL
  )
  SELECT result_id, race_id, driver_id, constructor_id, number, grid, position, position_text, position_order, points, laps, time, milliseconds, fastest_lap, rank, fastest_lap_time, fastest_lap_speed, ingestion_date FROM (
    SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY ingestion_date DESC, race_id ASC NULLS FIRST, driver_id ASC NULLS FIRST, constructor_id ASC NULLS FIRST, number ASC NULLS FIRST, grid ASC NULLS FIRST, position ASC NULLS FIRST, position_text ASC NULLS FIRST, position_order ASC NULLS FIRST, points ASC NULLS FIRST, laps ASC NULLS FIRST, time ASC NULLS FIRST, milliseconds ASC NULLS FIRST, fastest_lap ASC NULLS FIRST, rank ASC NULLS FIRST, fastest_lap_time ASC NULLS FIRST, fastest_lap_speed ASC NULLS FIRST) AS rn FROM rows
  ) WHERE rn = 1
), result AS (
  SELECT race_id, driver_id, laps, milliseconds AS ms FROM by_id WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY position_order NULLS LAST, result_id) = 1
)
SELECT coalesce(r.race_id, l.raceId) AS race_id, coalesce(r.driver_id, l.driverId) AS driver_id, r.laps AS result_laps, l.laps AS recorded_laps,
  r.ms AS result_ms, l.ms AS recorded_ms, CAST(timezone('UTC', now()) AS DATE) AS ingestion_date
FROM result r FULL JOIN recorded l ON r.race_id = l.raceId AND r.driver_id = l.driverId
WHERE coalesce(r.race_id, l.raceId) IN (SELECT race_id FROM result) AND coalesce(r.race_id, l.raceId) IN (SELECT raceId FROM recorded)
  AND (r.laps IS DISTINCT FROM l.laps OR abs(r.ms - l.ms) >= 1)
