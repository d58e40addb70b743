WITH latest AS (
  SELECT raceId, driverId, stop, time, milliseconds FROM pit_stops
  WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY ingestion_date DESC, time NULLS LAST, milliseconds NULLS LAST) = 1
), s AS (
  SELECT *, 1000 * (3600 * CAST(time[1:2] AS BIGINT) + 60 * CAST(time[4:5] AS BIGINT) + CAST(time[7:8] AS BIGINT)) AS start
  FROM latest WHERE milliseconds > 0 AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
)
SELECT a.raceId AS race_id, a.driverId AS driver_a, a.stop AS stop_a, b.driverId AS driver_b, b.stop AS stop_b,
  least(a.start + a.milliseconds, b.start + b.milliseconds) - greatest(a.start, b.start) AS overlap_ms,
  EXISTS (SELECT 1 FROM results x JOIN results y ON x.raceId = y.raceId AND x.constructorId = y.constructorId
          WHERE x.raceId = a.raceId AND x.driverId = a.driverId AND y.driverId = b.driverId) AS same_team
FROM s a JOIN s b ON a.raceId = b.raceId AND a.driverId < b.driverId
WHERE least(a.start + a.milliseconds, b.start + b.milliseconds) > greatest(a.start, b.start)
