WITH rows AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps, time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed, ingestion_date FROM results WHERE resultId IS NOT NULL
)
SELECT result_id, race_id, driver_id, constructor_id, number, grid, position, position_text, position_order, points, laps, time, milliseconds, fastest_lap, rank, fastest_lap_time, fastest_lap_speed, ingestion_date FROM (
  SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY ingestion_date DESC, race_id ASC NULLS FIRST, driver_id ASC NULLS FIRST, constructor_id ASC NULLS FIRST, number ASC NULLS FIRST, grid ASC NULLS FIRST, position ASC NULLS FIRST, position_text ASC NULLS FIRST, position_order ASC NULLS FIRST, points ASC NULLS FIRST, laps ASC NULLS FIRST, time ASC NULLS FIRST, milliseconds ASC NULLS FIRST, fastest_lap ASC NULLS FIRST, rank ASC NULLS FIRST, fastest_lap_time ASC NULLS FIRST, fastest_lap_speed ASC NULLS FIRST) AS rn FROM rows
) WHERE rn = 1
