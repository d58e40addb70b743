WITH silver_lap_times AS (
  SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, ingestion_date
  FROM lap_times WHERE NOT ("raceId" IS NULL AND "driverId" IS NULL AND "lap" IS NULL AND "position" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL)
)
SELECT race_id, driver_id, avg(milliseconds) AS avg_lap_time, count(lap) AS total_laps
FROM silver_lap_times GROUP BY race_id, driver_id
