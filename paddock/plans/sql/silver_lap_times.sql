SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, ingestion_date
FROM lap_times
WHERE NOT ("raceId" IS NULL AND "driverId" IS NULL AND "lap" IS NULL AND "position" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL)
  AND CAST(timezone('UTC', ingestion_date) AS DATE) = (SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) FROM lap_times)
