WITH laps AS (
  SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, ingestion_date
  FROM lap_times WHERE NOT ("raceId" IS NULL AND "driverId" IS NULL AND "lap" IS NULL AND "position" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL)
), bounds AS (
  SELECT race_id, min(ingestion_date) AS first_load, max(ingestion_date) AS last_load
  FROM laps WHERE race_id IS NOT NULL GROUP BY race_id
)
SELECT b.race_id, b.first_load, b.last_load,
       count(CASE WHEN CAST(timezone('UTC', l.ingestion_date) AS DATE) > CAST(timezone('UTC', b.first_load) AS DATE) THEN 1 END) AS late_rows
FROM bounds b JOIN laps l ON l.race_id = b.race_id
GROUP BY b.race_id, b.first_load, b.last_load
HAVING count(CASE WHEN CAST(timezone('UTC', l.ingestion_date) AS DATE) > CAST(timezone('UTC', b.first_load) AS DATE) THEN 1 END) > 0
