SELECT DISTINCT raceId AS race_id, driverId AS driver_id, stop, lap, CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(CAST(timezone('UTC', ingestion_date) AS DATE) AS TIMESTAMP) + CAST(time AS INTERVAL) END AS time, CASE WHEN regexp_full_match(duration, '[0-9]+(\.[0-9]+)?') THEN CAST(duration AS DOUBLE) END AS duration, milliseconds, ingestion_date
FROM pit_stops
WHERE NOT ("raceId" IS NULL AND "driverId" IS NULL AND "stop" IS NULL AND "lap" IS NULL AND "time" IS NULL AND "duration" IS NULL AND "milliseconds" IS NULL)
  AND CAST(timezone('UTC', ingestion_date) AS DATE) = (SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) FROM pit_stops)
