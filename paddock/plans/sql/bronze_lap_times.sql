SELECT "raceId", "driverId", "lap", "position", "time", "milliseconds", ingestion_date,
       CAST(NULL AS VARCHAR) AS _rescued_data
FROM lap_times WHERE NOT ("raceId" IS NULL AND "driverId" IS NULL AND "lap" IS NULL AND "position" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL)
