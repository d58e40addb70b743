SELECT "resultId", "raceId", "driverId", "constructorId", "number", "grid", "position", "positionText", "positionOrder", "points", "laps", "time", "milliseconds", "fastestLap", "rank", "fastestLapTime", "fastestLapSpeed", "statusId", ingestion_date,
       CAST(NULL AS VARCHAR) AS _rescued_data
FROM results WHERE NOT ("resultId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "grid" IS NULL AND "position" IS NULL AND "positionText" IS NULL AND "positionOrder" IS NULL AND "points" IS NULL AND "laps" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL AND "fastestLap" IS NULL AND "rank" IS NULL AND "fastestLapTime" IS NULL AND "fastestLapSpeed" IS NULL AND "statusId" IS NULL)
