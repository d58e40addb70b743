SELECT "qualifyId", "raceId", "driverId", "constructorId", "number", "position", "q1", "q2", "q3", ingestion_date,
       CAST(NULL AS VARCHAR) AS _rescued_data
FROM qualifying WHERE NOT ("qualifyId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "position" IS NULL AND "q1" IS NULL AND "q2" IS NULL AND "q3" IS NULL)
