SELECT "raceId", "year", "round", "circuitId", "name", "date", "time", "url", ingestion_date,
       CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) END AS "timestamp",
       CAST(NULL AS VARCHAR) AS _rescued_data
FROM races WHERE NOT ("raceId" IS NULL AND "year" IS NULL AND "round" IS NULL AND "circuitId" IS NULL AND "name" IS NULL AND "date" IS NULL AND "time" IS NULL AND "url" IS NULL)
