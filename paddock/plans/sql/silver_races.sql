SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) END AS race_timestamp, ingestion_date
FROM (SELECT DISTINCT * FROM races)
WHERE NOT ("raceId" IS NULL AND "year" IS NULL AND "round" IS NULL AND "circuitId" IS NULL AND "name" IS NULL AND "date" IS NULL AND "time" IS NULL AND "url" IS NULL)
  AND CAST(timezone('UTC', ingestion_date) AS DATE) = (SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) FROM races)
