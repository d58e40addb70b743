WITH silver_qualifying AS (
  SELECT DISTINCT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
         number, position, q1, q2, q3, ingestion_date
  FROM qualifying WHERE NOT ("qualifyId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "position" IS NULL AND "q1" IS NULL AND "q2" IS NULL AND "q3" IS NULL)
)
SELECT race_id, driver_id, count(*) AS entries, count(DISTINCT position) AS distinct_positions
FROM silver_qualifying WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY race_id, driver_id HAVING count(*) > 1
