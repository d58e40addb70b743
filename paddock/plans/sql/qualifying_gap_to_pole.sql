WITH silver_qualifying AS (
  SELECT DISTINCT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
         number, position, q1, q2, q3, ingestion_date
  FROM qualifying
  WHERE NOT ("qualifyId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "position" IS NULL AND "q1" IS NULL AND "q2" IS NULL AND "q3" IS NULL)
), times AS (
  SELECT race_id, driver_id,
         least(
           CASE WHEN regexp_full_match(q1, '([0-9]+):([0-5][0-9])\.([0-9]{3})')
                THEN CAST(split_part(q1, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(q1, ':', 2), '.', '') AS BIGINT) END,
           CASE WHEN regexp_full_match(q2, '([0-9]+):([0-5][0-9])\.([0-9]{3})')
                THEN CAST(split_part(q2, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(q2, ':', 2), '.', '') AS BIGINT) END,
           CASE WHEN regexp_full_match(q3, '([0-9]+):([0-5][0-9])\.([0-9]{3})')
                THEN CAST(split_part(q3, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(q3, ':', 2), '.', '') AS BIGINT) END
         ) AS t
  FROM silver_qualifying WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
), best AS (
  SELECT race_id, driver_id, min(t) AS best_ms FROM times GROUP BY race_id, driver_id
), pole AS (
  SELECT race_id, min(best_ms) AS pole_ms FROM best GROUP BY race_id
)
SELECT b.race_id, b.driver_id, b.best_ms, p.pole_ms, b.best_ms - p.pole_ms AS gap_ms
FROM best b JOIN pole p ON b.race_id = p.race_id
