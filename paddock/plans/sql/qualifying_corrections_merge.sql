WITH chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId, ingestion_date ORDER BY qualifyId DESC NULLS LAST,
      constructorId NULLS FIRST, number NULLS FIRST, position NULLS FIRST, q1 NULLS FIRST, q2 NULLS FIRST, q3 NULLS FIRST) AS n
    FROM qualifying WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
  WHERE n = 1
),
marked AS (
  SELECT *, row_number() OVER w AS nth,
    row_number() OVER w = 1 OR lag(position) OVER w IS DISTINCT FROM position OR lag(q1) OVER w IS DISTINCT FROM q1
      OR lag(q2) OVER w IS DISTINCT FROM q2 OR lag(q3) OVER w IS DISTINCT FROM q3 AS changed
  FROM chosen WINDOW w AS (PARTITION BY raceId, driverId ORDER BY ingestion_date)
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY ingestion_date DESC) AS back FROM marked WHERE changed
)
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.qualifyId AS qualify_id, f.constructorId AS constructor_id, f.number,
  l.position, l.q1, l.q2, l.q3, f.ingestion_date AS first_loaded, l.ingestion_date AS last_changed
FROM latest l JOIN marked f ON f.raceId = l.raceId AND f.driverId = l.driverId AND f.nth = 1
WHERE l.back = 1
