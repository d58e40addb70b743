WITH silver_results AS (SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps, time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed, ingestion_date FROM (SELECT DISTINCT * FROM results) WHERE NOT ("resultId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "grid" IS NULL AND "position" IS NULL AND "positionText" IS NULL AND "positionOrder" IS NULL AND "points" IS NULL AND "laps" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL AND "fastestLap" IS NULL AND "rank" IS NULL AND "fastestLapTime" IS NULL AND "fastestLapSpeed" IS NULL AND "statusId" IS NULL)),
silver_races AS (SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) END AS race_timestamp, ingestion_date FROM (SELECT DISTINCT * FROM races) WHERE NOT ("raceId" IS NULL AND "year" IS NULL AND "round" IS NULL AND "circuitId" IS NULL AND "name" IS NULL AND "date" IS NULL AND "time" IS NULL AND "url" IS NULL)),
race_lookup AS (
  SELECT race_id, max(race_year) AS season, max(circuit_id) AS circuit_id
  FROM (SELECT *, max(ingestion_date) OVER (PARTITION BY race_id) AS latest
        FROM silver_races WHERE race_id IS NOT NULL)
  WHERE ingestion_date = latest
  GROUP BY race_id
),
standings AS (
  SELECT r.constructor_id, l.season, sum(r.points) AS total_points, count(CASE WHEN r.position = 1 THEN 1 END) AS wins
  FROM silver_results r JOIN race_lookup l ON r.race_id = l.race_id
  GROUP BY r.constructor_id, l.season
),
c_rows AS (SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality, ingestion_date FROM constructors WHERE constructorId IS NOT NULL),
c_chosen AS (
  SELECT constructor_id, constructor_ref, name, nationality, ingestion_date FROM (
    SELECT *, row_number() OVER (PARTITION BY constructor_id, ingestion_date ORDER BY constructor_ref ASC NULLS FIRST, name ASC NULLS FIRST, nationality ASC NULLS FIRST) AS rn FROM c_rows
  ) WHERE rn = 1
),
c_marked AS (
  SELECT *, lag(ingestion_date) OVER w IS NULL AS first_load, lag(constructor_ref) OVER w AS prev_constructor_ref, lag(name) OVER w AS prev_name, lag(nationality) OVER w AS prev_nationality
  FROM c_chosen WINDOW w AS (PARTITION BY constructor_id ORDER BY ingestion_date)
),
c_versions AS (
  SELECT constructor_id, constructor_ref, name, nationality, ingestion_date FROM c_marked WHERE first_load OR constructor_ref IS DISTINCT FROM prev_constructor_ref OR name IS DISTINCT FROM prev_name OR nationality IS DISTINCT FROM prev_nationality
),
c_history AS (
  SELECT constructor_id, constructor_ref, name, nationality, ingestion_date,
         lead(ingestion_date) OVER (PARTITION BY constructor_id ORDER BY ingestion_date) IS NULL AS is_current,
         ingestion_date AS start_date,
         lead(ingestion_date) OVER (PARTITION BY constructor_id ORDER BY ingestion_date) AS end_date
  FROM c_versions
)
SELECT s.constructor_id, s.season, c.name AS constructor_name, c.nationality, s.total_points, s.wins
FROM standings s LEFT JOIN (SELECT * FROM c_history WHERE is_current) c ON s.constructor_id = c.constructor_id
