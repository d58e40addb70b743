WITH silver_results AS (SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps, time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed, ingestion_date FROM (SELECT DISTINCT * FROM results) WHERE NOT ("resultId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "grid" IS NULL AND "position" IS NULL AND "positionText" IS NULL AND "positionOrder" IS NULL AND "points" IS NULL AND "laps" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL AND "fastestLap" IS NULL AND "rank" IS NULL AND "fastestLapTime" IS NULL AND "fastestLapSpeed" IS NULL AND "statusId" IS NULL)),
silver_races AS (SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) END AS race_timestamp, ingestion_date FROM (SELECT DISTINCT * FROM races) WHERE NOT ("raceId" IS NULL AND "year" IS NULL AND "round" IS NULL AND "circuitId" IS NULL AND "name" IS NULL AND "date" IS NULL AND "time" IS NULL AND "url" IS NULL)),
race_lookup AS (
  SELECT race_id, max(race_year) AS season, max(circuit_id) AS circuit_id
  FROM (SELECT *, max(ingestion_date) OVER (PARTITION BY race_id) AS latest
        FROM silver_races WHERE race_id IS NOT NULL)
  WHERE ingestion_date = latest
  GROUP BY race_id
),
perf AS (
  SELECT r.driver_id, l.season, sum(r.points) AS total_points,
         count(CASE WHEN r.position = 1 THEN 1 END) AS wins,
         count(CASE WHEN r.position BETWEEN 1 AND 3 THEN 1 END) AS podiums,
         avg(r.position) AS avg_position
  FROM silver_results r JOIN race_lookup l ON r.race_id = l.race_id
  GROUP BY r.driver_id, l.season
),
d_rows AS (SELECT driverId AS driver_id, driverRef AS driver_ref, concat_ws(' ', name.forename, name.surname) AS name, dob, nationality, number, ingestion_date FROM drivers WHERE driverId IS NOT NULL),
d_chosen AS (
  SELECT driver_id, driver_ref, name, dob, nationality, number, ingestion_date FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id, ingestion_date ORDER BY driver_ref ASC NULLS FIRST, name ASC NULLS FIRST, dob ASC NULLS FIRST, nationality ASC NULLS FIRST, number ASC NULLS FIRST) AS rn FROM d_rows
  ) WHERE rn = 1
),
d_marked AS (
  SELECT *, lag(ingestion_date) OVER w IS NULL AS first_load, lag(driver_ref) OVER w AS prev_driver_ref, lag(name) OVER w AS prev_name, lag(dob) OVER w AS prev_dob, lag(nationality) OVER w AS prev_nationality, lag(number) OVER w AS prev_number
  FROM d_chosen WINDOW w AS (PARTITION BY driver_id ORDER BY ingestion_date)
),
d_versions AS (
  SELECT driver_id, driver_ref, name, dob, nationality, number, ingestion_date FROM d_marked WHERE first_load OR driver_ref IS DISTINCT FROM prev_driver_ref OR name IS DISTINCT FROM prev_name OR dob IS DISTINCT FROM prev_dob OR nationality IS DISTINCT FROM prev_nationality OR number IS DISTINCT FROM prev_number
),
d_history AS (
  SELECT driver_id, driver_ref, name, dob, nationality, number, ingestion_date,
         lead(ingestion_date) OVER (PARTITION BY driver_id ORDER BY ingestion_date) IS NULL AS is_current,
         ingestion_date AS start_date,
         lead(ingestion_date) OVER (PARTITION BY driver_id ORDER BY ingestion_date) AS end_date
  FROM d_versions
)
SELECT p.driver_id, p.season, d.name AS driver_name, d.nationality, p.total_points, p.wins, p.podiums, p.avg_position
FROM perf p LEFT JOIN (SELECT * FROM d_history WHERE is_current) d ON p.driver_id = d.driver_id
