WITH silver_results AS (SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps, time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed, ingestion_date FROM (SELECT DISTINCT * FROM results) WHERE NOT ("resultId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "grid" IS NULL AND "position" IS NULL AND "positionText" IS NULL AND "positionOrder" IS NULL AND "points" IS NULL AND "laps" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL AND "fastestLap" IS NULL AND "rank" IS NULL AND "fastestLapTime" IS NULL AND "fastestLapSpeed" IS NULL AND "statusId" IS NULL)),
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
SELECT r.result_id, r.race_id, r.driver_id, r.constructor_id, r.position, r.points, r.laps, r.time,
       r.fastest_lap, r.fastest_lap_speed, d.driver_ref, d.name AS driver_name, d.nationality AS driver_nationality,
       c.constructor_ref, c.name AS constructor_name, c.nationality AS constructor_nationality
FROM silver_results r JOIN d_history d ON r.driver_id = d.driver_id JOIN c_history c ON r.constructor_id = c.constructor_id
