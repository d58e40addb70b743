WITH d_rows AS (SELECT driverId AS driver_id, driverRef AS driver_ref, concat_ws(' ', name.forename, name.surname) AS name, dob, nationality, number, ingestion_date FROM drivers WHERE driverId IS NOT NULL),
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
SELECT driver_id, driver_ref, name, dob, nationality, number, start_date FROM d_history
WHERE start_date <= (SELECT max(ingestion_date) FROM drivers)
  AND (end_date IS NULL OR (SELECT max(ingestion_date) FROM drivers) < end_date)
