SELECT 'circuits' AS table_name, count(*) AS rows_added FROM (
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat AS latitude, lng AS longitude, alt AS altitude, ingestion_date
FROM (SELECT DISTINCT * FROM circuits)
WHERE NOT ("circuitId" IS NULL AND "circuitRef" IS NULL AND "name" IS NULL AND "location" IS NULL AND "country" IS NULL AND "lat" IS NULL AND "lng" IS NULL AND "alt" IS NULL AND "url" IS NULL)
  AND lat BETWEEN -90 AND 90 AND NOT isnan(lat) AND lng BETWEEN -180 AND 180 AND NOT isnan(lng)
  AND CAST(timezone('UTC', ingestion_date) AS DATE) = (SELECT max(d) FROM (SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM drivers UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM constructors UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM circuits UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM races UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM results UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM pit_stops UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM lap_times UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM qualifying))
)
UNION ALL
SELECT 'races' AS table_name, count(*) AS rows_added FROM (
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) END AS race_timestamp, ingestion_date
FROM (SELECT DISTINCT * FROM races)
WHERE NOT ("raceId" IS NULL AND "year" IS NULL AND "round" IS NULL AND "circuitId" IS NULL AND "name" IS NULL AND "date" IS NULL AND "time" IS NULL AND "url" IS NULL)
  AND CAST(timezone('UTC', ingestion_date) AS DATE) = (SELECT max(d) FROM (SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM drivers UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM constructors UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM circuits UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM races UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM results UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM pit_stops UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM lap_times UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM qualifying))
)
UNION ALL
SELECT 'results' AS table_name, count(*) AS rows_added FROM (
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps, time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed, ingestion_date
FROM (SELECT DISTINCT * FROM results)
WHERE NOT ("resultId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "grid" IS NULL AND "position" IS NULL AND "positionText" IS NULL AND "positionOrder" IS NULL AND "points" IS NULL AND "laps" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL AND "fastestLap" IS NULL AND "rank" IS NULL AND "fastestLapTime" IS NULL AND "fastestLapSpeed" IS NULL AND "statusId" IS NULL)
  AND CAST(timezone('UTC', ingestion_date) AS DATE) = (SELECT max(d) FROM (SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM drivers UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM constructors UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM circuits UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM races UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM results UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM pit_stops UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM lap_times UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM qualifying))
)
UNION ALL
SELECT 'pit_stops' AS table_name, count(*) AS rows_added FROM (
SELECT DISTINCT raceId AS race_id, driverId AS driver_id, stop, lap, CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(CAST(timezone('UTC', ingestion_date) AS DATE) AS TIMESTAMP) + CAST(time AS INTERVAL) END AS time, CASE WHEN regexp_full_match(duration, '[0-9]+(\.[0-9]+)?') THEN CAST(duration AS DOUBLE) END AS duration, milliseconds, ingestion_date
FROM pit_stops
WHERE NOT ("raceId" IS NULL AND "driverId" IS NULL AND "stop" IS NULL AND "lap" IS NULL AND "time" IS NULL AND "duration" IS NULL AND "milliseconds" IS NULL)
  AND CAST(timezone('UTC', ingestion_date) AS DATE) = (SELECT max(d) FROM (SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM drivers UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM constructors UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM circuits UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM races UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM results UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM pit_stops UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM lap_times UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM qualifying))
)
UNION ALL
SELECT 'lap_times' AS table_name, count(*) AS rows_added FROM (
SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, ingestion_date
FROM lap_times
WHERE NOT ("raceId" IS NULL AND "driverId" IS NULL AND "lap" IS NULL AND "position" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL)
  AND CAST(timezone('UTC', ingestion_date) AS DATE) = (SELECT max(d) FROM (SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM drivers UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM constructors UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM circuits UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM races UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM results UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM pit_stops UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM lap_times UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM qualifying))
)
UNION ALL
SELECT 'qualifying' AS table_name, count(*) AS rows_added FROM (
SELECT DISTINCT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, position, q1, q2, q3, ingestion_date
FROM qualifying
WHERE NOT ("qualifyId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "position" IS NULL AND "q1" IS NULL AND "q2" IS NULL AND "q3" IS NULL)
  AND CAST(timezone('UTC', ingestion_date) AS DATE) = (SELECT max(d) FROM (SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM drivers UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM constructors UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM circuits UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM races UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM results UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM pit_stops UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM lap_times UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM qualifying))
)
UNION ALL
SELECT 'driver_scd2' AS table_name, count(*) AS rows_added FROM (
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
SELECT * FROM d_marked WHERE CAST(timezone('UTC', ingestion_date) AS DATE) = (SELECT max(d) FROM (SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM drivers UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM constructors UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM circuits UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM races UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM results UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM pit_stops UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM lap_times UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM qualifying)) AND (first_load OR driver_ref IS DISTINCT FROM prev_driver_ref OR name IS DISTINCT FROM prev_name OR dob IS DISTINCT FROM prev_dob OR nationality IS DISTINCT FROM prev_nationality OR number IS DISTINCT FROM prev_number)
)
UNION ALL
SELECT 'constructor_scd2' AS table_name, count(*) AS rows_added FROM (
WITH c_rows AS (SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality, ingestion_date FROM constructors WHERE constructorId IS NOT NULL),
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
SELECT * FROM c_marked WHERE CAST(timezone('UTC', ingestion_date) AS DATE) = (SELECT max(d) FROM (SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM drivers UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM constructors UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM circuits UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM races UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM results UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM pit_stops UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM lap_times UNION ALL SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) AS d FROM qualifying)) AND (first_load OR constructor_ref IS DISTINCT FROM prev_constructor_ref OR name IS DISTINCT FROM prev_name OR nationality IS DISTINCT FROM prev_nationality)
)
