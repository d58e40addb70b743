SELECT 'drivers' AS feed, t.ingestion_date, t.n AS rows, t.blanks AS blank_records,
       coalesce(g.copies, 0) AS exact_copies
FROM (SELECT ingestion_date, count(*) AS n, count(CASE WHEN NOT (NOT ("driverId" IS NULL AND "driverRef" IS NULL AND "number" IS NULL AND "name" IS NULL AND "dob" IS NULL AND "nationality" IS NULL AND "url" IS NULL)) THEN 1 END) AS blanks FROM drivers GROUP BY ingestion_date) t
LEFT JOIN (
  SELECT ingestion_date, CAST(sum(n) - count(*) AS BIGINT) AS copies FROM (
    SELECT "driverId", "driverRef", "number", "name", "dob", "nationality", "url", ingestion_date, count(*) AS n FROM drivers WHERE NOT ("driverId" IS NULL AND "driverRef" IS NULL AND "number" IS NULL AND "name" IS NULL AND "dob" IS NULL AND "nationality" IS NULL AND "url" IS NULL) GROUP BY ALL
  ) GROUP BY ingestion_date
) g ON t.ingestion_date = g.ingestion_date
UNION ALL
SELECT 'constructors' AS feed, t.ingestion_date, t.n AS rows, t.blanks AS blank_records,
       coalesce(g.copies, 0) AS exact_copies
FROM (SELECT ingestion_date, count(*) AS n, count(CASE WHEN NOT (NOT ("constructorId" IS NULL AND "constructorRef" IS NULL AND "name" IS NULL AND "nationality" IS NULL AND "url" IS NULL)) THEN 1 END) AS blanks FROM constructors GROUP BY ingestion_date) t
LEFT JOIN (
  SELECT ingestion_date, CAST(sum(n) - count(*) AS BIGINT) AS copies FROM (
    SELECT "constructorId", "constructorRef", "name", "nationality", "url", ingestion_date, count(*) AS n FROM constructors WHERE NOT ("constructorId" IS NULL AND "constructorRef" IS NULL AND "name" IS NULL AND "nationality" IS NULL AND "url" IS NULL) GROUP BY ALL
  ) GROUP BY ingestion_date
) g ON t.ingestion_date = g.ingestion_date
UNION ALL
SELECT 'circuits' AS feed, t.ingestion_date, t.n AS rows, t.blanks AS blank_records,
       coalesce(g.copies, 0) AS exact_copies
FROM (SELECT ingestion_date, count(*) AS n, count(CASE WHEN NOT (NOT ("circuitId" IS NULL AND "circuitRef" IS NULL AND "name" IS NULL AND "location" IS NULL AND "country" IS NULL AND "lat" IS NULL AND "lng" IS NULL AND "alt" IS NULL AND "url" IS NULL)) THEN 1 END) AS blanks FROM circuits GROUP BY ingestion_date) t
LEFT JOIN (
  SELECT ingestion_date, CAST(sum(n) - count(*) AS BIGINT) AS copies FROM (
    SELECT "circuitId", "circuitRef", "name", "location", "country", "lat", "lng", "alt", "url", ingestion_date, count(*) AS n FROM circuits WHERE NOT ("circuitId" IS NULL AND "circuitRef" IS NULL AND "name" IS NULL AND "location" IS NULL AND "country" IS NULL AND "lat" IS NULL AND "lng" IS NULL AND "alt" IS NULL AND "url" IS NULL) GROUP BY ALL
  ) GROUP BY ingestion_date
) g ON t.ingestion_date = g.ingestion_date
UNION ALL
SELECT 'races' AS feed, t.ingestion_date, t.n AS rows, t.blanks AS blank_records,
       coalesce(g.copies, 0) AS exact_copies
FROM (SELECT ingestion_date, count(*) AS n, count(CASE WHEN NOT (NOT ("raceId" IS NULL AND "year" IS NULL AND "round" IS NULL AND "circuitId" IS NULL AND "name" IS NULL AND "date" IS NULL AND "time" IS NULL AND "url" IS NULL)) THEN 1 END) AS blanks FROM races GROUP BY ingestion_date) t
LEFT JOIN (
  SELECT ingestion_date, CAST(sum(n) - count(*) AS BIGINT) AS copies FROM (
    SELECT "raceId", "year", "round", "circuitId", "name", "date", "time", "url", ingestion_date, count(*) AS n FROM races WHERE NOT ("raceId" IS NULL AND "year" IS NULL AND "round" IS NULL AND "circuitId" IS NULL AND "name" IS NULL AND "date" IS NULL AND "time" IS NULL AND "url" IS NULL) GROUP BY ALL
  ) GROUP BY ingestion_date
) g ON t.ingestion_date = g.ingestion_date
UNION ALL
SELECT 'results' AS feed, t.ingestion_date, t.n AS rows, t.blanks AS blank_records,
       coalesce(g.copies, 0) AS exact_copies
FROM (SELECT ingestion_date, count(*) AS n, count(CASE WHEN NOT (NOT ("resultId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "grid" IS NULL AND "position" IS NULL AND "positionText" IS NULL AND "positionOrder" IS NULL AND "points" IS NULL AND "laps" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL AND "fastestLap" IS NULL AND "rank" IS NULL AND "fastestLapTime" IS NULL AND "fastestLapSpeed" IS NULL AND "statusId" IS NULL)) THEN 1 END) AS blanks FROM results GROUP BY ingestion_date) t
LEFT JOIN (
  SELECT ingestion_date, CAST(sum(n) - count(*) AS BIGINT) AS copies FROM (
    SELECT "resultId", "raceId", "driverId", "constructorId", "number", "grid", "position", "positionText", "positionOrder", "points", "laps", "time", "milliseconds", "fastestLap", "rank", "fastestLapTime", "fastestLapSpeed", "statusId", ingestion_date, count(*) AS n FROM results WHERE NOT ("resultId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "grid" IS NULL AND "position" IS NULL AND "positionText" IS NULL AND "positionOrder" IS NULL AND "points" IS NULL AND "laps" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL AND "fastestLap" IS NULL AND "rank" IS NULL AND "fastestLapTime" IS NULL AND "fastestLapSpeed" IS NULL AND "statusId" IS NULL) GROUP BY ALL
  ) GROUP BY ingestion_date
) g ON t.ingestion_date = g.ingestion_date
UNION ALL
SELECT 'pit_stops' AS feed, t.ingestion_date, t.n AS rows, t.blanks AS blank_records,
       coalesce(g.copies, 0) AS exact_copies
FROM (SELECT ingestion_date, count(*) AS n, count(CASE WHEN NOT (NOT ("raceId" IS NULL AND "driverId" IS NULL AND "stop" IS NULL AND "lap" IS NULL AND "time" IS NULL AND "duration" IS NULL AND "milliseconds" IS NULL)) THEN 1 END) AS blanks FROM pit_stops GROUP BY ingestion_date) t
LEFT JOIN (
  SELECT ingestion_date, CAST(sum(n) - count(*) AS BIGINT) AS copies FROM (
    SELECT "raceId", "driverId", "stop", "lap", "time", "duration", "milliseconds", ingestion_date, count(*) AS n FROM pit_stops WHERE NOT ("raceId" IS NULL AND "driverId" IS NULL AND "stop" IS NULL AND "lap" IS NULL AND "time" IS NULL AND "duration" IS NULL AND "milliseconds" IS NULL) GROUP BY ALL
  ) GROUP BY ingestion_date
) g ON t.ingestion_date = g.ingestion_date
UNION ALL
SELECT 'lap_times' AS feed, t.ingestion_date, t.n AS rows, t.blanks AS blank_records,
       coalesce(g.copies, 0) AS exact_copies
FROM (SELECT ingestion_date, count(*) AS n, count(CASE WHEN NOT (NOT ("raceId" IS NULL AND "driverId" IS NULL AND "lap" IS NULL AND "position" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL)) THEN 1 END) AS blanks FROM lap_times GROUP BY ingestion_date) t
LEFT JOIN (
  SELECT ingestion_date, CAST(sum(n) - count(*) AS BIGINT) AS copies FROM (
    SELECT "raceId", "driverId", "lap", "position", "time", "milliseconds", ingestion_date, count(*) AS n FROM lap_times WHERE NOT ("raceId" IS NULL AND "driverId" IS NULL AND "lap" IS NULL AND "position" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL) GROUP BY ALL
  ) GROUP BY ingestion_date
) g ON t.ingestion_date = g.ingestion_date
UNION ALL
SELECT 'qualifying' AS feed, t.ingestion_date, t.n AS rows, t.blanks AS blank_records,
       coalesce(g.copies, 0) AS exact_copies
FROM (SELECT ingestion_date, count(*) AS n, count(CASE WHEN NOT (NOT ("qualifyId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "position" IS NULL AND "q1" IS NULL AND "q2" IS NULL AND "q3" IS NULL)) THEN 1 END) AS blanks FROM qualifying GROUP BY ingestion_date) t
LEFT JOIN (
  SELECT ingestion_date, CAST(sum(n) - count(*) AS BIGINT) AS copies FROM (
    SELECT "qualifyId", "raceId", "driverId", "constructorId", "number", "position", "q1", "q2", "q3", ingestion_date, count(*) AS n FROM qualifying WHERE NOT ("qualifyId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "position" IS NULL AND "q1" IS NULL AND "q2" IS NULL AND "q3" IS NULL) GROUP BY ALL
  ) GROUP BY ingestion_date
) g ON t.ingestion_date = g.ingestion_date
