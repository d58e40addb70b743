SELECT 'drivers' AS feed, count(CASE WHEN NOT ("driverId" IS NULL AND "driverRef" IS NULL AND "number" IS NULL AND "name" IS NULL AND "dob" IS NULL AND "nationality" IS NULL AND "url" IS NULL) THEN 1 END) AS rows_loaded, count(CASE WHEN NOT (NOT ("driverId" IS NULL AND "driverRef" IS NULL AND "number" IS NULL AND "name" IS NULL AND "dob" IS NULL AND "nationality" IS NULL AND "url" IS NULL)) THEN 1 END) AS blank_records FROM drivers
UNION ALL
SELECT 'constructors' AS feed, count(CASE WHEN NOT ("constructorId" IS NULL AND "constructorRef" IS NULL AND "name" IS NULL AND "nationality" IS NULL AND "url" IS NULL) THEN 1 END) AS rows_loaded, count(CASE WHEN NOT (NOT ("constructorId" IS NULL AND "constructorRef" IS NULL AND "name" IS NULL AND "nationality" IS NULL AND "url" IS NULL)) THEN 1 END) AS blank_records FROM constructors
UNION ALL
SELECT 'circuits' AS feed, count(CASE WHEN NOT ("circuitId" IS NULL AND "circuitRef" IS NULL AND "name" IS NULL AND "location" IS NULL AND "country" IS NULL AND "lat" IS NULL AND "lng" IS NULL AND "alt" IS NULL AND "url" IS NULL) THEN 1 END) AS rows_loaded, count(CASE WHEN NOT (NOT ("circuitId" IS NULL AND "circuitRef" IS NULL AND "name" IS NULL AND "location" IS NULL AND "country" IS NULL AND "lat" IS NULL AND "lng" IS NULL AND "alt" IS NULL AND "url" IS NULL)) THEN 1 END) AS blank_records FROM circuits
UNION ALL
SELECT 'races' AS feed, count(CASE WHEN NOT ("raceId" IS NULL AND "year" IS NULL AND "round" IS NULL AND "circuitId" IS NULL AND "name" IS NULL AND "date" IS NULL AND "time" IS NULL AND "url" IS NULL) THEN 1 END) AS rows_loaded, count(CASE WHEN NOT (NOT ("raceId" IS NULL AND "year" IS NULL AND "round" IS NULL AND "circuitId" IS NULL AND "name" IS NULL AND "date" IS NULL AND "time" IS NULL AND "url" IS NULL)) THEN 1 END) AS blank_records FROM races
UNION ALL
SELECT 'results' AS feed, count(CASE WHEN NOT ("resultId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "grid" IS NULL AND "position" IS NULL AND "positionText" IS NULL AND "positionOrder" IS NULL AND "points" IS NULL AND "laps" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL AND "fastestLap" IS NULL AND "rank" IS NULL AND "fastestLapTime" IS NULL AND "fastestLapSpeed" IS NULL AND "statusId" IS NULL) THEN 1 END) AS rows_loaded, count(CASE WHEN NOT (NOT ("resultId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "grid" IS NULL AND "position" IS NULL AND "positionText" IS NULL AND "positionOrder" IS NULL AND "points" IS NULL AND "laps" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL AND "fastestLap" IS NULL AND "rank" IS NULL AND "fastestLapTime" IS NULL AND "fastestLapSpeed" IS NULL AND "statusId" IS NULL)) THEN 1 END) AS blank_records FROM results
UNION ALL
SELECT 'pit_stops' AS feed, count(CASE WHEN NOT ("raceId" IS NULL AND "driverId" IS NULL AND "stop" IS NULL AND "lap" IS NULL AND "time" IS NULL AND "duration" IS NULL AND "milliseconds" IS NULL) THEN 1 END) AS rows_loaded, count(CASE WHEN NOT (NOT ("raceId" IS NULL AND "driverId" IS NULL AND "stop" IS NULL AND "lap" IS NULL AND "time" IS NULL AND "duration" IS NULL AND "milliseconds" IS NULL)) THEN 1 END) AS blank_records FROM pit_stops
UNION ALL
SELECT 'lap_times' AS feed, count(CASE WHEN NOT ("raceId" IS NULL AND "driverId" IS NULL AND "lap" IS NULL AND "position" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL) THEN 1 END) AS rows_loaded, count(CASE WHEN NOT (NOT ("raceId" IS NULL AND "driverId" IS NULL AND "lap" IS NULL AND "position" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL)) THEN 1 END) AS blank_records FROM lap_times
UNION ALL
SELECT 'qualifying' AS feed, count(CASE WHEN NOT ("qualifyId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "position" IS NULL AND "q1" IS NULL AND "q2" IS NULL AND "q3" IS NULL) THEN 1 END) AS rows_loaded, count(CASE WHEN NOT (NOT ("qualifyId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "position" IS NULL AND "q1" IS NULL AND "q2" IS NULL AND "q3" IS NULL)) THEN 1 END) AS blank_records FROM qualifying
