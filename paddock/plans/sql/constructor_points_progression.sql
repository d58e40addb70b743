WITH silver_results AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
         number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps,
         time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
         fastestLapSpeed AS fastest_lap_speed, ingestion_date
  FROM (SELECT DISTINCT * FROM results) WHERE NOT ("resultId" IS NULL AND "raceId" IS NULL AND "driverId" IS NULL AND "constructorId" IS NULL AND "number" IS NULL AND "grid" IS NULL AND "position" IS NULL AND "positionText" IS NULL AND "positionOrder" IS NULL AND "points" IS NULL AND "laps" IS NULL AND "time" IS NULL AND "milliseconds" IS NULL AND "fastestLap" IS NULL AND "rank" IS NULL AND "fastestLapTime" IS NULL AND "fastestLapSpeed" IS NULL AND "statusId" IS NULL)
),
silver_races AS (
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
         CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) END AS race_timestamp,
         ingestion_date
  FROM (SELECT DISTINCT * FROM races) WHERE NOT ("raceId" IS NULL AND "year" IS NULL AND "round" IS NULL AND "circuitId" IS NULL AND "name" IS NULL AND "date" IS NULL AND "time" IS NULL AND "url" IS NULL)
),
calendar AS (
  SELECT race_id, race_year AS season, round
  FROM (SELECT *, row_number() OVER (PARTITION BY race_id ORDER BY ingestion_date DESC, race_year DESC NULLS LAST, round DESC NULLS LAST) AS n
        FROM silver_races WHERE race_id IS NOT NULL)
  WHERE n = 1
),
per_race AS (
  SELECT race_id, constructor_id, sum(points) AS race_points FROM silver_results GROUP BY race_id, constructor_id
)
SELECT p.constructor_id, c.season, c.round, p.race_id, p.race_points,
       sum(p.race_points) OVER (PARTITION BY p.constructor_id, c.season ORDER BY c.round ASC NULLS FIRST, p.race_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_points
FROM per_race p JOIN calendar c ON p.race_id = c.race_id
