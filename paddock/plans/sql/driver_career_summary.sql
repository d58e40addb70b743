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
race_lookup AS (
  SELECT race_id, max(race_year) AS season, max(circuit_id) AS circuit_id
  FROM (SELECT *, max(ingestion_date) OVER (PARTITION BY race_id) AS latest
        FROM silver_races WHERE race_id IS NOT NULL)
  WHERE ingestion_date = latest
  GROUP BY race_id
),
per_season AS (
  SELECT r.driver_id, l.season, sum(r.points) AS points,
         count(CASE WHEN r.position = 1 THEN 1 END) AS wins,
         count(CASE WHEN r.position BETWEEN 1 AND 3 THEN 1 END) AS podiums,
         sum(r.position) AS pos_sum, count(r.position) AS pos_n
  FROM silver_results r JOIN race_lookup l ON r.race_id = l.race_id
  GROUP BY r.driver_id, l.season
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id
                               ORDER BY CASE WHEN season IS NULL THEN 1 ELSE 0 END,
                                        coalesce(points, '-inf'::DOUBLE) DESC, season ASC) AS rn
  FROM per_season
)
SELECT driver_id, count(season) AS seasons, min(season) AS first_season, max(season) AS last_season,
       sum(points) AS total_points, CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(podiums) AS BIGINT) AS podiums,
       CASE WHEN sum(pos_n) > 0 THEN CAST(sum(pos_sum) AS DOUBLE) / sum(pos_n) END AS avg_position,
       max(CASE WHEN rn = 1 THEN season END) AS best_season
FROM ranked GROUP BY driver_id
