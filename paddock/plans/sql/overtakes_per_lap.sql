WITH o AS (
  SELECT raceId, driverId, lap, position FROM lap_times
  WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL AND position IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY ingestion_date DESC, position) = 1
), compared AS (
  SELECT n.raceId, n.lap, n.driverId, p.position AS was, n.position AS is_now
  FROM o n JOIN o p ON n.raceId = p.raceId AND n.driverId = p.driverId AND p.lap = n.lap - 1
  WHERE NOT EXISTS (SELECT 1 FROM pit_stops s WHERE s.raceId = n.raceId AND s.driverId = n.driverId AND s.lap IN (n.lap, n.lap - 1))
), passed AS (
  SELECT a.raceId, a.lap, count(*) AS overtakes
  FROM compared a JOIN compared b ON a.raceId = b.raceId AND a.lap = b.lap AND a.was > b.was AND a.is_now < b.is_now
  GROUP BY ALL
)
SELECT c.raceId AS race_id, c.lap, count(*) AS drivers, coalesce(any_value(p.overtakes), 0) AS overtakes
FROM compared c LEFT JOIN passed p ON c.raceId = p.raceId AND c.lap = p.lap
GROUP BY c.raceId, c.lap
