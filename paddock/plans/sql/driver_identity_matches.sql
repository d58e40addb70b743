WITH RECURSIVE named AS (
  SELECT DISTINCT driverId AS id, dob, regexp_replace(lower(strip_accents(concat(name.forename, name.surname))), '\s', '', 'g') AS plain
  FROM drivers WHERE driverId IS NOT NULL
), near AS (
  SELECT DISTINCT a.id AS a, b.id AS b FROM named a JOIN named b ON a.plain = b.plain AND a.dob = b.dob
  WHERE a.plain <> '' AND a.dob <> '\N'
), reached(a, b) AS (
  SELECT id, id FROM named UNION SELECT r.a, n.b FROM reached r JOIN near n ON r.b = n.a
)
SELECT a AS driver_id, min(b) AS person_id, count(*) AS ids FROM reached GROUP BY a
