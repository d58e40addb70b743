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
SELECT constructor_id, constructor_ref, name, nationality, start_date FROM c_history
WHERE start_date <= (SELECT max(ingestion_date) FROM constructors)
  AND (end_date IS NULL OR (SELECT max(ingestion_date) FROM constructors) < end_date)
