WITH kept AS (
  SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
         lat AS latitude, lng AS longitude, alt AS altitude, ingestion_date
  FROM (SELECT DISTINCT * FROM circuits) WHERE NOT ("circuitId" IS NULL AND "circuitRef" IS NULL AND "name" IS NULL AND "location" IS NULL AND "country" IS NULL AND "lat" IS NULL AND "lng" IS NULL AND "alt" IS NULL AND "url" IS NULL)
)
SELECT circuit_id, circuit_ref, latitude, longitude, ingestion_date,
       latitude IS NULL OR isnan(latitude) OR NOT (latitude BETWEEN -90 AND 90) AS bad_latitude,
       longitude IS NULL OR isnan(longitude) OR NOT (longitude BETWEEN -180 AND 180) AS bad_longitude
FROM kept
WHERE latitude IS NULL OR isnan(latitude) OR NOT (latitude BETWEEN -90 AND 90)
   OR longitude IS NULL OR isnan(longitude) OR NOT (longitude BETWEEN -180 AND 180)
