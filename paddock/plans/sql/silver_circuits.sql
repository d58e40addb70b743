SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat AS latitude, lng AS longitude, alt AS altitude, ingestion_date
FROM (SELECT DISTINCT * FROM circuits)
WHERE NOT ("circuitId" IS NULL AND "circuitRef" IS NULL AND "name" IS NULL AND "location" IS NULL AND "country" IS NULL AND "lat" IS NULL AND "lng" IS NULL AND "alt" IS NULL AND "url" IS NULL)
  AND lat BETWEEN -90 AND 90 AND NOT isnan(lat) AND lng BETWEEN -180 AND 180 AND NOT isnan(lng)
  AND CAST(timezone('UTC', ingestion_date) AS DATE) = (SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) FROM circuits)
