SELECT "circuitId", "circuitRef", "name", "location", "country", "lat", "lng", "alt", "url", ingestion_date,
       CAST(NULL AS VARCHAR) AS _rescued_data
FROM circuits WHERE NOT ("circuitId" IS NULL AND "circuitRef" IS NULL AND "name" IS NULL AND "location" IS NULL AND "country" IS NULL AND "lat" IS NULL AND "lng" IS NULL AND "alt" IS NULL AND "url" IS NULL)
