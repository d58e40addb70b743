SELECT "constructorId", "constructorRef", "name", "nationality", "url", ingestion_date,
       CAST(NULL AS VARCHAR) AS _rescued_data
FROM constructors WHERE NOT ("constructorId" IS NULL AND "constructorRef" IS NULL AND "name" IS NULL AND "nationality" IS NULL AND "url" IS NULL)
