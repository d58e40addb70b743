SELECT "driverId", "driverRef", "number", "name", "dob", "nationality", "url", ingestion_date,
       CAST(NULL AS VARCHAR) AS _rescued_data
FROM drivers WHERE NOT ("driverId" IS NULL AND "driverRef" IS NULL AND "number" IS NULL AND "name" IS NULL AND "dob" IS NULL AND "nationality" IS NULL AND "url" IS NULL)
