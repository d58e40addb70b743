SELECT DISTINCT driverId AS driver_id, driverRef AS driver_ref, number,
       concat_ws(' ', name.forename, name.surname) AS name, dob, nationality, ingestion_date
FROM drivers
WHERE NOT ("driverId" IS NULL AND "driverRef" IS NULL AND "number" IS NULL AND "name" IS NULL AND "dob" IS NULL AND "nationality" IS NULL AND "url" IS NULL)
  AND CAST(timezone('UTC', ingestion_date) AS DATE) = (SELECT CAST(timezone('UTC', max(ingestion_date)) AS DATE) FROM drivers)
