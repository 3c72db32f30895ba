-- uses: archive_state
-- versions of each driver's details between snapshot dates, by gaps and islands
, calendar AS (
  SELECT ingestion_date, row_number() OVER (ORDER BY ingestion_date) AS number,
         lead(ingestion_date) OVER (ORDER BY ingestion_date) AS next_date
  FROM (SELECT DISTINCT ingestion_date FROM drivers_b)
), islands AS (
  SELECT d.*, next_date, number - row_number() OVER (
           PARTITION BY driver_id, family_name, given_name, date_of_birth, driver_nationality, driver_number
           ORDER BY number) AS island
  FROM drivers_b d JOIN calendar USING (ingestion_date)
)
SELECT driver_id, family_name, given_name, date_of_birth, driver_nationality, driver_number,
       min(ingestion_date) AS valid_from,
       CASE WHEN bool_or(next_date IS NULL) THEN NULL ELSE max(next_date) END AS valid_to
FROM islands
GROUP BY driver_id, family_name, given_name, date_of_birth, driver_nationality, driver_number, island
