-- uses: archive_state
-- the processed drivers snapshot of the last batch
SELECT driver_id, family_name, given_name, date_of_birth, driver_nationality, driver_number, ingestion_date FROM drivers
