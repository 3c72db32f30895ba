-- uses: archive_state
-- the processed constructors snapshot of the last batch
SELECT constructor_id, constructors_name, constructors_nationality, ingestion_date FROM constructors
