-- uses: archive_state
-- the processed races snapshot of the last batch
SELECT race_id, circuit_id, race_date, race_time, race_name, round, season, ingestion_date FROM races
