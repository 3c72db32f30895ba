-- uses: archive_state
-- the processed circuits snapshot of the last batch
SELECT circuit_id, circuit_name, circuit_country, circuit_locality, lat, "long", url, ingestion_date FROM circuits
