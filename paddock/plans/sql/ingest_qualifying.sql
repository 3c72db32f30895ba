-- uses: archive_state
-- the accumulated processed qualifying after every batch
SELECT race_id, circuit_id, constructor_id, driver_id, q1, q2, q3, car_number, position, ingestion_date FROM qualifying
