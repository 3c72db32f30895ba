-- uses: archive_state
-- the accumulated processed results after every batch
SELECT race_id, circuit_id, constructor_id, driver_id, total_time, grid, laps, car_number, points, position, status, ingestion_date FROM results
