-- uses: archive_state
-- race_results after replaying every batch
SELECT season, round, race_name, race_date, circuit_country, circuit_locality, driver_name, driver_nationality, car_number, constructors_name, grid, laps, total_time, points, position, status, race_id, constructor_id, driver_id, circuit_id, ingestion_date FROM race_results
