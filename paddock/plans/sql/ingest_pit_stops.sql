-- uses: legacy_state
-- the stored pit-stop table after every file
SELECT race_id, driver_id, stop, lap, time, duration, milliseconds, file_date FROM stops
