-- uses: legacy_state
-- the stored lap table after every file
SELECT race_id, driver_id, lap, position, time, milliseconds, file_date FROM laps
