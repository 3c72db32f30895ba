-- uses: archive_state
-- every first place in race_results
SELECT season, round, race_id, race_name, race_date, circuit_locality, driver_id, driver_name, constructors_name, total_time, points FROM race_results WHERE position = 1
