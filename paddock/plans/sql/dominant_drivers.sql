-- uses: archive_state
-- the top ten drivers by mean score, all seasons
SELECT driver_name, total_race, avg_point FROM driver_ranking WHERE rk <= 10 AND driver_name IS NOT NULL
