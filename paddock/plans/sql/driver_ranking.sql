-- uses: archive_state
-- drivers with more than 50 scored finishes, ranked by mean score
SELECT driver_name, total_race, avg_point, rk FROM driver_ranking
