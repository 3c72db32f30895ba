-- uses: archive_state
-- per season figures of the top ten drivers
SELECT season, driver_name, count(*) AS total_race, ((200*sum(point) + count(*)) // (2*count(*)))::DOUBLE / 100 AS avg_point
FROM scored_finishes
WHERE driver_name IN (SELECT driver_name FROM driver_ranking WHERE rk <= 10 AND driver_name IS NOT NULL)
GROUP BY season, driver_name
