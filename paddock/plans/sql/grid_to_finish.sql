-- uses: archive_state
-- places gained from grid to finish per season and driver
SELECT season, driver_id, count(*) AS finishes, avg(grid - position) AS mean_gained,
       max(grid - position) AS best_gained, min(grid - position) AS worst_gained
FROM race_results
WHERE coalesce(regexp_matches(status, '^(Finished|Lapped|[+][0-9]+ Lap)'), position IS NOT NULL)
  AND position IS NOT NULL AND grid IS NOT NULL AND grid > 0
GROUP BY season, driver_id
