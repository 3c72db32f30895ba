-- uses: legacy_state
-- lap counts and times per race and driver
SELECT race_id, driver_id, count(*) AS laps, max(lap) AS last_lap, count(milliseconds) AS timed_laps,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       CASE WHEN count(milliseconds) > 0 THEN sum(milliseconds)::DOUBLE / count(milliseconds) END AS mean_ms,
       min(milliseconds) AS best_ms
FROM laps GROUP BY race_id, driver_id
