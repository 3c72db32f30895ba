-- uses: legacy_state
-- stops and stationary time per race and driver
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       max(milliseconds) AS longest_ms, max(lap) AS last_stop_lap
FROM stops GROUP BY race_id, driver_id
