-- uses: legacy_state
-- laps completed in first position per race and driver
SELECT race_id, driver_id, count(*) AS laps_led FROM laps WHERE position = 1 GROUP BY race_id, driver_id
