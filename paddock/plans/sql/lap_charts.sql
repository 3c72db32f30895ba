-- uses: legacy_state
-- running order per race and lap
SELECT race_id, lap, list(driver_id ORDER BY position ASC NULLS LAST, driver_id ASC) AS running_order, count(*) AS cars
FROM laps GROUP BY race_id, lap
