-- uses: legacy_state
-- elapsed time and gap to the quickest car per race, driver and lap
SELECT e.race_id, e.driver_id, e.lap, e.elapsed_ms, e.elapsed_ms - m.leader AS gap_ms
FROM (
  SELECT l.race_id, l.driver_id, l.lap,
         (SELECT CASE WHEN count(*) FILTER (WHERE p.milliseconds IS NULL) = 0 THEN CAST(sum(p.milliseconds) AS BIGINT) END
          FROM laps p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap <= l.lap) AS elapsed_ms
  FROM laps l
) e
JOIN (
  SELECT race_id, lap, min(elapsed_ms) AS leader FROM (
    SELECT l.race_id, l.lap,
           (SELECT CASE WHEN count(*) FILTER (WHERE p.milliseconds IS NULL) = 0 THEN CAST(sum(p.milliseconds) AS BIGINT) END
            FROM laps p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap <= l.lap) AS elapsed_ms
    FROM laps l
  ) GROUP BY race_id, lap
) m ON m.race_id = e.race_id AND m.lap = e.lap
