-- uses: legacy_state
-- every lap equal to its race's fastest time
SELECT l.race_id, l.driver_id, l.lap, l.milliseconds, l.time
FROM laps l JOIN (SELECT race_id, min(milliseconds) AS best FROM laps GROUP BY race_id) b
  ON b.race_id = l.race_id AND l.milliseconds = b.best
