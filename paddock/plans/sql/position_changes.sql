-- uses: legacy_state
-- position on the first and last recorded lap
SELECT g.race_id, g.driver_id, g.first_lap, g.last_lap, f.position AS start_position, l.position AS end_position,
       f.position - l.position AS gained
FROM (SELECT race_id, driver_id, min(lap) AS first_lap, max(lap) AS last_lap FROM laps GROUP BY race_id, driver_id) g
JOIN laps f ON f.race_id = g.race_id AND f.driver_id = g.driver_id AND f.lap = g.first_lap
JOIN laps l ON l.race_id = g.race_id AND l.driver_id = g.driver_id AND l.lap = g.last_lap
