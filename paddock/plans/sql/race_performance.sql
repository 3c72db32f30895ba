-- uses: archive_state, legacy_state
-- pace, pace rank and pit stops of each car beside its named result
SELECT c.race_id AS timing_race_id, c.driver_id AS timing_driver_id, r.race_id, r.driver_id, r.constructor_id, r.circuit_id,
       r.season, r.race_name, r.driver_name, r.constructors_name, r.position, c.laps, c.mean_ms,
       CASE WHEN c.mean_ms IS NOT NULL THEN c.pace_rank END AS pace_rank,
       coalesce(p.stops, 0) AS stops, coalesce(p.pit_ms, 0) AS pit_ms
FROM (SELECT *, rank() OVER (PARTITION BY race_id ORDER BY mean_ms NULLS LAST) AS pace_rank
      FROM (SELECT race_id, driver_id, count(*) AS laps, avg(milliseconds) AS mean_ms FROM laps GROUP BY ALL)) c
LEFT JOIN (SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS pit_ms FROM stops GROUP BY ALL) p
  ON p.race_id = c.race_id AND p.driver_id = c.driver_id
JOIN timing_races t ON t.raceId = c.race_id
JOIN timing_drivers d ON d.driverId = c.driver_id
JOIN race_results r ON r.driver_id = d.driverRef AND r.race_id = regexp_replace(t.name, ' +', '_', 'g') || t.round || t.year
