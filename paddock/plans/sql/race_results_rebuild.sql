-- uses: archive_state
-- every processed result joined to the latest snapshots (all columns but the run time)
SELECT ra.season, ra.round, ra.race_name, ra.race_date, c.circuit_country, c.circuit_locality,
       d.given_name || ' ' || d.family_name AS driver_name, d.driver_nationality, r.car_number,
       k.constructors_name, r.grid, r.laps, r.total_time, r.points, r.position, r.status,
       r.race_id, r.constructor_id, r.driver_id, r.circuit_id, r.ingestion_date
FROM results r
JOIN races ra ON ra.race_id = r.race_id
JOIN circuits c ON c.circuit_id = ra.circuit_id
JOIN drivers d ON d.driver_id = r.driver_id
JOIN constructors k ON k.constructor_id = r.constructor_id
