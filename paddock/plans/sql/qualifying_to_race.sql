-- uses: archive_state
-- qualifying position against grid and finish for entries in both tables
SELECT q.race_id, q.driver_id, q.constructor_id, q.circuit_id, q.position AS qualifying_position,
       r.grid, r.position AS finish_position, q.position - r.position AS places_gained
FROM qualifying q
JOIN results r ON r.race_id = q.race_id AND r.driver_id = q.driver_id
              AND r.constructor_id = q.constructor_id AND r.circuit_id = q.circuit_id
