-- uses: archive_state
-- stored results that the race_results joins would drop
SELECT * FROM (
  SELECT r.race_id, r.driver_id, r.constructor_id, r.circuit_id, r.ingestion_date,
         ra.race_id IS NULL AS no_race, c.circuit_id IS NULL AS no_circuit,
         d.driver_id IS NULL AS no_driver, k.constructor_id IS NULL AS no_constructor
  FROM results r
  LEFT JOIN races_b ra ON ra.race_id = r.race_id AND ra.ingestion_date = r.ingestion_date
  LEFT JOIN circuits_b c ON c.circuit_id = ra.circuit_id AND c.ingestion_date = r.ingestion_date
  LEFT JOIN drivers_b d ON d.driver_id = r.driver_id AND d.ingestion_date = r.ingestion_date
  LEFT JOIN constructors_b k ON k.constructor_id = r.constructor_id AND k.ingestion_date = r.ingestion_date
) WHERE no_race OR no_circuit OR no_driver OR no_constructor
