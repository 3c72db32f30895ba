-- uses: archive_state
-- null and missing counts per processed table and column
SELECT 'circuits' AS "table", 'circuit_id' AS column_name, count(*) FILTER (WHERE circuit_id IS NULL) AS nulls, count(*) FILTER (WHERE circuit_id IS NULL OR circuit_id = '') AS missing FROM circuits
UNION ALL SELECT 'circuits' AS "table", 'circuit_name' AS column_name, count(*) FILTER (WHERE circuit_name IS NULL) AS nulls, count(*) FILTER (WHERE circuit_name IS NULL OR circuit_name = '') AS missing FROM circuits
UNION ALL SELECT 'circuits' AS "table", 'circuit_country' AS column_name, count(*) FILTER (WHERE circuit_country IS NULL) AS nulls, count(*) FILTER (WHERE circuit_country IS NULL OR circuit_country = '') AS missing FROM circuits
UNION ALL SELECT 'circuits' AS "table", 'circuit_locality' AS column_name, count(*) FILTER (WHERE circuit_locality IS NULL) AS nulls, count(*) FILTER (WHERE circuit_locality IS NULL OR circuit_locality = '') AS missing FROM circuits
UNION ALL SELECT 'circuits' AS "table", 'lat' AS column_name, count(*) FILTER (WHERE lat IS NULL) AS nulls, count(*) FILTER (WHERE lat IS NULL OR lat = '') AS missing FROM circuits
UNION ALL SELECT 'circuits' AS "table", 'long' AS column_name, count(*) FILTER (WHERE "long" IS NULL) AS nulls, count(*) FILTER (WHERE "long" IS NULL OR "long" = '') AS missing FROM circuits
UNION ALL SELECT 'circuits' AS "table", 'url' AS column_name, count(*) FILTER (WHERE url IS NULL) AS nulls, count(*) FILTER (WHERE url IS NULL OR url = '') AS missing FROM circuits
UNION ALL SELECT 'circuits' AS "table", 'ingestion_date' AS column_name, count(*) FILTER (WHERE ingestion_date IS NULL) AS nulls, count(*) FILTER (WHERE ingestion_date IS NULL) AS missing FROM circuits
UNION ALL SELECT 'constructors' AS "table", 'constructor_id' AS column_name, count(*) FILTER (WHERE constructor_id IS NULL) AS nulls, count(*) FILTER (WHERE constructor_id IS NULL OR constructor_id = '') AS missing FROM constructors
UNION ALL SELECT 'constructors' AS "table", 'constructors_name' AS column_name, count(*) FILTER (WHERE constructors_name IS NULL) AS nulls, count(*) FILTER (WHERE constructors_name IS NULL OR constructors_name = '') AS missing FROM constructors
UNION ALL SELECT 'constructors' AS "table", 'constructors_nationality' AS column_name, count(*) FILTER (WHERE constructors_nationality IS NULL) AS nulls, count(*) FILTER (WHERE constructors_nationality IS NULL OR constructors_nationality = '') AS missing FROM constructors
UNION ALL SELECT 'constructors' AS "table", 'ingestion_date' AS column_name, count(*) FILTER (WHERE ingestion_date IS NULL) AS nulls, count(*) FILTER (WHERE ingestion_date IS NULL) AS missing FROM constructors
UNION ALL SELECT 'drivers' AS "table", 'driver_id' AS column_name, count(*) FILTER (WHERE driver_id IS NULL) AS nulls, count(*) FILTER (WHERE driver_id IS NULL OR driver_id = '') AS missing FROM drivers
UNION ALL SELECT 'drivers' AS "table", 'family_name' AS column_name, count(*) FILTER (WHERE family_name IS NULL) AS nulls, count(*) FILTER (WHERE family_name IS NULL OR family_name = '') AS missing FROM drivers
UNION ALL SELECT 'drivers' AS "table", 'given_name' AS column_name, count(*) FILTER (WHERE given_name IS NULL) AS nulls, count(*) FILTER (WHERE given_name IS NULL OR given_name = '') AS missing FROM drivers
UNION ALL SELECT 'drivers' AS "table", 'date_of_birth' AS column_name, count(*) FILTER (WHERE date_of_birth IS NULL) AS nulls, count(*) FILTER (WHERE date_of_birth IS NULL) AS missing FROM drivers
UNION ALL SELECT 'drivers' AS "table", 'driver_nationality' AS column_name, count(*) FILTER (WHERE driver_nationality IS NULL) AS nulls, count(*) FILTER (WHERE driver_nationality IS NULL OR driver_nationality = '') AS missing FROM drivers
UNION ALL SELECT 'drivers' AS "table", 'driver_number' AS column_name, count(*) FILTER (WHERE driver_number IS NULL) AS nulls, count(*) FILTER (WHERE driver_number IS NULL) AS missing FROM drivers
UNION ALL SELECT 'drivers' AS "table", 'ingestion_date' AS column_name, count(*) FILTER (WHERE ingestion_date IS NULL) AS nulls, count(*) FILTER (WHERE ingestion_date IS NULL) AS missing FROM drivers
UNION ALL SELECT 'races' AS "table", 'race_id' AS column_name, count(*) FILTER (WHERE race_id IS NULL) AS nulls, count(*) FILTER (WHERE race_id IS NULL OR race_id = '') AS missing FROM races
UNION ALL SELECT 'races' AS "table", 'circuit_id' AS column_name, count(*) FILTER (WHERE circuit_id IS NULL) AS nulls, count(*) FILTER (WHERE circuit_id IS NULL OR circuit_id = '') AS missing FROM races
UNION ALL SELECT 'races' AS "table", 'race_date' AS column_name, count(*) FILTER (WHERE race_date IS NULL) AS nulls, count(*) FILTER (WHERE race_date IS NULL) AS missing FROM races
UNION ALL SELECT 'races' AS "table", 'race_time' AS column_name, count(*) FILTER (WHERE race_time IS NULL) AS nulls, count(*) FILTER (WHERE race_time IS NULL OR race_time = '') AS missing FROM races
UNION ALL SELECT 'races' AS "table", 'race_name' AS column_name, count(*) FILTER (WHERE race_name IS NULL) AS nulls, count(*) FILTER (WHERE race_name IS NULL OR race_name = '') AS missing FROM races
UNION ALL SELECT 'races' AS "table", 'round' AS column_name, count(*) FILTER (WHERE round IS NULL) AS nulls, count(*) FILTER (WHERE round IS NULL) AS missing FROM races
UNION ALL SELECT 'races' AS "table", 'season' AS column_name, count(*) FILTER (WHERE season IS NULL) AS nulls, count(*) FILTER (WHERE season IS NULL) AS missing FROM races
UNION ALL SELECT 'races' AS "table", 'ingestion_date' AS column_name, count(*) FILTER (WHERE ingestion_date IS NULL) AS nulls, count(*) FILTER (WHERE ingestion_date IS NULL) AS missing FROM races
UNION ALL SELECT 'results' AS "table", 'race_id' AS column_name, count(*) FILTER (WHERE race_id IS NULL) AS nulls, count(*) FILTER (WHERE race_id IS NULL OR race_id = '') AS missing FROM results
UNION ALL SELECT 'results' AS "table", 'circuit_id' AS column_name, count(*) FILTER (WHERE circuit_id IS NULL) AS nulls, count(*) FILTER (WHERE circuit_id IS NULL OR circuit_id = '') AS missing FROM results
UNION ALL SELECT 'results' AS "table", 'constructor_id' AS column_name, count(*) FILTER (WHERE constructor_id IS NULL) AS nulls, count(*) FILTER (WHERE constructor_id IS NULL OR constructor_id = '') AS missing FROM results
UNION ALL SELECT 'results' AS "table", 'driver_id' AS column_name, count(*) FILTER (WHERE driver_id IS NULL) AS nulls, count(*) FILTER (WHERE driver_id IS NULL OR driver_id = '') AS missing FROM results
UNION ALL SELECT 'results' AS "table", 'total_time' AS column_name, count(*) FILTER (WHERE total_time IS NULL) AS nulls, count(*) FILTER (WHERE total_time IS NULL OR total_time = '') AS missing FROM results
UNION ALL SELECT 'results' AS "table", 'grid' AS column_name, count(*) FILTER (WHERE grid IS NULL) AS nulls, count(*) FILTER (WHERE grid IS NULL) AS missing FROM results
UNION ALL SELECT 'results' AS "table", 'laps' AS column_name, count(*) FILTER (WHERE laps IS NULL) AS nulls, count(*) FILTER (WHERE laps IS NULL) AS missing FROM results
UNION ALL SELECT 'results' AS "table", 'car_number' AS column_name, count(*) FILTER (WHERE car_number IS NULL) AS nulls, count(*) FILTER (WHERE car_number IS NULL) AS missing FROM results
UNION ALL SELECT 'results' AS "table", 'points' AS column_name, count(*) FILTER (WHERE points IS NULL) AS nulls, count(*) FILTER (WHERE points IS NULL) AS missing FROM results
UNION ALL SELECT 'results' AS "table", 'position' AS column_name, count(*) FILTER (WHERE position IS NULL) AS nulls, count(*) FILTER (WHERE position IS NULL) AS missing FROM results
UNION ALL SELECT 'results' AS "table", 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS nulls, count(*) FILTER (WHERE status IS NULL OR status = '') AS missing FROM results
UNION ALL SELECT 'results' AS "table", 'ingestion_date' AS column_name, count(*) FILTER (WHERE ingestion_date IS NULL) AS nulls, count(*) FILTER (WHERE ingestion_date IS NULL) AS missing FROM results
UNION ALL SELECT 'qualifying' AS "table", 'race_id' AS column_name, count(*) FILTER (WHERE race_id IS NULL) AS nulls, count(*) FILTER (WHERE race_id IS NULL OR race_id = '') AS missing FROM qualifying
UNION ALL SELECT 'qualifying' AS "table", 'circuit_id' AS column_name, count(*) FILTER (WHERE circuit_id IS NULL) AS nulls, count(*) FILTER (WHERE circuit_id IS NULL OR circuit_id = '') AS missing FROM qualifying
UNION ALL SELECT 'qualifying' AS "table", 'constructor_id' AS column_name, count(*) FILTER (WHERE constructor_id IS NULL) AS nulls, count(*) FILTER (WHERE constructor_id IS NULL OR constructor_id = '') AS missing FROM qualifying
UNION ALL SELECT 'qualifying' AS "table", 'driver_id' AS column_name, count(*) FILTER (WHERE driver_id IS NULL) AS nulls, count(*) FILTER (WHERE driver_id IS NULL OR driver_id = '') AS missing FROM qualifying
UNION ALL SELECT 'qualifying' AS "table", 'q1' AS column_name, count(*) FILTER (WHERE q1 IS NULL) AS nulls, count(*) FILTER (WHERE q1 IS NULL OR q1 = '') AS missing FROM qualifying
UNION ALL SELECT 'qualifying' AS "table", 'q2' AS column_name, count(*) FILTER (WHERE q2 IS NULL) AS nulls, count(*) FILTER (WHERE q2 IS NULL OR q2 = '') AS missing FROM qualifying
UNION ALL SELECT 'qualifying' AS "table", 'q3' AS column_name, count(*) FILTER (WHERE q3 IS NULL) AS nulls, count(*) FILTER (WHERE q3 IS NULL OR q3 = '') AS missing FROM qualifying
UNION ALL SELECT 'qualifying' AS "table", 'car_number' AS column_name, count(*) FILTER (WHERE car_number IS NULL) AS nulls, count(*) FILTER (WHERE car_number IS NULL) AS missing FROM qualifying
UNION ALL SELECT 'qualifying' AS "table", 'position' AS column_name, count(*) FILTER (WHERE position IS NULL) AS nulls, count(*) FILTER (WHERE position IS NULL) AS missing FROM qualifying
UNION ALL SELECT 'qualifying' AS "table", 'ingestion_date' AS column_name, count(*) FILTER (WHERE ingestion_date IS NULL) AS nulls, count(*) FILTER (WHERE ingestion_date IS NULL) AS missing FROM qualifying
