-- Processed and presentation tables after the last landed batch, folded
-- from the landed API pages: snapshots are the latest batch, upserted
-- tables the latest row per key among batches without NULL keys.
circuits_b AS (
  SELECT * FROM (
    SELECT r.circuitId AS circuit_id, r.circuitName AS circuit_name, r.Location.country AS circuit_country,
           r.Location.locality AS circuit_locality, r.Location.lat AS lat, r.Location."long" AS "long",
           r.url AS url, file_date AS ingestion_date
    FROM (SELECT file_date, unnest(MRData.CircuitTable.Circuits) AS r FROM circuit_pages)
  ) QUALIFY row_number() OVER (PARTITION BY ingestion_date, circuit_id
      ORDER BY circuit_name NULLS FIRST, circuit_country NULLS FIRST, circuit_locality NULLS FIRST, lat NULLS FIRST, "long" NULLS FIRST, url NULLS FIRST) = 1
),
circuits AS (SELECT * FROM circuits_b WHERE ingestion_date = (SELECT max(ingestion_date) FROM circuits_b)),
constructors_b AS (
  SELECT * FROM (
    SELECT r.constructorId AS constructor_id, r.name AS constructors_name,
           r.nationality AS constructors_nationality, file_date AS ingestion_date
    FROM (SELECT file_date, unnest(MRData.ConstructorTable.Constructors) AS r FROM constructor_pages)
  ) QUALIFY row_number() OVER (PARTITION BY ingestion_date, constructor_id
      ORDER BY constructors_name NULLS FIRST, constructors_nationality NULLS FIRST) = 1
),
constructors AS (SELECT * FROM constructors_b WHERE ingestion_date = (SELECT max(ingestion_date) FROM constructors_b)),
drivers_b AS (
  SELECT * FROM (
    SELECT r.driverId AS driver_id, r.familyName AS family_name, r.givenName AS given_name,
           CASE WHEN regexp_full_match(r.dateOfBirth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(r.dateOfBirth AS DATE) END AS date_of_birth, r.nationality AS driver_nationality,
           CASE WHEN regexp_full_match(regexp_replace(r.permanentNumber, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(regexp_replace(r.permanentNumber, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1), '[0-9]') THEN regexp_extract(regexp_replace(r.permanentNumber, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1) ELSE '0' END AS INTEGER) END AS driver_number, file_date AS ingestion_date
    FROM (SELECT file_date, unnest(MRData.DriverTable.Drivers) AS r FROM driver_pages)
  ) QUALIFY row_number() OVER (PARTITION BY ingestion_date, driver_id
      ORDER BY given_name NULLS FIRST, family_name NULLS FIRST, date_of_birth NULLS FIRST, driver_nationality NULLS FIRST, driver_number NULLS FIRST) = 1
),
drivers AS (SELECT * FROM drivers_b WHERE ingestion_date = (SELECT max(ingestion_date) FROM drivers_b)),
races_b AS (
  SELECT * FROM (
    SELECT regexp_replace(r.raceName, ' +', '_', 'g') || r.round || r.season AS race_id, r.Circuit.circuitId AS circuit_id, CASE WHEN regexp_full_match(r.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(r.date AS DATE) END AS race_date,
           r.time AS race_time, r.raceName AS race_name, CASE WHEN regexp_full_match(regexp_replace(r.round, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(regexp_replace(r.round, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1), '[0-9]') THEN regexp_extract(regexp_replace(r.round, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1) ELSE '0' END AS INTEGER) END AS round,
           CASE WHEN regexp_full_match(regexp_replace(r.season, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(regexp_replace(r.season, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1), '[0-9]') THEN regexp_extract(regexp_replace(r.season, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1) ELSE '0' END AS INTEGER) END AS season, file_date AS ingestion_date
    FROM (SELECT file_date, unnest(MRData.RaceTable.Races) AS r FROM race_pages)
  ) QUALIFY row_number() OVER (PARTITION BY ingestion_date, race_id
      ORDER BY race_date DESC NULLS LAST, circuit_id NULLS FIRST, race_time NULLS FIRST, race_name NULLS FIRST, round NULLS FIRST, season NULLS FIRST) = 1
),
races AS (SELECT * FROM races_b WHERE ingestion_date = (SELECT max(ingestion_date) FROM races_b)),
results_b AS (
  SELECT * FROM (
    SELECT regexp_replace(r.raceName, ' +', '_', 'g') || r.round || r.season AS race_id, r.Circuit.circuitId AS circuit_id, e.Constructor.constructorId AS constructor_id,
           e.Driver.driverId AS driver_id, e.Time.time AS total_time, CASE WHEN regexp_full_match(regexp_replace(e.grid, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(regexp_replace(e.grid, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1), '[0-9]') THEN regexp_extract(regexp_replace(e.grid, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1) ELSE '0' END AS INTEGER) END AS grid,
           CASE WHEN regexp_full_match(regexp_replace(e.laps, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(regexp_replace(e.laps, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1), '[0-9]') THEN regexp_extract(regexp_replace(e.laps, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1) ELSE '0' END AS INTEGER) END AS laps, CASE WHEN regexp_full_match(regexp_replace(e.number, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(regexp_replace(e.number, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1), '[0-9]') THEN regexp_extract(regexp_replace(e.number, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1) ELSE '0' END AS INTEGER) END AS car_number, CASE WHEN regexp_full_match(regexp_replace(e.points, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(regexp_replace(e.points, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1), '[0-9]') THEN regexp_extract(regexp_replace(e.points, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1) ELSE '0' END AS INTEGER) END AS points,
           CASE WHEN regexp_full_match(regexp_replace(e.position, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(regexp_replace(e.position, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1), '[0-9]') THEN regexp_extract(regexp_replace(e.position, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1) ELSE '0' END AS INTEGER) END AS position, e.status AS status, file_date AS ingestion_date
    FROM (SELECT file_date, r, unnest(r.Results) AS e
          FROM (SELECT file_date, unnest(MRData.RaceTable.Races) AS r FROM result_pages))
  ) QUALIFY row_number() OVER (PARTITION BY ingestion_date, race_id, driver_id
      ORDER BY constructor_id NULLS FIRST, circuit_id NULLS FIRST, total_time NULLS FIRST, grid NULLS FIRST, laps NULLS FIRST, car_number NULLS FIRST, points NULLS FIRST, position NULLS FIRST, status NULLS FIRST) = 1
),
results_ok AS (
  SELECT * FROM results_b WHERE ingestion_date NOT IN (
    SELECT ingestion_date FROM results_b
    WHERE race_id IS NULL OR driver_id IS NULL OR constructor_id IS NULL OR circuit_id IS NULL)
),
results AS (
  SELECT * FROM results_ok QUALIFY row_number() OVER (
    PARTITION BY race_id, driver_id, constructor_id, circuit_id ORDER BY ingestion_date DESC) = 1
),
qualifying_b AS (
  SELECT * FROM (
    SELECT regexp_replace(r.raceName, ' +', '_', 'g') || r.round || r.season AS race_id, r.Circuit.circuitId AS circuit_id, e.Constructor.constructorId AS constructor_id,
           e.Driver.driverId AS driver_id, e.Q1 AS q1, e.Q2 AS q2, e.Q3 AS q3,
           CASE WHEN regexp_full_match(regexp_replace(e.number, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(regexp_replace(e.number, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1), '[0-9]') THEN regexp_extract(regexp_replace(e.number, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1) ELSE '0' END AS INTEGER) END AS car_number, CASE WHEN regexp_full_match(regexp_replace(e.position, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(regexp_replace(e.position, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1), '[0-9]') THEN regexp_extract(regexp_replace(e.position, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1) ELSE '0' END AS INTEGER) END AS position, file_date AS ingestion_date
    FROM (SELECT file_date, r, unnest(r.QualifyingResults) AS e
          FROM (SELECT file_date, unnest(MRData.RaceTable.Races) AS r FROM qualifying_pages))
  ) QUALIFY row_number() OVER (PARTITION BY ingestion_date, race_id, driver_id
      ORDER BY constructor_id NULLS FIRST, circuit_id NULLS FIRST, q1 NULLS FIRST, q2 NULLS FIRST, q3 NULLS FIRST, car_number NULLS FIRST, position NULLS FIRST) = 1
),
qualifying AS (
  SELECT * FROM qualifying_b
  WHERE ingestion_date NOT IN (
    SELECT ingestion_date FROM qualifying_b
    WHERE race_id IS NULL OR driver_id IS NULL OR constructor_id IS NULL OR circuit_id IS NULL)
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, constructor_id, circuit_id ORDER BY ingestion_date DESC) = 1
),
race_results AS (
  SELECT ra.season, ra.round, ra.race_name, ra.race_date, c.circuit_country, c.circuit_locality,
         d.given_name || ' ' || d.family_name AS driver_name, d.driver_nationality, r.car_number,
         k.constructors_name, r.grid, r.laps, r.total_time, r.points, r.position, r.status,
         r.race_id, r.constructor_id, r.driver_id, r.circuit_id, r.ingestion_date
  FROM results_ok r
  JOIN races_b ra ON ra.race_id = r.race_id AND ra.ingestion_date = r.ingestion_date
  JOIN circuits_b c ON c.circuit_id = ra.circuit_id AND c.ingestion_date = r.ingestion_date
  JOIN drivers_b d ON d.driver_id = r.driver_id AND d.ingestion_date = r.ingestion_date
  JOIN constructors_b k ON k.constructor_id = r.constructor_id AND k.ingestion_date = r.ingestion_date
  QUALIFY row_number() OVER (PARTITION BY r.race_id, r.driver_id, r.constructor_id, r.circuit_id
                             ORDER BY r.ingestion_date DESC) = 1
),
scored_finishes AS (
  SELECT ra.season, d.family_name || ' ' || d.given_name AS driver_name, k.constructors_name AS team,
         r.position, 11 - r.position AS point
  FROM results r
  JOIN races ra ON ra.race_id = r.race_id
  JOIN drivers d ON d.driver_id = r.driver_id
  JOIN constructors k ON k.constructor_id = r.constructor_id
  WHERE r.position IS NOT NULL AND r.position <= 10
),
driver_groups AS (
  SELECT driver_name, count(*) AS total_race, sum(point) AS s FROM scored_finishes GROUP BY driver_name
),
driver_ranking AS (
  SELECT driver_name, total_race, ((200 * s + total_race) // (2 * total_race))::DOUBLE / 100 AS avg_point,
         CAST(rank() OVER (ORDER BY s / total_race DESC) AS INTEGER) AS rk
  FROM driver_groups WHERE total_race > 50
),
team_groups AS (
  SELECT team, count(*) AS total_race, sum(point) AS s FROM scored_finishes GROUP BY team
),
team_ranking AS (
  SELECT team, total_race, ((200 * s + total_race) // (2 * total_race))::DOUBLE / 100 AS avg_point,
         CAST(rank() OVER (ORDER BY s / total_race DESC) AS INTEGER) AS rk
  FROM team_groups WHERE total_race > 100
)
