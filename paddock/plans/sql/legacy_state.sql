-- Stored legacy tables after the last file: NULL-key rows set aside, exact
-- repeats once, files with conflicting rows for a key rejected, latest file wins.
laps_k AS (
  SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
  FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
),
laps AS (
  SELECT race_id, driver_id, lap, position, time, milliseconds, strftime(file_date, '%Y-%m-%d') AS file_date
  FROM laps_k
  WHERE file_date NOT IN (SELECT file_date FROM laps_k GROUP BY file_date, race_id, driver_id, lap HAVING count(*) > 1)
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY laps_k.file_date DESC) = 1
),
stops_k AS (
  SELECT DISTINCT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, file_date
  FROM pit_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL
),
stops AS (
  SELECT race_id, driver_id, stop, lap, time, duration, milliseconds, strftime(file_date, '%Y-%m-%d') AS file_date
  FROM stops_k
  WHERE file_date NOT IN (SELECT file_date FROM stops_k GROUP BY file_date, race_id, driver_id, stop HAVING count(*) > 1)
  QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, stop ORDER BY stops_k.file_date DESC) = 1
)
