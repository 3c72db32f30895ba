-- rows set aside per legacy file
  SELECT 'lap_times' AS "table", t.file_date, t.rows, t.null_key_rows,
         coalesce(r.repeated_rows, 0) AS repeated_rows, coalesce(k.conflicting_keys, 0) AS conflicting_keys
  FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL OR lap IS NULL) AS null_key_rows FROM lap_times GROUP BY file_date) t
  LEFT JOIN (SELECT file_date, CAST(sum(c - 1) AS BIGINT) AS repeated_rows
             FROM (SELECT file_date, count(*) AS c FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL GROUP BY raceId, driverId, lap, position, time, milliseconds, file_date) GROUP BY file_date) r
    ON r.file_date = t.file_date
  LEFT JOIN (SELECT file_date, count(*) AS conflicting_keys FROM (
               SELECT file_date, raceId, driverId, lap FROM (SELECT DISTINCT raceId, driverId, lap, position, time, milliseconds, file_date FROM lap_times WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL)
               GROUP BY file_date, raceId, driverId, lap HAVING count(*) > 1) GROUP BY file_date) k
    ON k.file_date = t.file_date
UNION ALL
  SELECT 'pit_stops' AS "table", t.file_date, t.rows, t.null_key_rows,
         coalesce(r.repeated_rows, 0) AS repeated_rows, coalesce(k.conflicting_keys, 0) AS conflicting_keys
  FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL OR stop IS NULL) AS null_key_rows FROM pit_stops GROUP BY file_date) t
  LEFT JOIN (SELECT file_date, CAST(sum(c - 1) AS BIGINT) AS repeated_rows
             FROM (SELECT file_date, count(*) AS c FROM pit_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL GROUP BY raceId, driverId, stop, lap, time, duration, milliseconds, file_date) GROUP BY file_date) r
    ON r.file_date = t.file_date
  LEFT JOIN (SELECT file_date, count(*) AS conflicting_keys FROM (
               SELECT file_date, raceId, driverId, stop FROM (SELECT DISTINCT raceId, driverId, stop, lap, time, duration, milliseconds, file_date FROM pit_stops WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL)
               GROUP BY file_date, raceId, driverId, stop HAVING count(*) > 1) GROUP BY file_date) k
    ON k.file_date = t.file_date
