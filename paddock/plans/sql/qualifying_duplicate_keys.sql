-- race and driver pairs delivered more than once in a batch
SELECT file_date, race_id, driver_id, count(*) AS count FROM (
  SELECT file_date, regexp_replace(r.raceName, ' +', '_', 'g') || r.round || r.season AS race_id, e.Driver.driverId AS driver_id
  FROM (SELECT file_date, r, unnest(r.QualifyingResults) AS e
        FROM (SELECT file_date, unnest(MRData.RaceTable.Races) AS r FROM qualifying_pages))
) GROUP BY file_date, race_id, driver_id HAVING count(*) > 1
