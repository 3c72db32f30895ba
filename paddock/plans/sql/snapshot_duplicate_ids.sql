-- ids repeated within one batch date of the snapshot feeds
SELECT feed, file_date, id, count(*) AS count FROM (
  SELECT 'circuits' AS feed, file_date, r.circuitId AS id FROM (SELECT file_date, unnest(MRData.CircuitTable.Circuits) AS r FROM circuit_pages)
  UNION ALL SELECT 'constructors', file_date, r.constructorId FROM (SELECT file_date, unnest(MRData.ConstructorTable.Constructors) AS r FROM constructor_pages)
  UNION ALL SELECT 'drivers', file_date, r.driverId FROM (SELECT file_date, unnest(MRData.DriverTable.Drivers) AS r FROM driver_pages)
  UNION ALL SELECT 'races', file_date, regexp_replace(r.raceName, ' +', '_', 'g') || r.round || r.season FROM (SELECT file_date, unnest(MRData.RaceTable.Races) AS r FROM race_pages)
) GROUP BY feed, file_date, id HAVING count(*) > 1
