-- one untyped row per delivered result entry
SELECT file_date, page_offset, r.season AS season, r.round AS round, r.raceName AS race_name,
       r.Circuit.circuitId AS circuit_id, e.Driver.driverId AS driver_id,
       e.Constructor.constructorId AS constructor_id, e.number AS number, e.position AS position,
       e.points AS points, e.grid AS grid, e.laps AS laps, e.status AS status, e.Time.time AS time
FROM (SELECT file_date, page_offset, r, unnest(r.Results) AS e
      FROM (SELECT file_date, MRData.offset AS page_offset, unnest(MRData.RaceTable.Races) AS r FROM result_pages))
