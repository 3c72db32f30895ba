-- distinct race name, round and season triples with their race id
SELECT DISTINCT r.raceName AS race_name, r.round AS round, r.season AS season, regexp_replace(r.raceName, ' +', '_', 'g') || r.round || r.season AS race_id
FROM (SELECT unnest(MRData.RaceTable.Races) AS r FROM race_pages)
