-- uses: archive_state
-- first and last delivery of each race's results against its date
SELECT c.race_id, ra.race_date, c.first_file_date, c.last_file_date, c.deliveries,
       CAST(c.first_file_date - ra.race_date AS INTEGER) AS lag_days,
       (c.first_file_date - ra.race_date) > 7 AS late, c.deliveries > 1 AS corrected
FROM (
  SELECT race_id, min(file_date) AS first_file_date, max(file_date) AS last_file_date, count(DISTINCT file_date) AS deliveries
  FROM (SELECT file_date, regexp_replace(r.raceName, ' +', '_', 'g') || r.round || r.season AS race_id
        FROM (SELECT file_date, r, unnest(r.Results) AS e
              FROM (SELECT file_date, unnest(MRData.RaceTable.Races) AS r FROM result_pages)))
  GROUP BY race_id
) c LEFT JOIN races ra ON ra.race_id = c.race_id
