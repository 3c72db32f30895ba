-- distinct numeric field texts of result entries and their lenient int
SELECT value, CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(regexp_replace(value, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1), '[0-9]') THEN regexp_extract(regexp_replace(value, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1) ELSE '0' END AS INTEGER) END AS as_int FROM (
  SELECT DISTINCT v AS value FROM (
    SELECT unnest([e.number, e.position, e.points, e.grid, e.laps]) AS v
    FROM (SELECT unnest(r.Results) AS e FROM (SELECT unnest(MRData.RaceTable.Races) AS r FROM result_pages))
  ) WHERE v IS NOT NULL
)
