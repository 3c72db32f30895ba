-- page requests implied by each landed response
  SELECT 'circuits' AS object, file_date, unnest(range(0, greatest(total, 1), 1000))::INTEGER AS page_offset, 1000 AS page_limit
  FROM (SELECT file_date, coalesce(max(CASE WHEN regexp_full_match(trim(MRData.total), '[+-]?[0-9]+') THEN TRY_CAST(trim(MRData.total) AS BIGINT) END), 0) AS total FROM circuit_pages GROUP BY file_date)
UNION ALL
  SELECT 'constructors' AS object, file_date, unnest(range(0, greatest(total, 1), 1000))::INTEGER AS page_offset, 1000 AS page_limit
  FROM (SELECT file_date, coalesce(max(CASE WHEN regexp_full_match(trim(MRData.total), '[+-]?[0-9]+') THEN TRY_CAST(trim(MRData.total) AS BIGINT) END), 0) AS total FROM constructor_pages GROUP BY file_date)
UNION ALL
  SELECT 'drivers' AS object, file_date, unnest(range(0, greatest(total, 1), 1000))::INTEGER AS page_offset, 1000 AS page_limit
  FROM (SELECT file_date, coalesce(max(CASE WHEN regexp_full_match(trim(MRData.total), '[+-]?[0-9]+') THEN TRY_CAST(trim(MRData.total) AS BIGINT) END), 0) AS total FROM driver_pages GROUP BY file_date)
UNION ALL
  SELECT 'races' AS object, file_date, unnest(range(0, greatest(total, 1), 1000))::INTEGER AS page_offset, 1000 AS page_limit
  FROM (SELECT file_date, coalesce(max(CASE WHEN regexp_full_match(trim(MRData.total), '[+-]?[0-9]+') THEN TRY_CAST(trim(MRData.total) AS BIGINT) END), 0) AS total FROM race_pages GROUP BY file_date)
UNION ALL
  SELECT 'results' AS object, file_date, unnest(range(0, greatest(total, 1), 1000))::INTEGER AS page_offset, 1000 AS page_limit
  FROM (SELECT file_date, coalesce(max(CASE WHEN regexp_full_match(trim(MRData.total), '[+-]?[0-9]+') THEN TRY_CAST(trim(MRData.total) AS BIGINT) END), 0) AS total FROM result_pages GROUP BY file_date)
UNION ALL
  SELECT 'qualifying' AS object, file_date, unnest(range(0, greatest(total, 1), 1000))::INTEGER AS page_offset, 1000 AS page_limit
  FROM (SELECT file_date, coalesce(max(CASE WHEN regexp_full_match(trim(MRData.total), '[+-]?[0-9]+') THEN TRY_CAST(trim(MRData.total) AS BIGINT) END), 0) AS total FROM qualifying_pages GROUP BY file_date)
