-- declared totals against pages and records received per feed and date
SELECT feed, file_date, declared, pages, distinct_pages, records, missing_offsets,
       coalesce(records = declared AND missing_offsets = 0, false) AS complete FROM (
  SELECT 'circuits' AS feed, s.file_date, s.declared, s.pages, d.distinct_pages, d.records,
         (SELECT count(*) FROM range(0, greatest(coalesce(s.declared, 0), 0), 1000) o(v)
          WHERE NOT list_contains(d.offsets, CAST(o.v AS VARCHAR))) AS missing_offsets
  FROM (SELECT file_date, max(CASE WHEN regexp_full_match(trim(MRData.total), '[+-]?[0-9]+') THEN TRY_CAST(trim(MRData.total) AS BIGINT) END) AS declared, count(*) AS pages FROM circuit_pages GROUP BY file_date) s
  JOIN (SELECT file_date, count(*) AS distinct_pages, CAST(sum(n) AS BIGINT) AS records, list(DISTINCT off) AS offsets
        FROM (SELECT DISTINCT file_date, MRData, coalesce(len(MRData.CircuitTable.Circuits), 0) AS n, MRData.offset AS off FROM circuit_pages) GROUP BY file_date) d
    ON d.file_date = s.file_date
UNION ALL
  SELECT 'constructors' AS feed, s.file_date, s.declared, s.pages, d.distinct_pages, d.records,
         (SELECT count(*) FROM range(0, greatest(coalesce(s.declared, 0), 0), 1000) o(v)
          WHERE NOT list_contains(d.offsets, CAST(o.v AS VARCHAR))) AS missing_offsets
  FROM (SELECT file_date, max(CASE WHEN regexp_full_match(trim(MRData.total), '[+-]?[0-9]+') THEN TRY_CAST(trim(MRData.total) AS BIGINT) END) AS declared, count(*) AS pages FROM constructor_pages GROUP BY file_date) s
  JOIN (SELECT file_date, count(*) AS distinct_pages, CAST(sum(n) AS BIGINT) AS records, list(DISTINCT off) AS offsets
        FROM (SELECT DISTINCT file_date, MRData, coalesce(len(MRData.ConstructorTable.Constructors), 0) AS n, MRData.offset AS off FROM constructor_pages) GROUP BY file_date) d
    ON d.file_date = s.file_date
UNION ALL
  SELECT 'drivers' AS feed, s.file_date, s.declared, s.pages, d.distinct_pages, d.records,
         (SELECT count(*) FROM range(0, greatest(coalesce(s.declared, 0), 0), 1000) o(v)
          WHERE NOT list_contains(d.offsets, CAST(o.v AS VARCHAR))) AS missing_offsets
  FROM (SELECT file_date, max(CASE WHEN regexp_full_match(trim(MRData.total), '[+-]?[0-9]+') THEN TRY_CAST(trim(MRData.total) AS BIGINT) END) AS declared, count(*) AS pages FROM driver_pages GROUP BY file_date) s
  JOIN (SELECT file_date, count(*) AS distinct_pages, CAST(sum(n) AS BIGINT) AS records, list(DISTINCT off) AS offsets
        FROM (SELECT DISTINCT file_date, MRData, coalesce(len(MRData.DriverTable.Drivers), 0) AS n, MRData.offset AS off FROM driver_pages) GROUP BY file_date) d
    ON d.file_date = s.file_date
UNION ALL
  SELECT 'races' AS feed, s.file_date, s.declared, s.pages, d.distinct_pages, d.records,
         (SELECT count(*) FROM range(0, greatest(coalesce(s.declared, 0), 0), 1000) o(v)
          WHERE NOT list_contains(d.offsets, CAST(o.v AS VARCHAR))) AS missing_offsets
  FROM (SELECT file_date, max(CASE WHEN regexp_full_match(trim(MRData.total), '[+-]?[0-9]+') THEN TRY_CAST(trim(MRData.total) AS BIGINT) END) AS declared, count(*) AS pages FROM race_pages GROUP BY file_date) s
  JOIN (SELECT file_date, count(*) AS distinct_pages, CAST(sum(n) AS BIGINT) AS records, list(DISTINCT off) AS offsets
        FROM (SELECT DISTINCT file_date, MRData, coalesce(len(MRData.RaceTable.Races), 0) AS n, MRData.offset AS off FROM race_pages) GROUP BY file_date) d
    ON d.file_date = s.file_date
UNION ALL
  SELECT 'results' AS feed, s.file_date, s.declared, s.pages, d.distinct_pages, d.records,
         (SELECT count(*) FROM range(0, greatest(coalesce(s.declared, 0), 0), 1000) o(v)
          WHERE NOT list_contains(d.offsets, CAST(o.v AS VARCHAR))) AS missing_offsets
  FROM (SELECT file_date, max(CASE WHEN regexp_full_match(trim(MRData.total), '[+-]?[0-9]+') THEN TRY_CAST(trim(MRData.total) AS BIGINT) END) AS declared, count(*) AS pages FROM result_pages GROUP BY file_date) s
  JOIN (SELECT file_date, count(*) AS distinct_pages, CAST(sum(n) AS BIGINT) AS records, list(DISTINCT off) AS offsets
        FROM (SELECT DISTINCT file_date, MRData, coalesce(list_sum([coalesce(len(x.Results), 0) for x in MRData.RaceTable.Races]), 0) AS n, MRData.offset AS off FROM result_pages) GROUP BY file_date) d
    ON d.file_date = s.file_date
UNION ALL
  SELECT 'qualifying' AS feed, s.file_date, s.declared, s.pages, d.distinct_pages, d.records,
         (SELECT count(*) FROM range(0, greatest(coalesce(s.declared, 0), 0), 1000) o(v)
          WHERE NOT list_contains(d.offsets, CAST(o.v AS VARCHAR))) AS missing_offsets
  FROM (SELECT file_date, max(CASE WHEN regexp_full_match(trim(MRData.total), '[+-]?[0-9]+') THEN TRY_CAST(trim(MRData.total) AS BIGINT) END) AS declared, count(*) AS pages FROM qualifying_pages GROUP BY file_date) s
  JOIN (SELECT file_date, count(*) AS distinct_pages, CAST(sum(n) AS BIGINT) AS records, list(DISTINCT off) AS offsets
        FROM (SELECT DISTINCT file_date, MRData, coalesce(list_sum([coalesce(len(x.QualifyingResults), 0) for x in MRData.RaceTable.Races]), 0) AS n, MRData.offset AS off FROM qualifying_pages) GROUP BY file_date) d
    ON d.file_date = s.file_date
)
