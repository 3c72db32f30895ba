-- uses: archive_state
-- share of cars still running after each lap with a retirement, by season
, cars AS (
  SELECT season, laps, NOT regexp_matches(lower(status), '^\s*(finished|\+)') AS retired
  FROM race_results WHERE laps IS NOT NULL AND regexp_matches(status, '\S')
)
SELECT season, lap, at_risk, retired, product(1.0 - retired / at_risk) OVER (PARTITION BY season ORDER BY lap) AS running
FROM (
  SELECT c.season, c.laps AS lap,
    (SELECT count(*) FROM cars o WHERE o.season IS NOT DISTINCT FROM c.season AND o.laps >= c.laps) AS at_risk, count(*) AS retired
  FROM cars c WHERE c.retired GROUP BY c.season, c.laps
)
