-- uses: archive_state
-- championship position of every driver after every round of a season
SELECT *, CAST(rank() OVER (PARTITION BY season, round ORDER BY points DESC, wins DESC) AS INTEGER) AS standing FROM (
  SELECT d.season, n.round, d.driver_id, CAST(coalesce(sum(r.points), 0) AS BIGINT) AS points,
         count(*) FILTER (WHERE r.position = 1) AS wins
  FROM (SELECT DISTINCT season, driver_id FROM race_results WHERE round IS NOT NULL) d
  JOIN (SELECT DISTINCT season, round FROM race_results WHERE round IS NOT NULL) n ON n.season = d.season
  LEFT JOIN race_results r ON r.season = d.season AND r.driver_id = d.driver_id AND r.round <= n.round
  GROUP BY ALL
)
