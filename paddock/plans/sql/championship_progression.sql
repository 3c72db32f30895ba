-- uses: archive_state
-- points and wins accumulated per driver after every round raced in a season
SELECT season, driver_id, round, round_points,
       CAST(sum(round_points) OVER w AS BIGINT) AS points_to_date,
       CAST(sum(round_wins) OVER w AS BIGINT) AS wins_to_date
FROM (
  SELECT season, driver_id, round, CAST(sum(points) AS BIGINT) AS round_points,
         count(*) FILTER (WHERE position = 1) AS round_wins
  FROM race_results GROUP BY season, driver_id, round
)
WINDOW w AS (PARTITION BY season, driver_id ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
