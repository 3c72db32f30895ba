-- uses: archive_state
-- career figures per driver id from race_results
SELECT driver_id, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums, CAST(sum(points) AS BIGINT) AS points,
       min(season) AS first_season, max(season) AS last_season, count(DISTINCT constructors_name) AS teams
FROM race_results GROUP BY driver_id
