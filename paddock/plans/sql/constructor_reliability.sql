-- uses: archive_state
-- starts, finishes and retirement rate per season and team; the status tells a retirement
SELECT season, team, starts, classified, starts - classified AS retirements, (starts - classified) / starts AS retirement_rate
FROM (
  SELECT season, constructors_name AS team, count(*) AS starts,
         count(*) FILTER (WHERE coalesce(regexp_matches(status, '^(Finished|Lapped|[+][0-9]+ Lap)'), position IS NOT NULL)) AS classified
  FROM race_results GROUP BY season, constructors_name
)
