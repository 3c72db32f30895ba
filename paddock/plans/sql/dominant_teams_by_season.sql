-- uses: archive_state
-- per season figures of the top ten teams
SELECT season, team, count(*) AS total_race, ((200*sum(point) + count(*)) // (2*count(*)))::DOUBLE / 100 AS avg_point
FROM scored_finishes
WHERE team IN (SELECT team FROM team_ranking WHERE rk <= 10 AND team IS NOT NULL)
GROUP BY season, team
