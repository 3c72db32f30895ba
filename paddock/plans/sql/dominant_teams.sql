-- uses: archive_state
-- the top ten teams by mean score, all seasons
SELECT team, total_race, avg_point FROM team_ranking WHERE rk <= 10 AND team IS NOT NULL
