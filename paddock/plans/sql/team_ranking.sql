-- uses: archive_state
-- teams with more than 100 scored finishes, ranked by mean score
SELECT team, total_race, avg_point, rk FROM team_ranking
