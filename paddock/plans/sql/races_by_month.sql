-- uses: archive_state
-- races held, countries visited and cars started per calendar month
SELECT strftime(race_date, '%Y') AS year, strftime(race_date, '%m') AS month, count(DISTINCT race_id) AS races,
       count(DISTINCT circuit_country) AS countries, count(*) AS starts
FROM race_results WHERE race_date IS NOT NULL GROUP BY 1, 2
