-- uses: archive_state
-- races together, and who finished and qualified ahead, per season, team and pair of drivers
SELECT a.season, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(DISTINCT a.race_id) AS races,
       count(*) FILTER (WHERE a.f < b.f) AS a_finished_ahead, count(*) FILTER (WHERE b.f < a.f) AS b_finished_ahead,
       count(*) FILTER (WHERE a.q < b.q) AS a_qualified_ahead, count(*) FILTER (WHERE b.q < a.q) AS b_qualified_ahead
FROM (
  SELECT r.season, r.race_id, r.constructor_id, r.driver_id, coalesce(min(r.position), 1000000) AS f,
         coalesce((SELECT min(q.position) FROM qualifying q WHERE q.race_id = r.race_id
                   AND q.constructor_id = r.constructor_id AND q.driver_id = r.driver_id), 1000000) AS q
  FROM race_results r GROUP BY ALL
) a JOIN (
  SELECT r.season, r.race_id, r.constructor_id, r.driver_id, coalesce(min(r.position), 1000000) AS f,
         coalesce((SELECT min(q.position) FROM qualifying q WHERE q.race_id = r.race_id
                   AND q.constructor_id = r.constructor_id AND q.driver_id = r.driver_id), 1000000) AS q
  FROM race_results r GROUP BY ALL
) b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY ALL
