-- uses: legacy_state
-- stints between pit stops, numbering only stints that hold laps
SELECT race_id, driver_id, CAST(dense_rank() OVER (PARTITION BY race_id, driver_id ORDER BY k) AS INTEGER) AS stint,
       first_lap, last_lap, laps, mean_ms
FROM (
  SELECT race_id, driver_id, k, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps, avg(milliseconds) AS mean_ms
  FROM (
    SELECT l.race_id, l.driver_id, l.lap, l.milliseconds,
           (SELECT count(DISTINCT s.lap) FROM stops s
            WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap < l.lap) AS k
    FROM laps l
  ) GROUP BY race_id, driver_id, k
)
