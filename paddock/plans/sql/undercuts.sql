-- uses: legacy_state
-- each pit stop, the rival ahead on the lap before, and who was ahead once the rival had stopped
SELECT race_id, driver_id, stop, lap, rival_id, rival_lap,
  (SELECT l.position FROM laps l WHERE l.race_id = s.race_id AND l.driver_id = s.driver_id AND l.lap = s.rival_lap)
  < (SELECT l.position FROM laps l WHERE l.race_id = s.race_id AND l.driver_id = s.rival_id AND l.lap = s.rival_lap) AS won
FROM (
  SELECT r.*, (SELECT min(o.lap) FROM stops o WHERE o.race_id = r.race_id AND o.driver_id = r.rival_id AND o.lap > r.lap) AS rival_lap
  FROM (
    SELECT t.race_id, t.driver_id, t.stop, t.lap, arg_max(o.driver_id, struct_pack(p := o.position, d := -o.driver_id)) AS rival_id
    FROM stops t
    LEFT JOIN laps b ON b.race_id = t.race_id AND b.driver_id = t.driver_id AND b.lap = t.lap - 1
    LEFT JOIN laps o ON o.race_id = b.race_id AND o.lap = b.lap AND o.position < b.position
    GROUP BY ALL
  ) r
) s
