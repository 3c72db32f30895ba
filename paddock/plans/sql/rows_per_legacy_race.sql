-- uses: legacy_state
-- stored rows per legacy race id
SELECT 'lap_times' AS "table", race_id, count(*) AS rows FROM laps GROUP BY race_id
UNION ALL SELECT 'pit_stops', race_id, count(*) FROM stops GROUP BY race_id
