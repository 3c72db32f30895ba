-- uses: archive_state
-- race and driver pairs stored more than once
SELECT race_id, driver_id, count(*) AS count, list_sort(list_distinct(list(constructor_id))) AS constructors
FROM results GROUP BY race_id, driver_id HAVING count(*) > 1
