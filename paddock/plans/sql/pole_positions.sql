-- uses: archive_state
-- the first qualifier of every race and the best of its session times
SELECT race_id, driver_id, constructor_id,
       least(CASE WHEN regexp_full_match(q1, '(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})') THEN (coalesce(TRY_CAST(nullif(regexp_extract(q1, '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 1), '') AS INTEGER), 0) * 60 + CAST(regexp_extract(q1, '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 2) AS INTEGER)) * 1000 + CAST(regexp_extract(q1, '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 3) AS INTEGER) END, CASE WHEN regexp_full_match(q2, '(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})') THEN (coalesce(TRY_CAST(nullif(regexp_extract(q2, '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 1), '') AS INTEGER), 0) * 60 + CAST(regexp_extract(q2, '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 2) AS INTEGER)) * 1000 + CAST(regexp_extract(q2, '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 3) AS INTEGER) END, CASE WHEN regexp_full_match(q3, '(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})') THEN (coalesce(TRY_CAST(nullif(regexp_extract(q3, '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 1), '') AS INTEGER), 0) * 60 + CAST(regexp_extract(q3, '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 2) AS INTEGER)) * 1000 + CAST(regexp_extract(q3, '^(?:([0-9]+):)?([0-5]?[0-9])\.([0-9]{3})$', 3) AS INTEGER) END) AS best_ms
FROM qualifying WHERE position = 1
