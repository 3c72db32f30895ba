-- uses: archive_state
-- both display forms of every driver's name
SELECT driver_id, given_name || ' ' || family_name AS given_first, family_name || ' ' || given_name AS family_first FROM drivers
