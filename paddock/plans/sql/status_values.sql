-- uses: archive_state
-- distinct finishing statuses with their counts
SELECT status, count(*) AS results FROM results GROUP BY status
