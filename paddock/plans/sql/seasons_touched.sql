-- uses: archive_state
-- seasons written by the last results batch
SELECT DISTINCT season FROM race_results WHERE ingestion_date = (SELECT max(file_date) FROM result_pages)
