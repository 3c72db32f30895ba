"""Jobs of the archive: feed ingestion, marts, legacy timing analysis,
audits, extraction control and the batch pipeline."""
