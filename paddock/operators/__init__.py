"""Reusable DataFrame operators: dedupe, quality reports, ranking,
pairing, history folding and table storage."""
