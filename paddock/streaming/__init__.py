"""Structured Streaming jobs: legacy timing files and landed API batches."""
