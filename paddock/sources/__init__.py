"""Readers and writers at the edges of the engine: landed API pages, legacy
timing files, stored tables, a paged REST source and JDBC."""
