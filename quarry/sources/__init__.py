"""Readers and writers: declared-schema table scans, CSV/TSV files and landed payloads."""
