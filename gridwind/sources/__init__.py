"""Readers, ingest jobs and sinks for the gridded tables."""
