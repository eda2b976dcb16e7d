"""Structured Streaming: incremental outage detection and continuous ingest."""
