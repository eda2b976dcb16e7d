"""Table readers, per-target text logs, ingest and table writers."""
