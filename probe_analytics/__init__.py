"""Outage and availability analytics for network reachability probe logs, on PySpark.

Subpackages: `functions` (column expressions), `sources` (tables, text logs, ingest,
writers), `operators` (batch DataFrame operators), `streaming` (incremental detection) and
`plans` (ready-made jobs over a folder of stored tables).
"""

__version__ = "0.1.0"
