"""starward: a Spark-native engine for loading and reporting on a clinic visit warehouse.

The package is organised by role:

* ``functions`` - scalar ``Column`` expressions (names, widths, dates, times, emails, CSV fields).
* ``sources``   - readers for the operational tables and the daily CSV drops, and the file sinks.
* ``operators`` - schema-independent DataFrame operators: as-of rebuilds, merges, surrogate keys,
  constraint checks, sequence numbers and connected components.
* ``plans``     - the clinic model bound to those operators: extracts, the warehouse refresh, the
  daily file load, the star-join reports, the audit log and the analytical reports.
* ``streaming`` - Structured Streaming jobs that ingest drop deliveries as they arrive.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
