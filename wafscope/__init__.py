"""Spark-native analytics for web application firewall (WAF) exports.

The firewall exports four tables: attack events, report parameters, protection
modules and their rules.  This package turns them into the tables behind a
security report (severity counters, an attack timeline, attack-type and client
rankings, the active configuration, user-agent statistics) with built-in Spark
DataFrame operations, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions`` -- column expressions (ISO-8601 parsing, flags, key
  normalisation, mode labels).
* ``sources`` -- readers for the exports (Parquet tables and CSV files).
* ``operators`` -- DataFrame -> DataFrame building blocks of the report.
* ``plans`` -- whole jobs: the report, the user-agent export and batch merges.
* ``streaming`` -- Structured Streaming versions of ingest and the counters.
* ``queries`` -- one function per named query, taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
