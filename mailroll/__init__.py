"""Email-campaign delivery and engagement reporting on Apache Spark.

Subpackages:

* ``functions`` -- column expressions (file-name parsing, status classes, rates, time labels);
* ``sources`` -- typed reads of the input tables (Parquet, catalog, JDBC);
* ``operators`` -- joins, tracking summaries, measures, lookups and sinks;
* ``plans`` -- the report, its stored forms, roll-ups and data-quality views;
* ``streaming`` -- Structured Streaming jobs;
* ``jobs`` -- runnable entry points taking a session and an input folder.
"""

__version__ = "0.1.0"
