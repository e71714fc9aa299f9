"""velotrip: Spark jobs for bike-share trip records.

Trip files land in an object store, notifications announce them, and raw
dumps wait to be split by month.  The package turns those inputs into
month-partitioned raw zones, station popularity exports, a keyed daily
metrics table and a set of analytical reports, all as Spark DataFrame plans.

Layout:

* ``functions`` - column expressions (time parsing, measures, rounding,
  CSV field handling, notification decoding).
* ``sources``   - readers for the input tables, the raw zone and dumps.
* ``sinks``     - CSV exports, month-partitioned writes, the keyed upsert.
* ``operators`` - DataFrame -> DataFrame transformations.
* ``plans``     - runnable jobs and reports taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the event-driven jobs.
"""

__version__ = "0.1.0"
