"""orderloom: turn operational sales extracts into analytics-ready tables with Spark.

The package is a set of ``DataFrame -> DataFrame`` building blocks with I/O at the
edges:

* ``orderloom.functions``  column expressions (whitespace stripping, date parsing)
* ``orderloom.sources``    table, CSV, JDBC readers and the CSV / Parquet sinks
* ``orderloom.operators``  cleaning, filters, joins, enrichment, merges, sketches
* ``orderloom.plans``      the jobs: extracts, the wide sales table, dashboards,
                           data-quality reports, star-schema loads, models
* ``orderloom.streaming``  Structured Streaming versions of the sales-feed jobs
"""

__version__ = "0.1.0"
