"""atmora: hourly weather and air-quality analytics on Apache Spark.

The package turns polled forecast responses into analysis-ready tables and
reports.  Every step is a DataFrame transformation, so the same code runs as a
one-date batch, a backfill over many dates or a Structured Streaming refresh:

* ``sources``    -- project tables, the HTTP fetch and the append-only landing store
* ``functions``  -- column expressions: bins, time stamps, JSON documents, statistics
* ``operators``  -- snapshots, flattening, the feed join, reports and profiles
* ``plans``      -- the layer jobs (bronze, silver, gold) and named analyses
* ``streaming``  -- incremental refresh driven by landed responses
"""

__version__ = "0.1.0"
