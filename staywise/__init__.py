"""staywise: booking-site web analytics on Spark.

The package turns a raw clickstream export (one row per tracked web event,
nested records as positional JSON text) into visitor profiles and booking
fact tables, refreshes them daily or from a stream, reports funnels and
demand, and trains, explains and applies conversion models with MLlib.

Layout:

* ``sources``   - reading the export with declared schemas, the snapshot store.
* ``functions`` - column expressions: JSON flattening, dates, text cleaning.
* ``operators`` - DataFrame -> DataFrame building blocks (profiles, facts,
  reports, features, statistics, metrics, models, explanations).
* ``plans``     - the jobs a data team schedules: initial load, daily refresh,
  backfill, training runs; each takes a folder of export tables.
* ``streaming`` - Structured Streaming versions of the profile and fact jobs.
"""

__version__ = "0.1.0"
