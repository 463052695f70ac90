"""Star-schema analytics for community-event data on Apache Spark.

The package turns four nested, daily-delivered sources (events with their RSVP
arrays, groups, members with their memberships, venues) into staging tables,
enriched tables, dimensions, facts and BI views, and runs the data checks,
incremental loads and diagnostics around them.

Layout:

* ``sources``   – declared schemas, readers, sinks and the keyed-table upsert.
* ``functions`` – Column-to-Column helpers (keys, text cleaning, dates, flags).
* ``operators`` – DataFrame-to-DataFrame helpers (latest version per key,
  nearest-date matching, calendars, milestones, watermarks).
* ``plans``     – the models themselves, checks, reports and the
  ``(spark, source_dir)`` jobs.
* ``streaming`` – the event stream that keeps the keyed event table current.
"""

__version__ = "0.1.0"
