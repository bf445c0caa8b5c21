"""epiroll: weekly public-health and weather surveillance tables on Spark.

The package loads landed daily weather rows, fetched cumulative case documents
and weekly influenza-like-illness (ILI) responses into keyed tables, turns
running totals into new cases, rolls daily data up on three week calendars
(Monday-based, Sunday-based and MMWR epiweeks) and builds season-tagged report
tables.  Every step is a DataFrame transformation, so Catalyst plans it and the
work spreads over however many series, stations and regions the input holds.

Layout:

* ``functions``  -- Column expressions: week calendars, units, seasons, labels.
* ``sources``    -- Readers for the three feeds and the keyed table store.
* ``operators``  -- DataFrame -> DataFrame building blocks (keyed writes,
  rollups, statistics).
* ``plans``      -- End-to-end jobs composed from the operators.
* ``streaming``  -- The same loads driven by Structured Streaming.
* ``jobs``       -- One ``(spark, input_dir) -> DataFrame`` function per job.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
