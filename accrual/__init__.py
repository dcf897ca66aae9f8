"""Subscription revenue analytics on Spark.

The package turns raw billing exports (invoices and credit notes, subscriptions,
customers, schools and products) into Monthly Recurring Revenue: every document is
spread over the calendar months of its billing period by day count, and the
slices are aggregated into marts, checked, reconciled and monitored.

Layout:

* ``sources``   -- declared schemas, readers and the versioned table sink.
* ``functions`` -- column expressions (month arithmetic, proration, rounding).
* ``operators`` -- DataFrame-to-DataFrame building blocks and reports.
* ``plans``     -- whole jobs: builds, quarantines, incremental merges, and the
  ``(spark, source_dir)`` entry points that read the five sources from a folder.
* ``streaming`` -- Structured Streaming jobs over the invoice feed.
"""

__version__ = "0.1.0"
