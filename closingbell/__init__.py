"""closingbell: daily stock closes in several currencies, built as Spark jobs.

The package ingests landed feed responses (end-of-day prices and EUR-based
exchange rates), keeps keyed raw and serving tables current with upserts and
incremental copies, publishes converted closes and per-symbol profiles, and
records every run in a run history.

Layout:
    functions/  column expressions (money rounding, dates, JSON checks)
    sources/    table readers, feed parsers, extracts, an HTTP data source
    operators/  DataFrame -> DataFrame transformations
    sinks/      keyed table store and load methods (insert, upsert, overwrite)
    plans/      end-to-end jobs and reports taking (spark, folder)
    streaming/  Structured Streaming versions of the ingests and boards
"""

__version__ = "0.1.0"
