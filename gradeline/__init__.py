"""gradeline: restaurant-inspection analytics on Apache Spark.

The package turns raw inspection citations (one row per violation cited at a
visit) into a cleaned Silver table, a Gold star schema and a set of reports.
Every step is a DataFrame -> DataFrame operator built from Spark SQL
expressions, so Catalyst can prune, push down and pipeline the work.

Layout:
    functions/  column expressions (text cleaning, lenient parsing, rounding)
    sources/    readers and writers (Parquet, CSV layer, paged JSON feed, CSV export)
    operators/  reusable table operators (cleaning, modelling, reports, sketches)
    plans/      named jobs that read the input tables and compose operators
    streaming/  Structured Streaming jobs over the incremental feed
"""

__version__ = "0.1.0"
