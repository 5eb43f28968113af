"""hostelry: hotel guest, room and stay analytics on Spark DataFrames.

The package turns uploaded guest registrations and room documents into
keyed collections, stays, a guest-to-room graph, a positional text index
with Russian analysis, calendar and occupancy reports, CSV/JSON exchange
tables and repeatable synthetic data.  Every job is a lazy DataFrame plan
that Spark distributes; nothing is collected to the driver.

Layout:
    sources/    readers and writers (Parquet tables, uploaded JSON, CSV, JSON)
    functions/  column expressions (dates, keys, nested values, text analysis)
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs of (spark, base_dir) that read the hotel tables
    streaming/  Structured Streaming versions of the ingest and counting jobs
"""

__all__ = ["session"]
