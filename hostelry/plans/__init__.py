"""Whole jobs: each function takes (spark, base_dir) and returns a lazy DataFrame.

``base_dir`` is the folder holding the hotel tables as ``<name>.parquet``.
Where a job's result can be stated in SQL, the module also holds that SQL as
a constant (DuckDB dialect, tables registered as views under their names);
the tests compare the job with it.
"""
