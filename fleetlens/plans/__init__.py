"""Jobs over the rental tables.

Each public job takes ``(spark, base_dir, ...)`` where ``base_dir`` holds one
``<table>.parquet`` dataset per table, and returns a lazy DataFrame. Several
modules also hold reference SQL (DuckDB dialect, over views named like the
tables) that states the same result declaratively; the test suite compares the
two.
"""
