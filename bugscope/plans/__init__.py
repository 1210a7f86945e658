"""Jobs over a data folder: each reads the input tables, runs operators and
returns (and, for page jobs, writes) its result tables.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds
``bug_reports.parquet`` and the other input tables.
"""
