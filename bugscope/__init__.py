"""bugscope: defect analytics on Spark.

Profiles a bug-report export, summarises defects by module, severity, status
and version, scores module risk and release quality, flags reappearing bugs,
ranks testing priorities, predicts bug status with tree ensembles, and
finds keywords and clusters in bug descriptions.

Layout:
    sources    reading and writing the bug export, uploads and calendars
    functions  column expressions (weights, rounding, binning, text tokens)
    operators  DataFrame -> DataFrame analytics
    plans      jobs that read a data folder, run operators and write tables
    streaming  Structured Streaming versions of the incremental views
"""

__version__ = "0.2.0"
