"""Column names, types and the CSV header of the bug export."""

from __future__ import annotations

from pyspark.sql import types as T

BUG_ID = "bug_id"
APP_VERSION = "app_version"
MODULE = "module"
DESCRIPTION = "bug_description"
SEVERITY = "severity"
STATUS = "status"
OCCURRENCES = "occurrences"
FIX_DAYS = "time_to_fix_days"
RELEASE_DATE = "release_date"
REPORT_DATE = "report_date"

BUG_COLUMNS = [
    BUG_ID, APP_VERSION, MODULE, DESCRIPTION, SEVERITY, STATUS,
    OCCURRENCES, FIX_DAYS, RELEASE_DATE, REPORT_DATE,
]
DATE_COLUMNS = [RELEASE_DATE, REPORT_DATE]

# The export as stored: both dates are raw text.
RAW_BUG_SCHEMA = T.StructType([
    T.StructField(BUG_ID, T.StringType()),
    T.StructField(APP_VERSION, T.StringType()),
    T.StructField(MODULE, T.StringType()),
    T.StructField(DESCRIPTION, T.StringType()),
    T.StructField(SEVERITY, T.StringType()),
    T.StructField(STATUS, T.StringType()),
    T.StructField(OCCURRENCES, T.LongType()),
    T.StructField(FIX_DAYS, T.DoubleType()),
    T.StructField(RELEASE_DATE, T.StringType()),
    T.StructField(REPORT_DATE, T.StringType()),
])

# The typed bug table every analysis reads.
BUG_SCHEMA = T.StructType([
    f if f.name not in DATE_COLUMNS else T.StructField(f.name, T.DateType())
    for f in RAW_BUG_SCHEMA.fields
])

# Header names of the CSV export, in column order.
CSV_HEADERS = {
    BUG_ID: "Bug ID",
    APP_VERSION: "App Version",
    MODULE: "Module",
    DESCRIPTION: "Bug Description",
    SEVERITY: "Severity",
    STATUS: "Status",
    OCCURRENCES: "Occurrences",
    FIX_DAYS: "Time to Fix (days)",
    RELEASE_DATE: "Release Date",
    REPORT_DATE: "Report Date",
}

# Severity weights used by risk scoring: the three clean severities only.
SEVERITY_WEIGHTS = {"Low": 1, "Medium": 2, "High": 3}

# The statuses a bug can have; the classifier predicts one of them.
STATUSES = ["Fixed", "Open", "Reopened"]
UNRESOLVED_STATUSES = ["Open", "Reopened"]

# Inputs of the status classifier, in feature-vector order.
CATEGORICAL_FEATURES = [MODULE, SEVERITY, APP_VERSION]
NUMERIC_FEATURES = [OCCURRENCES, FIX_DAYS]
MODEL_FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES
