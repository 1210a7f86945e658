"""Uploaded CSV parsing, validation and upsert; the CSV export round trip."""

from __future__ import annotations

import datetime
from glob import glob

from pyspark.sql import functions as F
from bugscope.plans.releases import version_quality
from bugscope.plans.risk import module_risk_scores
from bugscope.schema import BUG_SCHEMA
from bugscope.sources.bug_export import load_bug_table
from bugscope.sources.csv_io import read_bugs_csv, write_bugs_csv
from tests.helpers import bug_frame, rows_of

HEADER = ("Bug ID,App Version,Module,Bug Description,Severity,Status,Occurrences,"
          "Time to Fix (days),Release Date,Report Date")

# Made-up uploads for the test: BOM, CRLF, quoted commas and line breaks,
# reordered and extra columns, missing-value tokens and malformed values.
FILES = [
    (1, datetime.datetime(2024, 1, 1), "﻿" + HEADER + "\r\n"
     'BUG-1,1.10.0,Sign-In,"Login fails, ""twice""\r\nsecond line",High,Open,3,2.5,2024-01-01,2024-01-05\r\n'
     "BUG-2,1.0.0,Sign-In,short line\r\n"
     "BUG-3,1.0.0,Sign-In,x,Low,Fixed,twelve,1,2024-01-01,2024-01-05\r\n"),
    (2, datetime.datetime(2024, 2, 1),
     "Occurrences,Bug ID,Reporter Notes,App Version,Module,Bug Description,Severity,Status,"
     "Time to Fix (days),Release Date,Report Date\n"
     "7,BUG-1,note,1.10.0,Sign-In,newer,High,Fixed,NA,2024-01-01,2024-02-02\n"
     "1,BUG-4,,2.0.0,Search,ok,Low,Open,-1,2024-01-01,2024-02-02\n"
     "1,BUG-5,,2.0.0,Search,ok,Low,Open,1,2024/01/01,2024-02-02\n"
     "N/A,null,,2.0.0,Search,no id,Low,Open,1,2024-01-01,2024-02-02"),
    # Arrives later but says it was produced earlier: must not win for BUG-1.
    (3, datetime.datetime(2023, 12, 1), HEADER + "\nBUG-1,1.10.0,Sign-In,stale,Low,Open,1,1,,\n"),
]


def _uploads(spark, files):
    return spark.createDataFrame([(i, f"f{i}.csv", t, c) for i, t, c in files],
                                 "upload_id bigint, file_name string, uploaded_at timestamp, content string")


def test_csv_round_trip(spark, scratch):
    # Made-up rows for the test: quotes, commas, line breaks, spaces, NA text.
    rows = [("B1", "1.10.0", " Sign-In ", 'He said "hi", then\nleft', "High", "Open", 3, 2.5,
             "2024-01-01", None),
            ("NA", "null", "None", "NA", "N/A", "NaN", 1, 1.0, None, None),
            ("B2", "v2.1.0", "M", "", "Low", "Fixed", None, None, None, "2024-02-29"),
            ("B3", None, "M", "plain", None, None, 0, 0.1, None, None)]
    bugs = load_bug_table(bug_frame(spark, rows)).bugs
    write_bugs_csv(bugs, f"{scratch}/csv")
    back = read_bugs_csv(spark, f"{scratch}/csv")
    assert rows_of(back.toPandas()) == rows_of(bugs.toPandas())


def test_exported_files_are_small_enough_for_one_task_each(spark, scratch):
    bugs = spark.range(200_001).coalesce(1).select(
        F.col("id").cast("string").alias("bug_id"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in BUG_SCHEMA.fields if f.name != "bug_id"])
    write_bugs_csv(bugs, f"{scratch}/small-files")
    assert len(glob(f"{scratch}/small-files/part-*.csv")) == 3
    assert read_bugs_csv(spark, f"{scratch}/small-files").agg(F.count_distinct("bug_id")).first()[0] == 200_001
