"""Edge cases of loading, scoring, rounding and selection."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bugscope.functions.scalar import percent_text, risk_level, round_half_even, coverage_tier
from bugscope.operators import explore as X
from bugscope.operators import risk as R
from bugscope.operators.current import current_bugs, duplicate_bug_ids
from bugscope.sources.bug_export import load_bug_table
from tests.helpers import bug_frame


def test_strict_dates_and_quarantine(spark):
    rows = [
        ("A", "1.0.0", "M", "x", "Low", "Open", 1, 1.0, "2024-03-05", "2024-03-06"),
        ("B", "1.0.0", "M", "x", "Low", "Open", 1, float("nan"), "2024/03/05", "2024-03-06"),
        ("C", "1.0.0", "M", "x", "Low", "Open", 1, 1.0, "2024-03-05", "2024-02-30"),
        ("D", "1.0.0", "M", "x", "Low", "Open", 1, float("nan"), None, None),
        ("E", "1.0.0", "M", "x", "Low", "Open", 1, 1.0, "2024-3-5", "unknown"),
        ("F", "1.0.0", "M", "x", "Low", "Open", 1, 1.0, "05.03.2024", "2024-03-32"),
    ]
    loaded = load_bug_table(bug_frame(spark, rows))
    good = {r["bug_id"]: r for r in loaded.bugs.collect()}
    bad = {r["bug_id"]: r["failed_columns"] for r in loaded.quarantine.collect()}
    assert set(good) == {"A", "D"} and good["D"]["time_to_fix_days"] is None
    assert bad == {"B": "release_date", "C": "report_date", "E": "release_date,report_date",
                   "F": "release_date,report_date"}
    assert len(good) + len(bad) == len(rows)


def test_single_module_and_unknown_severity(spark):
    rows = [("A", "1", "Only", "x", "Critical", "Open", 5, 1.0, None, None),
            ("B", "1", "Only", "x", "high", "Open", 6, 1.0, None, None)]
    risk = R.module_risk_scores(load_bug_table(bug_frame(spark, rows)).bugs).collect()
    assert len(risk) == 1 and risk[0]["avg_severity"] is None
    assert risk[0]["risk_score"] is None and risk[0]["risk_level"] is None


def test_identical_modules_score_zero(spark):
    rows = [(f"B{i}", "1", m, "x", "Low", "Fixed", 3, 1.0, None, None)
            for i, m in enumerate(["P", "Q", "P", "Q"])]
    risk = R.module_risk_scores(load_bug_table(bug_frame(spark, rows)).bugs).collect()
    assert {r["risk_score"] for r in risk} == {0.0} and {r["risk_level"] for r in risk} == {"Low"}


def test_level_and_coverage_boundaries(spark):
    df = spark.createDataFrame([(33.0,), (66.0,), (33.1,), (None,)], "s double")
    got = df.select(risk_level(F.col("s")).alias("l"), coverage_tier(F.col("s")).alias("c")).collect()
    assert [g["l"] for g in got] == ["Low", "Medium", "Medium", None]
    assert [g["c"] for g in got] == ["≥75% + smoke tests", "≥90% + automated regression",
                                     "≥75% + smoke tests", "≥60% + exploratory"]


def test_half_even_rounding_matches_numpy(spark):
    import numpy as np

    values = [1 / 16, 0.125, 2.675, 0.25, 1.005, -0.35, 12.345] + [i / 200 for i in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(percent_text(F.col("x")).alias("p"), round_half_even(F.col("x"), 2).alias("r"),
                    round_half_even(F.col("x"), 1).alias("r1")).collect()
    assert got[0]["p"] == "6.2%"
    assert [g["r"] for g in got] == [float(np.round(v, 2)) for v in values]
    assert [g["r1"] for g in got] == [float(np.round(v, 1)) for v in values]


def test_version_selection(spark):
    rows = [("A", "1.10.0", "M", "x", "Low", "Open", 1, 1.0, None, None),
            ("B", "1.1.0", "M", "x", "Low", "Open", 1, 1.0, None, None),
            ("C", None, "M", "x", "Low", "Open", 1, 1.0, None, None)]
    bugs = load_bug_table(bug_frame(spark, rows)).bugs
    assert [r["bug_id"] for r in X.bugs_in_versions(bugs, ["1.1.0"]).collect()] == ["B"]
    assert X.bugs_in_versions(bugs, []).count() == 3


def test_current_bug_choice(spark):
    rows = [("A", "1", "M", "old", "Low", "Open", 9, 1.0, None, "2024-01-01"),
            ("A", "1", "M", "new", "Low", "Fixed", 1, 1.0, None, "2024-02-01"),
            ("A", "1", "M", "none", "Low", "Open", 99, 1.0, None, None),
            ("B", "1", "M", "low", "Low", "Open", 1, 2.0, None, "2024-01-01"),
            ("B", "1", "M", "high", "Low", "Open", 2, 1.0, None, "2024-01-01"),
            (None, "1", "M", "x", "Low", "Open", 1, 1.0, None, None)]
    cur = {r["bug_id"]: r["bug_description"]
           for r in current_bugs(load_bug_table(bug_frame(spark, rows)).bugs).collect()}
    assert cur == {"A": "new", "B": "high"}


def test_duplicate_ids_treat_nan_as_equal(spark):
    nan = float("nan")
    rows = [("A", "1", "M", "x", "Low", "Open", 1, nan, None, None),
            ("A", "1", "M", "x", "Low", "Open", 1, nan, None, None),
            ("B", "1", "M", "x", "Low", "Open", 1, 1.0, None, None),
            ("B", "1", "M", "x", "Low", "Fixed", 1, 1.0, None, None),
            ("C", "1", "M", "x", "Low", "Open", 1, 1.0, None, None)]
    got = {r["bug_id"]: (r["row_count"], r["distinct_rows"], r["conflicting"])
           for r in duplicate_bug_ids(bug_frame(spark, rows)).collect()}
    assert got == {"A": (2, 1, False), "B": (2, 2, True)}


def test_hot_bug_id_and_repartitioning(spark):
    # One id holds a third of the rows, with exact copies and re-reports.
    rows = [("HOT", "1", "M", "x", "Low", "Open", i % 5, 1.0, None, f"2024-01-{1 + i % 28:02d}")
            for i in range(300)]
    rows += [(f"B{i}", "1", "M", "x", "Low", "Open", 1, 1.0, None, None) for i in range(600)]
    raw = bug_frame(spark, rows)
    bugs = load_bug_table(raw).bugs
    a = {r["bug_id"]: r.asDict() for r in current_bugs(bugs).collect()}
    b = {r["bug_id"]: r.asDict() for r in current_bugs(bugs.repartition(17)).collect()}
    assert a == b and len(a) == 601
    assert a["HOT"]["report_date"].day == 28 and a["HOT"]["occurrences"] == 4
    dup = {r["bug_id"]: r for r in duplicate_bug_ids(raw.repartition(5)).collect()}
    assert set(dup) == {"HOT"} and dup["HOT"]["row_count"] == 300 and dup["HOT"]["conflicting"]
