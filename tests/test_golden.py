"""Hand-computed expectations for risk, release quality, reappearance and insights."""

from __future__ import annotations

import pytest
from bugscope.operators import risk as R
from bugscope.sources.bug_export import load_bug_table
from tests.helpers import bug_frame

GOLDEN = [
    ("B1", "1.0.0", "Auth", "d1", "High", "Reopened", 30, 40.0),
    ("B2", "1.0.0", "Auth", "d2", "High", "Fixed", 20, 10.0),
    ("B3", "1.1.0", "Auth", "d3", "Medium", "Open", 10, 20.0),
    ("B4", "1.1.0", "Auth", "d4", "High", "Reopened", 20, 50.0),
    ("B5", "1.0.0", "Search", "d5", "Medium", "Reopened", 15, 16.0),
    ("B6", "1.1.0", "Search", "d6", "Medium", "Fixed", 9, 4.0),
    ("B7", "1.0.0", "Search", "d7", "Low", "Fixed", 4, 2.0),
    ("B8", "1.1.0", "Reports", "d8", "Low", "Fixed", 2, 6.0),
]


@pytest.fixture(scope="module")
def bugs(spark):
    rows = [(*r, "2024-01-01", "2024-02-01") for r in GOLDEN]
    return load_bug_table(bug_frame(spark, rows)).bugs


def test_risk_and_priorities(bugs):
    risk = {r["module"]: r for r in R.module_risk_scores(bugs).collect()}
    assert risk["Auth"]["risk_score"] == 100.0 and risk["Auth"]["risk_level"] == "High"
    assert risk["Search"]["risk_score"] == 45.0 and risk["Search"]["risk_level"] == "Medium"
    assert risk["Reports"]["risk_score"] == 0.0 and risk["Reports"]["risk_level"] == "Low"
    assert [risk[m]["rank"] for m in ("Auth", "Search", "Reports")] == [1, 2, 3]
    assert risk["Search"]["avg_severity"] == pytest.approx(5 / 3)
    pri = {r["module"]: r for r in R.testing_priorities(R.module_risk_scores(bugs)).collect()}
    assert pri["Auth"]["coverage"] == "≥90% + automated regression"
    assert pri["Search"]["coverage"] == "≥75% + smoke tests"
    assert pri["Reports"]["coverage"] == "≥60% + exploratory"
    assert pri["Auth"]["reopen_pct"] == "50.0%" and pri["Search"]["reopen_pct"] == "33.3%"
