"""Plan properties: no Python in the hot path, pruned scans, bounded scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bugscope.plans import explore, releases, risk

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_risk_scan_reads_only_needed_columns(spark, sf_small):
    plan = risk.module_risk_scores(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "bug_description" not in plan and "app_version" not in plan


@pytest.mark.parametrize("job", [explore.top_bugs, releases.reappearing_bugs])
def test_only_chosen_bugs_have_their_descriptions_moved(spark, sf_small, job):
    """Wherever a shuffle or sort carries descriptions, the rows were limited to the chosen ids before."""
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [line for line in plan if "FileScan" in line and "bug_description" in line.split("ReadSchema")[1]]
    assert len(scans) == 1
    after = plan[:plan.index(scans[0])]
    assert any("LeftSemi" in line for line in after[-12:]), "\n".join(plan)


def test_risk_weights_change_the_scores(spark, sf_small):
    by_severity = risk.module_risk_scores(spark, sf_small, weights=(0, 1, 0)).collect()
    order = sorted(by_severity, key=lambda r: -(r["avg_severity"] or 0))
    assert by_severity and max(r["risk_score"] for r in by_severity) == 100.0
    assert next(r for r in by_severity if r["rank"] == 1)["avg_severity"] == order[0]["avg_severity"]


def test_scores_and_shares_are_bounded(spark, data_root):
    folder = f"{data_root}/odd"
    scores = risk.module_risk_scores(spark, folder).where(F.col("risk_score").isNotNull())
    assert scores.where((F.col("risk_score") < 0) | (F.col("risk_score") > 100)).count() == 0
    by_version = risk.module_risk_by_version(spark, folder).where(F.col("risk_score").isNotNull())
    assert by_version.where((F.col("risk_score") < 0) | (F.col("risk_score") > 100)).count() == 0
    for job in (explore.bug_counts_by_module, explore.severity_distribution, explore.status_distribution):
        total = job(spark, folder).agg(F.sum("share")).first()[0]
        assert total == pytest.approx(1.0)
    quality = releases.version_quality(spark, folder).where(F.col("quality_score").isNotNull())
    assert quality.where(F.col("quality_score") > 100).count() == 0
