"""Page jobs write every table of their page and return the named one."""

from __future__ import annotations

import os

from bugscope.plans import pages


def _tables(folder: str) -> set[str]:
    return {name for name in os.listdir(folder) if not name.startswith((".", "_"))}


def test_exploratory_page(spark, sf_small, scratch):
    out = f"{scratch}/page-explore"
    pages.exploratory_summary(spark, sf_small, out)
    assert {"bug_counts_by_module", "severity_distribution", "status_distribution",
            "version_severity_trend", "top_bugs", "effort_distribution"} <= _tables(out)


def test_version_selection_page(spark, sf_small, scratch):
    out = f"{scratch}/page-selected"
    for rows in pages.load_once(spark, sf_small, out, ["2.9.0"]):
        assert {r["app_version"] for r in rows.select("app_version").distinct().collect()} == {"2.9.0"}
