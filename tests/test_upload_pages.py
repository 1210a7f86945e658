"""Uploaded files as datasets of their own, and suggested modules."""

from __future__ import annotations

import tempfile
from bugscope.operators import module_suggestion
from bugscope.operators.module_suggestion import described_bugs, suggest_modules
from bugscope.schema import BUG_SCHEMA


def test_suggestions_for_few_and_no_bugs(spark):
    def bug(i, module, text):
        return (f"B{i}", "1.0.0", module, text, "Low", "Open", 1, 1.0, None, None)

    few = spark.createDataFrame([bug(i, ["Search", "Login"][i % 2], ["slow search results", "password refused"][i % 2])
                                 for i in range(40)] + [bug(90, None, "search results wrong"), bug(91, None, ""),
                                                        bug(92, "Login", None)], BUG_SCHEMA)
    found = {r["bug_id"]: r for r in suggest_modules(described_bugs(few)).collect()}
    assert len(found) == 42 and found["B90"]["suggested_module"] == "Search"
    assert found["B91"]["suggested_module"] in ("Search", "Login")
    unfiled = suggest_modules(described_bugs(few.where("bug_id = 'B90'"))).collect()
    assert [r["suggested_module"] for r in unfiled] == [None]
    assert suggest_modules(described_bugs(few.limit(0))).count() == 0


def test_terms_are_found_once_for_all_folds(spark, monkeypatch):
    stored, keep = [], module_suggestion.scratch_table
    monkeypatch.setattr(module_suggestion, "scratch_table", lambda df, job: stored.append(df.columns) or keep(df, job))
    bugs = spark.createDataFrame([(f"B{i}", f"login page {i}", "Login") for i in range(9)],
                                 "bug_id string, bug_description string, filed_module string")
    assert suggest_modules(bugs).count() == 9
    assert stored == [["bug_id", "filed_module", "fold", "features"]]
