"""Approximate jobs stay within their error bounds of the exact answers."""

from __future__ import annotations

import pytest

from bugscope.plans import explore
from bugscope.plans.common import LOADED_BUGS_SQL
from tests.conftest import duck_over


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_ids_within_five_percent(spark, folder):
    exact = dict(duck_over(folder).execute("WITH " + LOADED_BUGS_SQL + """
        SELECT module, count(DISTINCT bug_id) FROM loaded
        WHERE module IS NOT NULL AND bug_id IS NOT NULL GROUP BY module""").fetchall())
    got = explore.approx_distinct_bugs_by_module(spark, folder).collect()
    assert {r["module"] for r in got} == set(exact)
    for r in got:
        assert abs(r["distinct_bugs_est"] - exact[r["module"]]) <= 0.05 * exact[r["module"]]


def _rank_ok(values, v, q, n):
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    return v in values and below - 0.01 * n <= q * n <= upto + 0.01 * n
