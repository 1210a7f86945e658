"""Release forecasts and simulated exports: what they may know, how good they are, and their laws."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from bugscope.operators.forecast import release_bug_forecast
from bugscope.operators.simulation import FIX_TENTHS, OCCURRENCE_RANGE, OPEN_TENTHS, simulate_bug_export
from bugscope.plans.common import loaded_bugs
from bugscope.sources.catalog import read_app_releases


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    return loaded_bugs(spark, folder).cache(), read_app_releases(spark, folder)


def test_forecast_against_counts_and_the_preceding_release(tables):
    bugs, releases = tables
    calendar = sorted((r.release_date, r.app_version) for r in releases.collect())
    rows = bugs.where("module is not null and report_date is not null").select(
        "module", "app_version", "severity", "report_date").collect()
    first = {}
    for r in rows:
        first[r.module] = min(first.get(r.module, r.report_date), r.report_date)
    actual, naive = Counter(), Counter()
    following = {v: (calendar[i + 1] if i + 1 < len(calendar) else None) for i, (_, v) in enumerate(calendar)}
    out = {v: d for d, v in calendar}
    for r in rows:
        if r.severity == "High" and r.app_version in out:
            if r.report_date >= out[r.app_version]:
                actual[r.app_version, r.module] += 1
            after = following[r.app_version]
            if after and r.report_date < after[0]:
                naive[after[1], r.module] += 1
    expected = {(v, m) for d, v in calendar for m in first if first[m] < d}
    found = {(r.app_version, r.module): r for r in release_bug_forecast(bugs, releases).collect()}
    assert set(found) == expected
    assert all(r.actual == actual[k] and r.forecast >= 0 for k, r in found.items())
    error = sum((r.forecast - r.actual) ** 2 for r in found.values())
    assert error < 0.5 * sum((naive[k] - actual[k]) ** 2 for k in found)


def test_forecast_ignores_what_is_reported_later(tables):
    bugs, releases = tables
    calendar = sorted((r.release_date, r.app_version) for r in releases.collect())
    day, version = calendar[12]
    changed = bugs.withColumn("severity", F.when(F.col("report_date") >= day, "High").otherwise(F.col("severity")))
    kept = {v for d, v in calendar if d <= day}
    before, after = ({(r.app_version, r.module): r.forecast for r in release_bug_forecast(b, releases).collect()
                      if r.app_version in kept} for b in (bugs, changed))
    assert any(v == version for v, _ in before)
    assert before == pytest.approx(after)


def test_forecast_of_first_releases_and_empty_tables(spark, tables):
    bugs, releases = tables
    assert release_bug_forecast(bugs.limit(0), releases).count() == 0
    assert release_bug_forecast(bugs, releases.limit(0)).count() == 0
    # Made up: two releases on one day, of which neither knows the other's bugs.
    day = date(2024, 1, 10)
    calendar = spark.createDataFrame([("a", day), ("b", day), ("c", day + timedelta(45))], releases.schema)
    rows = [("1", "a", "M", "x", "High", "Open", 1, 1.0, day, day + timedelta(n)) for n in range(-1, 9)]
    found = {r.app_version: (r.forecast, r.actual) for r in release_bug_forecast(
        spark.createDataFrame(rows, bugs.schema), calendar).collect()}
    assert found["a"] == (0, 9) and found["b"] == (0, 0) and found["c"][1] == 0
    # 9 High rows in half of the reporting time of two releases, the later weighing more.
    assert found["c"][0] == pytest.approx(9 * 0.85 ** 2 / (0.5 * (0.85 ** 2 + 0.85)))


def test_simulated_export_keeps_sizes_and_profiles(spark, tables):
    bugs, releases = tables
    out = {r.app_version: r.release_date for r in releases.collect()}
    source = [r for r in bugs.collect() if r.app_version in out and r.module is not None
              and r.bug_description is not None and r.severity in OCCURRENCE_RANGE
              and r.status in ("Open", "Fixed", "Reopened")]
    rows = simulate_bug_export(bugs, releases).collect()
    rows.sort(key=lambda r: int(r.bug_id[4:]))
    assert [r.bug_id for r in rows] == [f"BUG-{1000 + i}" for i in range(len(source))]
    assert [r.app_version for r in rows] == sorted((r.app_version for r in source), key=lambda v: (out[v], v))
    texts = {(r.module, r.bug_description) for r in source}
    for r in rows:
        assert r.release_date == out[r.app_version] and 0 <= (r.report_date - r.release_date).days <= 90
        assert (r.module, r.bug_description) in texts
        low, high = OCCURRENCE_RANGE[r.severity]
        assert low <= r.occurrences <= high
        low, high = (FIX_TENTHS if r.status == "Fixed" else OPEN_TENTHS)[r.severity]
        assert low <= round(r.time_to_fix_days * 10, 6) <= high

    def shares(table, *columns):
        return Counter(tuple(r[c] for c in columns) for r in table)

    for column in ("module", "bug_description"):
        real, made = shares(source, column), shares(rows, column)
        assert all(abs(real[k] - made[k]) / len(rows) <= 2.5 / math.sqrt(len(rows)) for k in real)
    sizes, real_sizes = shares(rows, "module"), shares(source, "module")
    for column in ("severity", "status"):
        real, made = shares(source, "module", column), shares(rows, "module", column)
        for module, value in real:
            n = sizes[module,]
            if n:
                off = abs(made[module, value] / n - real[module, value] / real_sizes[module,])
                assert off <= 2.5 / math.sqrt(n), (module, value)
