"""Page jobs: each dashboard page computed from one load of the export and
written as a set of tables under one output folder.

A page job writes the typed bug table first and reads it back, so every
table of the page starts from the same stored rows instead of re-reading
and re-parsing the export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bugscope.operators import explore as X
from bugscope.operators import insights as I
from bugscope.operators import profile as P
from bugscope.operators import quantiles as Q
from bugscope.operators import releases as V
from bugscope.operators import risk as R
from bugscope.operators.current import current_bugs
from bugscope.plans import ingest, status, text
from bugscope.plans.bugs import store_loaded
from bugscope.plans.profile import SUMMARY_COLUMNS
from bugscope.schema import MODULE, SEVERITY, STATUS
from bugscope.sources.catalog import read_bug_reports
from bugscope.workspace import new_run_dir, write_table


def load_once(spark: SparkSession, data_dir: str, out_dir: str,
              versions: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Store the typed bug table and its quarantine in one pass; return (raw, typed).

    A version selection applies to both. The selected typed rows are stored as
    well, so every page reads them without filtering again.
    """
    raw = X.bugs_in_versions(read_bug_reports(spark, data_dir), versions)
    bugs = store_loaded(spark, data_dir, out_dir).bugs
    if versions:
        bugs = write_table(X.bugs_in_versions(bugs, versions), f"{out_dir}/selected_bugs")
    return raw, bugs


def data_quality_page(raw: DataFrame, bugs: DataFrame, out_dir: str) -> DataFrame:
    write_table(P.dataset_overview(raw), f"{out_dir}/dataset_overview")
    write_table(P.numeric_summary(bugs, SUMMARY_COLUMNS), f"{out_dir}/numeric_summary")
    write_table(P.null_pattern_counts(raw), f"{out_dir}/null_pattern_counts")
    return write_table(P.column_profile(bugs), f"{out_dir}/column_profile")


def exploratory_page(bugs: DataFrame, current: DataFrame, out_dir: str) -> DataFrame:
    write_table(X.value_counts(bugs, SEVERITY), f"{out_dir}/severity_distribution")
    write_table(X.value_counts(bugs, STATUS), f"{out_dir}/status_distribution")
    write_table(X.version_severity_trend(bugs), f"{out_dir}/version_severity_trend")
    write_table(X.top_bugs(current), f"{out_dir}/top_bugs")
    write_table(X.effort_distribution(bugs), f"{out_dir}/effort_distribution")
    return write_table(X.value_counts(bugs, MODULE), f"{out_dir}/bug_counts_by_module")


def risk_page(bugs: DataFrame, out_dir: str, weights: Sequence[float] = R.RISK_WEIGHTS) -> DataFrame:
    risk = write_table(R.module_risk_scores(bugs, weights), f"{out_dir}/module_risk_scores")
    write_table(R.risk_table(risk), f"{out_dir}/risk_table")
    write_table(R.risk_level_counts(risk), f"{out_dir}/risk_level_counts")
    write_table(R.risk_factor_profile(risk), f"{out_dir}/risk_factor_profile")
    return risk


def release_page(bugs: DataFrame, current: DataFrame, out_dir: str) -> DataFrame:
    risk = R.module_risk_scores(bugs)
    quality = write_table(V.version_quality(bugs), f"{out_dir}/version_quality")
    write_table(Q.reappearing_bugs(current), f"{out_dir}/reappearing_bugs")
    counts = X.backlog_counts(bugs)
    facts = write_table(
        I.insight_facts(risk, quality, current, X.finish_backlog(counts), counts.select("rows")),
        f"{out_dir}/insight_facts")
    write_table(I.insight_messages(facts), f"{out_dir}/insight_messages")
    write_table(R.testing_priorities(risk), f"{out_dir}/testing_priorities")
    return quality


def data_quality_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The data-overview page: overview, column profile, numeric summary, null patterns."""
    out_dir = out_dir or new_run_dir(spark, "data_quality_profile")
    raw, bugs = load_once(spark, data_dir, out_dir)
    return data_quality_page(raw, bugs, out_dir)


def exploratory_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exploratory page: distributions, trend, top bugs and effort data."""
    out_dir = out_dir or new_run_dir(spark, "exploratory_summary")
    _, bugs = load_once(spark, data_dir, out_dir)
    return exploratory_page(bugs, current_bugs(bugs), out_dir)


def module_risk_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       weights: Sequence[float] = R.RISK_WEIGHTS) -> DataFrame:
    """The risk page: scores, table, level counts and radar factors.

    ``weights`` are those of occurrences, severity and reopen rate.
    """
    out_dir = out_dir or new_run_dir(spark, "module_risk_report")
    _, bugs = load_once(spark, data_dir, out_dir)
    return risk_page(bugs, out_dir, weights)


def release_readiness_report(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """The fix-validation page: reappearing bugs, release quality, insights, priorities."""
    out_dir = out_dir or new_run_dir(spark, "release_readiness_report")
    _, bugs = load_once(spark, data_dir, out_dir)
    return release_page(bugs, write_table(current_bugs(bugs), f"{out_dir}/current_bugs"), out_dir)


def dashboard_refresh(spark: SparkSession, data_dir: str, versions: Sequence[str] = (),
                      out_dir: str | None = None) -> DataFrame:
    """Recompute every page for a version selection and write all result tables.

    The selection (exact version texts; empty means all) applies to the bug
    rows behind the overview, exploratory, risk, text and release pages. The
    status model is trained on the whole export (or loaded when already
    trained), validates and scores the pending requests, and the uploads are
    merged into the current bug table. Returns one row per written table.
    """
    out_dir = out_dir or new_run_dir(spark, "dashboard_refresh")
    raw, bugs = load_once(spark, data_dir, f"{out_dir}/load", versions)
    current = write_table(current_bugs(bugs), f"{out_dir}/load/current_bugs")
    pages = {
        "overview": lambda d: data_quality_page(raw, bugs, d),
        "exploratory": lambda d: exploratory_page(bugs, current, d),
        "risk": lambda d: risk_page(bugs, d),
        "release": lambda d: release_page(bugs, current, d),
        "text": (lambda d: text.description_topic_analysis_from(current, d)) if versions
        else (lambda d: text.write_topic_tables(text.topic_model(spark, data_dir), d)),
        "prediction": lambda d: status.batch_status_scoring(spark, data_dir, d),
        "uploads": lambda d: ingest.ingest_bug_uploads(spark, data_dir, d),
    }
    written = []
    for page, run in pages.items():
        result = run(f"{out_dir}/{page}")
        written.append((page, f"{out_dir}/{page}", result.count()))
    return spark.createDataFrame(written, "page string, path string, result_rows bigint")
