"""Exploratory page jobs: distributions, trend, top bugs, effort and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bugscope.operators import explore as X
from bugscope.operators.current import current_bugs, with_descriptions
from bugscope.plans.common import CURRENT_BUGS_SQL, LOADED_BUGS_SQL, loaded_bugs
from bugscope.schema import MODULE, SEVERITY, STATUS


def bug_counts_by_module(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.value_counts(loaded_bugs(spark, data_dir), MODULE)


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.value_counts(loaded_bugs(spark, data_dir), SEVERITY)


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.value_counts(loaded_bugs(spark, data_dir), STATUS)


def version_severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.version_severity_trend(loaded_bugs(spark, data_dir))


def top_bugs(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The bugs with the most occurrences; descriptions are looked up once these are chosen."""
    bugs = loaded_bugs(spark, data_dir)
    top = with_descriptions(X.top_bugs(current_bugs(bugs, description=False), n), bugs)
    return top.select("position", *X.TOP_BUG_COLUMNS)


def effort_distribution(spark: SparkSession, data_dir: str, bin_days: float = 1.0) -> DataFrame:
    return X.effort_distribution(loaded_bugs(spark, data_dir), bin_days)


def backlog_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.backlog_kpis(loaded_bugs(spark, data_dir))


def approx_distinct_bugs_by_module(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_distinct_bugs_by_module(loaded_bugs(spark, data_dir))


def _value_counts_sql(col: str) -> str:
    return "WITH " + LOADED_BUGS_SQL + f""",
c AS (SELECT {col}, count(*) AS bug_rows FROM loaded WHERE {col} IS NOT NULL GROUP BY {col})
SELECT {col}, bug_rows, CAST(bug_rows AS DOUBLE) / sum(bug_rows) OVER () AS share,
       row_number() OVER (ORDER BY bug_rows DESC, {col} ASC) AS position
FROM c"""


# Reference SQL (DuckDB) of the three distributions.
BUG_COUNTS_BY_MODULE_SQL = _value_counts_sql("module")
SEVERITY_DISTRIBUTION_SQL = _value_counts_sql("severity")
STATUS_DISTRIBUTION_SQL = _value_counts_sql("status")

# Reference SQL (DuckDB) of version_severity_trend.
VERSION_SEVERITY_TREND_SQL = "WITH " + LOADED_BUGS_SQL + """
SELECT app_version, severity, count(*) AS bug_rows FROM loaded
WHERE app_version IS NOT NULL AND severity IS NOT NULL GROUP BY app_version, severity"""

# Reference SQL (DuckDB) of top_bugs.
TOP_BUGS_SQL = "WITH " + CURRENT_BUGS_SQL + """
SELECT row_number() OVER (ORDER BY occurrences DESC, bug_id ASC) AS position,
       bug_id, module, bug_description, severity, occurrences, status
FROM cur WHERE occurrences IS NOT NULL
ORDER BY occurrences DESC, bug_id ASC LIMIT 10"""

# Reference SQL (DuckDB) of effort_distribution with one-day bins.
EFFORT_DISTRIBUTION_SQL = "WITH " + LOADED_BUGS_SQL + """
SELECT status, severity, occurrences, CAST(floor(time_to_fix_days / 1.0) AS BIGINT) AS fix_bin,
       count(*) AS bug_rows
FROM loaded
WHERE status IS NOT NULL AND severity IS NOT NULL AND occurrences IS NOT NULL
  AND time_to_fix_days IS NOT NULL
GROUP BY ALL"""

# Reference SQL (DuckDB) of backlog_kpis.
BACKLOG_KPIS_SQL = "WITH " + LOADED_BUGS_SQL + """
SELECT count(*) FILTER (WHERE status = 'Open') AS open_bugs,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE severity = 'High') AS DOUBLE) / count(*) * 100 END AS pct_high
FROM loaded"""


def monthly_bug_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bug rows per module and report month: the inflow trend over time."""
    return X.monthly_bug_inflow(loaded_bugs(spark, data_dir))


def fix_time_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix-time statistics of Fixed bugs per module and severity."""
    return X.fix_time_by_severity(loaded_bugs(spark, data_dir))


# Reference SQL (DuckDB) of monthly_bug_inflow.
MONTHLY_BUG_INFLOW_SQL = "WITH " + LOADED_BUGS_SQL + """
SELECT module, CAST(date_trunc('month', report_date) AS DATE) AS report_month, count(*) AS bug_rows
FROM loaded WHERE module IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL"""

# Reference SQL (DuckDB) of fix_time_by_severity.
FIX_TIME_BY_SEVERITY_SQL = "WITH " + LOADED_BUGS_SQL + """
SELECT module, severity, count(*) AS fixed_bugs, avg(time_to_fix_days) AS mean_fix_days,
       quantile_cont(time_to_fix_days, 0.5) AS median_fix_days,
       quantile_cont(time_to_fix_days, 0.9) AS p90_fix_days
FROM loaded
WHERE status = 'Fixed' AND module IS NOT NULL AND severity IS NOT NULL AND time_to_fix_days IS NOT NULL
GROUP BY module, severity"""
