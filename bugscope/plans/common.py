"""Shared first steps of the jobs: the typed bug table and current bugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bugscope.operators.current import current_bugs
from bugscope.sources.bug_export import load_bug_table
from bugscope.sources.catalog import read_bug_reports


def loaded_bugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed bug table: rows whose dates parse, repeats kept."""
    return load_bug_table(read_bug_reports(spark, data_dir)).bugs


def current(spark: SparkSession, data_dir: str, description: bool = True) -> DataFrame:
    """One current row per bug id, on demand without its long description."""
    return current_bugs(loaded_bugs(spark, data_dir), description)


# DuckDB text of the typed bug table over a ``bug_reports`` view; the
# reference SQL of the jobs starts from it.
LOADED_BUGS_SQL = """
loaded AS (
  SELECT bug_id, app_version, module, bug_description, severity, status, occurrences,
         CASE WHEN isnan(time_to_fix_days) THEN NULL ELSE time_to_fix_days END AS time_to_fix_days,
         CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) AS release_date,
         CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date
  FROM bug_reports
  WHERE (release_date IS NULL OR (regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                  AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL))
    AND (report_date IS NULL OR (regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                 AND try_strptime(report_date, '%Y-%m-%d') IS NOT NULL))
)"""

# DuckDB text of the current bug table, built on ``loaded``.
CURRENT_BUGS_SQL = LOADED_BUGS_SQL + """,
current_ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY bug_id
      ORDER BY report_date DESC NULLS LAST, occurrences DESC NULLS LAST,
               time_to_fix_days DESC NULLS LAST, status DESC NULLS LAST,
               app_version DESC NULLS LAST, module DESC NULLS LAST,
               severity DESC NULLS LAST, release_date DESC NULLS LAST,
               bug_description DESC NULLS LAST) AS rn_
  FROM loaded WHERE bug_id IS NOT NULL
),
cur AS (
  SELECT bug_id, app_version, module, bug_description, severity, status, occurrences,
         time_to_fix_days, release_date, report_date
  FROM current_ranked WHERE rn_ = 1
)"""
