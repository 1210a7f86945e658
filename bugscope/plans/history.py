"""Jobs on the course of bugs over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bugscope.operators import history as H
from bugscope.plans.common import CURRENT_BUGS_SQL, LOADED_BUGS_SQL, loaded_bugs


def bug_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive states of bugs exported more than once, to measure real reopen cycles."""
    return H.bug_state_history(loaded_bugs(spark, data_dir))


def backlog_burndown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backlog of every module day by day, to see whether fixing keeps up with reporting."""
    return H.backlog_burndown(loaded_bugs(spark, data_dir))


# Reference SQL (DuckDB) of bug_state_history.
BUG_STATE_HISTORY_SQL = "WITH " + LOADED_BUGS_SQL + """,
copies AS (
  SELECT bug_id, app_version, module, bug_description, severity, status, occurrences, time_to_fix_days,
         release_date, report_date, count(*) AS n
  FROM loaded WHERE bug_id IS NOT NULL AND status IS NOT NULL GROUP BY ALL
),
placed AS (
  SELECT bug_id, status, n, row_number() OVER w AS place, lag(status) OVER w AS before
  FROM copies
  WINDOW w AS (PARTITION BY bug_id ORDER BY report_date NULLS FIRST, occurrences NULLS FIRST,
               time_to_fix_days NULLS FIRST, status)
)
SELECT bug_id, list(status ORDER BY place) AS states,
       count(*) FILTER (WHERE before = 'Fixed' AND status IN ('Open', 'Reopened')) AS reopen_cycles
FROM placed GROUP BY bug_id HAVING sum(n) >= 2"""

# Reference SQL (DuckDB) of backlog_burndown.
BACKLOG_BURNDOWN_SQL = "WITH " + CURRENT_BUGS_SQL + """,
dated AS (
  SELECT m.module, report_date AS opened_on,
         CASE WHEN status = 'Fixed' THEN report_date + CAST(ceil(time_to_fix_days) AS INTEGER) END AS closed_on
  FROM cur JOIN (SELECT bug_id, min(module) AS module FROM loaded GROUP BY bug_id) m USING (bug_id)
  WHERE m.module IS NOT NULL AND report_date IS NOT NULL
    AND (status IN ('Open', 'Reopened') OR (status = 'Fixed' AND time_to_fix_days >= 0))
),
changes AS (
  SELECT module, opened_on AS day, 1 AS o, 0 AS c FROM dated
  UNION ALL SELECT module, closed_on, 0, 1 FROM dated WHERE closed_on IS NOT NULL
),
daily AS (SELECT module, day, sum(o) AS o, sum(c) AS c FROM changes GROUP BY module, day)
SELECT module, day, CAST(o AS BIGINT) AS opened, CAST(c AS BIGINT) AS closed,
       CAST(sum(o - c) OVER (PARTITION BY module ORDER BY day) AS BIGINT) AS backlog
FROM daily"""
