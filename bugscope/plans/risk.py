"""Risk page jobs: module statistics, risk scores and their reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bugscope.operators import risk as R
from bugscope.operators.risk_weights import best_weights, weight_agreement
from bugscope.plans.common import LOADED_BUGS_SQL, loaded_bugs
from bugscope.sources.catalog import read_app_releases
from bugscope.workspace import new_run_dir, write_table


def module_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-module counts, sums and means of the typed bug table."""
    return R.module_stats(loaded_bugs(spark, data_dir)).select(*R.MODULE_STATS_COLUMNS)


def module_risk_scores(spark: SparkSession, data_dir: str,
                       weights: Sequence[float] = R.RISK_WEIGHTS) -> DataFrame:
    """Every module's risk score, level and rank.

    ``weights`` are those of occurrences, severity and reopen rate.
    """
    return R.module_risk_scores(loaded_bugs(spark, data_dir), weights)


def module_risk_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Module risk scored within each app version."""
    return R.module_risk_by_version(loaded_bugs(spark, data_dir))


def risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risk_table(module_risk_scores(spark, data_dir))


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risk_level_counts(module_risk_scores(spark, data_dir))


def risk_factor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risk_factor_profile(module_risk_scores(spark, data_dir))


def testing_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.testing_priorities(module_risk_scores(spark, data_dir))


def hotspot_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hotspot_modules(loaded_bugs(spark, data_dir))


def tune_risk_weights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well each weighting of the risk factors would have foreseen releases' severe bugs.

    Also writes ``module_risk_scores`` of the whole export under the best
    weights, or under the usual ones if no release can be judged.
    """
    out_dir = out_dir or new_run_dir(spark, "tune_risk_weights")
    bugs = loaded_bugs(spark, data_dir)
    agreement = write_table(weight_agreement(spark, bugs, read_app_releases(spark, data_dir)),
                            f"{out_dir}/weight_agreement")
    write_table(R.module_risk_scores(bugs, best_weights(agreement) or R.RISK_WEIGHTS),
                f"{out_dir}/module_risk_scores")
    return agreement


_MODULE_STATS_CTE = """,
stats AS (
  SELECT module,
         count(bug_id) AS total_bugs,
         CAST(coalesce(sum(occurrences), 0) AS BIGINT) AS total_occurrences,
         avg(CASE severity WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END) AS avg_severity,
         count(*) FILTER (WHERE status = 'Reopened') AS reopened_count,
         avg(time_to_fix_days) AS avg_fix_time,
         CASE WHEN count(bug_id) = 0 THEN NULL
              ELSE CAST(count(*) FILTER (WHERE status = 'Reopened') AS DOUBLE) / count(bug_id) END AS reopen_rate
  FROM loaded WHERE module IS NOT NULL GROUP BY module
)"""

# Reference SQL (DuckDB) of module_stats over a bug_reports view.
MODULE_STATS_SQL = "WITH " + LOADED_BUGS_SQL + _MODULE_STATS_CTE + """
SELECT module, total_bugs, total_occurrences, avg_severity, reopened_count, avg_fix_time, reopen_rate
FROM stats"""

# DuckDB text of the scored module table ``risk``, built on ``loaded``.
RISK_CTE = _MODULE_STATS_CTE + """,
rng AS (
  SELECT min(total_occurrences) AS o0, max(total_occurrences) AS o1,
         min(avg_severity) AS s0, max(avg_severity) AS s1,
         min(reopen_rate) AS r0, max(reopen_rate) AS r1
  FROM stats
),
normed AS (
  SELECT stats.*,
    CASE WHEN total_occurrences IS NULL THEN NULL WHEN o1 - o0 > 0
         THEN CAST(total_occurrences - o0 AS DOUBLE) / (o1 - o0) ELSE 0.0 END AS n_occ,
    CASE WHEN avg_severity IS NULL THEN NULL WHEN s1 - s0 > 0
         THEN (avg_severity - s0) / (s1 - s0) ELSE 0.0 END AS n_sev,
    CASE WHEN reopen_rate IS NULL THEN NULL WHEN r1 - r0 > 0
         THEN (reopen_rate - r0) / (r1 - r0) ELSE 0.0 END AS n_re
  FROM stats, rng
),
scored AS (
  SELECT *, round_even((n_occ * CAST(0.35 AS DOUBLE) + n_sev * CAST(0.35 AS DOUBLE)
                        + n_re * CAST(0.30 AS DOUBLE)) * CAST(100 AS DOUBLE) * 10, 0) / 10 AS risk_score
  FROM normed
),
risk AS (
  SELECT module, total_bugs, total_occurrences, avg_severity, reopened_count, avg_fix_time, reopen_rate,
         risk_score,
         CASE WHEN risk_score > -1 AND risk_score <= 33 THEN 'Low'
              WHEN risk_score > 33 AND risk_score <= 66 THEN 'Medium'
              WHEN risk_score > 66 AND risk_score <= 101 THEN 'High' END AS risk_level,
         row_number() OVER (ORDER BY risk_score DESC NULLS LAST, module ASC) AS rank
  FROM scored
)"""

# Reference SQL (DuckDB) of module_risk_scores over a bug_reports view.
MODULE_RISK_SCORES_SQL = "WITH " + LOADED_BUGS_SQL + RISK_CTE + """
SELECT * FROM risk"""

_PCT = ("CASE WHEN reopen_rate IS NULL THEN NULL "
        "ELSE printf('%.1f', round_even(reopen_rate * 100 * 10, 0) / 10) || '%' END")

# Reference SQL (DuckDB) of risk_table.
RISK_TABLE_SQL = "WITH " + LOADED_BUGS_SQL + RISK_CTE + f"""
SELECT module, risk_score, risk_level, total_bugs, total_occurrences,
       {_PCT} AS reopen_rate_pct,
       round_even(avg_fix_time * 10, 0) / 10 AS avg_fix_time_1dp
FROM risk"""

# Reference SQL (DuckDB) of risk_level_counts.
RISK_LEVEL_COUNTS_SQL = "WITH " + LOADED_BUGS_SQL + RISK_CTE + """
SELECT l.risk_level, CAST(count(r.module) AS BIGINT) AS modules
FROM (VALUES ('High'), ('Medium'), ('Low')) l(risk_level)
LEFT JOIN risk r ON r.risk_level = l.risk_level
GROUP BY l.risk_level"""

# Reference SQL (DuckDB) of testing_priorities.
TESTING_PRIORITIES_SQL = "WITH " + LOADED_BUGS_SQL + RISK_CTE + f"""
SELECT rank, module, risk_score, risk_level, {_PCT} AS reopen_pct, total_occurrences,
       CASE WHEN risk_score >= 66 THEN '≥90% + automated regression'
            WHEN risk_score >= 33 THEN '≥75% + smoke tests'
            ELSE '≥60% + exploratory' END AS coverage
FROM risk"""

# Reference SQL (DuckDB) of risk_factor_profile.
RISK_FACTOR_PROFILE_SQL = "WITH " + LOADED_BUGS_SQL + RISK_CTE + """,
fr AS (
  SELECT min(total_occurrences) AS o0, max(total_occurrences) AS o1,
         min(avg_severity) AS s0, max(avg_severity) AS s1,
         min(reopen_rate) AS r0, max(reopen_rate) AS r1,
         min(avg_fix_time) AS f0, max(avg_fix_time) AS f1,
         min(total_bugs) AS b0, max(total_bugs) AS b1
  FROM risk
),
top AS (SELECT * FROM risk, fr WHERE rank <= 5)
SELECT module, 'occurrences' AS factor,
       (CAST(total_occurrences AS DOUBLE) - o0) / (CAST(o1 AS DOUBLE) - o0 + 1e-9) AS value, rank FROM top
UNION ALL SELECT module, 'severity', (avg_severity - s0) / (s1 - s0 + 1e-9), rank FROM top
UNION ALL SELECT module, 'reopen_rate', (reopen_rate - r0) / (r1 - r0 + 1e-9), rank FROM top
UNION ALL SELECT module, 'fix_time', (avg_fix_time - f0) / (f1 - f0 + 1e-9), rank FROM top
UNION ALL SELECT module, 'bug_count', (CAST(total_bugs AS DOUBLE) - b0) / (CAST(b1 AS DOUBLE) - b0 + 1e-9), rank FROM top"""

# Reference SQL (DuckDB) of hotspot_modules with the default limits.
HOTSPOT_MODULES_SQL = "WITH " + LOADED_BUGS_SQL + _MODULE_STATS_CTE + """,
opn AS (
  SELECT module, CAST(coalesce(sum(occurrences) FILTER (WHERE status = 'Open'), 0) AS BIGINT) AS open_occurrences
  FROM loaded WHERE module IS NOT NULL GROUP BY module
)
SELECT s.module, s.reopen_rate, o.open_occurrences,
       coalesce(s.reopen_rate > 0.20, false) AS by_reopen, o.open_occurrences > 30 AS by_open
FROM stats s JOIN opn o USING (module)
WHERE coalesce(s.reopen_rate > 0.20, false) OR o.open_occurrences > 30"""

# Reference SQL (DuckDB) of module_risk_by_version.
MODULE_RISK_BY_VERSION_SQL = "WITH " + LOADED_BUGS_SQL + """,
stats AS (
  SELECT app_version, module,
         count(bug_id) AS total_bugs,
         CAST(coalesce(sum(occurrences), 0) AS BIGINT) AS total_occurrences,
         avg(CASE severity WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END) AS avg_severity,
         count(*) FILTER (WHERE status = 'Reopened') AS reopened_count,
         avg(time_to_fix_days) AS avg_fix_time,
         CASE WHEN count(bug_id) = 0 THEN NULL
              ELSE CAST(count(*) FILTER (WHERE status = 'Reopened') AS DOUBLE) / count(bug_id) END AS reopen_rate
  FROM loaded WHERE module IS NOT NULL AND app_version IS NOT NULL GROUP BY app_version, module
),
normed AS (
  SELECT *,
    CASE WHEN total_occurrences IS NULL THEN NULL
         WHEN max(total_occurrences) OVER w - min(total_occurrences) OVER w > 0
         THEN CAST(total_occurrences - min(total_occurrences) OVER w AS DOUBLE)
              / (max(total_occurrences) OVER w - min(total_occurrences) OVER w) ELSE 0.0 END AS n_occ,
    CASE WHEN avg_severity IS NULL THEN NULL
         WHEN max(avg_severity) OVER w - min(avg_severity) OVER w > 0
         THEN (avg_severity - min(avg_severity) OVER w)
              / (max(avg_severity) OVER w - min(avg_severity) OVER w) ELSE 0.0 END AS n_sev,
    CASE WHEN reopen_rate IS NULL THEN NULL
         WHEN max(reopen_rate) OVER w - min(reopen_rate) OVER w > 0
         THEN (reopen_rate - min(reopen_rate) OVER w)
              / (max(reopen_rate) OVER w - min(reopen_rate) OVER w) ELSE 0.0 END AS n_re
  FROM stats WINDOW w AS (PARTITION BY app_version)
),
scored AS (
  SELECT *, round_even((n_occ * CAST(0.35 AS DOUBLE) + n_sev * CAST(0.35 AS DOUBLE)
                        + n_re * CAST(0.30 AS DOUBLE)) * CAST(100 AS DOUBLE) * 10, 0) / 10 AS risk_score
  FROM normed
)
SELECT module, total_bugs, total_occurrences, avg_severity, reopened_count, avg_fix_time, reopen_rate,
       risk_score,
       CASE WHEN risk_score > -1 AND risk_score <= 33 THEN 'Low'
            WHEN risk_score > 33 AND risk_score <= 66 THEN 'Medium'
            WHEN risk_score > 66 AND risk_score <= 101 THEN 'High' END AS risk_level,
       row_number() OVER (PARTITION BY app_version ORDER BY risk_score DESC NULLS LAST, module ASC) AS rank,
       app_version
FROM scored"""

# Reference SQL (DuckDB) of tune_risk_weights.
TUNE_RISK_WEIGHTS_SQL = "WITH " + LOADED_BUGS_SQL + """,
cal AS (SELECT app_version, CAST(release_date AS DATE) AS released FROM app_releases),
stats AS (
  SELECT cal.app_version, module, CAST(coalesce(sum(occurrences), 0) AS DOUBLE) AS o,
         avg(CASE severity WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END) AS s,
         CASE WHEN count(bug_id) > 0
              THEN CAST(count(*) FILTER (WHERE status = 'Reopened') AS DOUBLE) / count(bug_id) END AS r
  FROM loaded JOIN cal ON report_date < released WHERE module IS NOT NULL GROUP BY cal.app_version, module
),
normed AS (
  SELECT app_version, module,
         CASE WHEN max(o) OVER w > min(o) OVER w THEN (o - min(o) OVER w) / (max(o) OVER w - min(o) OVER w) ELSE 0 END AS o,
         CASE WHEN s IS NULL THEN NULL WHEN max(s) OVER w > min(s) OVER w
              THEN (s - min(s) OVER w) / (max(s) OVER w - min(s) OVER w) ELSE 0 END AS s,
         CASE WHEN r IS NULL THEN NULL WHEN max(r) OVER w > min(r) OVER w
              THEN (r - min(r) OVER w) / (max(r) OVER w - min(r) OVER w) ELSE 0 END AS r
  FROM stats WINDOW w AS (PARTITION BY app_version)
),
outcome AS (
  SELECT app_version, module, count(*) AS severe FROM loaded JOIN cal USING (app_version)
  WHERE severity = 'High' AND report_date >= released GROUP BY app_version, module
),
triples AS (
  SELECT a.range AS a, b.range AS b, 100 - a.range - b.range AS c
  FROM range(0, 101, 5) a, range(0, 101, 5) b WHERE a.range + b.range <= 100
),
scored AS (
  SELECT a, b, c, app_version, coalesce(severe, 0) AS severe, round((o * a + s * b + r * c), 7) AS score
  FROM triples, normed LEFT JOIN outcome USING (app_version, module) WHERE o + s + r IS NOT NULL
),
ranked AS (
  SELECT a, b, c, app_version,
         rank() OVER (PARTITION BY a, b, c, app_version ORDER BY score)
         + (count(*) OVER (PARTITION BY a, b, c, app_version, score) - 1) / 2.0 AS x,
         rank() OVER (PARTITION BY a, b, c, app_version ORDER BY severe)
         + (count(*) OVER (PARTITION BY a, b, c, app_version, severe) - 1) / 2.0 AS y
  FROM scored
),
agreed AS (
  SELECT a, b, c, app_version, corr(x, y) AS agreement FROM ranked
  GROUP BY a, b, c, app_version HAVING min(x) < max(x) AND min(y) < max(y)
)
SELECT a AS occurrences_pct, b AS severity_pct, c AS reopen_pct, count(agreement) AS releases,
       avg(agreement) AS agreement
FROM triples LEFT JOIN agreed USING (a, b, c) GROUP BY a, b, c"""
