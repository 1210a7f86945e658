"""Fix-validation page jobs: release quality, reappearing bugs and insights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.operators import explore as X
from bugscope.operators import insights as I
from bugscope.operators import quantiles as Q
from bugscope.operators import releases as V
from bugscope.operators import risk as R
from bugscope.operators.current import current_bugs as _current
from bugscope.operators.current import with_descriptions
from bugscope.operators.forecast import release_bug_forecast as _forecast
from bugscope.plans.common import CURRENT_BUGS_SQL, LOADED_BUGS_SQL, loaded_bugs
from bugscope.plans.risk import RISK_CTE
from bugscope.schema import APP_VERSION, MODULE, OCCURRENCES, SEVERITY, STATUS
from bugscope.sources.catalog import read_app_releases
from bugscope.workspace import cut_lineage


def version_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.version_stats(loaded_bugs(spark, data_dir))


def version_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.version_quality(loaded_bugs(spark, data_dir))


def release_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.release_date_mismatches(loaded_bugs(spark, data_dir),
                                     read_app_releases(spark, data_dir))


def occurrence_quantile(spark: SparkSession, data_dir: str, q: float = 0.70) -> DataFrame:
    return Q.exact_quantile(_current(loaded_bugs(spark, data_dir), description=False), OCCURRENCES, q)


def approx_occurrence_quantile(spark: SparkSession, data_dir: str, q: float = 0.70) -> DataFrame:
    return Q.approx_quantile(_current(loaded_bugs(spark, data_dir), description=False), OCCURRENCES, q)


def reappearing_bugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bugs likely to reappear; descriptions are looked up once these are chosen."""
    bugs = loaded_bugs(spark, data_dir)
    found = with_descriptions(Q.reappearing_bugs(_current(bugs, description=False)), bugs)
    return found.select("position", *Q.REAPPEARING_COLUMNS)


def release_bug_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-severity bugs to expect per release and module, next to those that came."""
    return _forecast(loaded_bugs(spark, data_dir), read_app_releases(spark, data_dir))


def facts_from(bugs: DataFrame) -> DataFrame:
    """insight_facts over an already loaded bug table.

    One aggregation counts rows by module, by version and as a whole; every task sums
    them up before the shuffle. Only the top bug needs a second pass.
    """
    total = {"open_bugs": F.count_if(F.col(STATUS) == "Open"), "high_rows": F.count_if(F.col(SEVERITY) == "High"),
             "rows": F.count("*")}
    measures = R.module_measures() | V.version_measures() | total
    levels = cut_lineage(bugs.groupingSets([[MODULE], [APP_VERSION], []], MODULE, APP_VERSION).agg(
        F.grouping(MODULE).alias("all_modules"), F.grouping(APP_VERSION).alias("all_versions"),
        *[c.alias(name) for name, c in measures.items()]))
    by_module = R.with_reopen_rate(levels.where(f"all_modules = 0 and {MODULE} is not null"))
    by_version = levels.where(f"all_versions = 0 and {APP_VERSION} is not null")
    counts = levels.where("all_modules = 1 and all_versions = 1")
    return I.insight_facts(
        R.score_risk(by_module), V.quality_from_stats(by_version), _current(bugs, description=False),
        X.finish_backlog(counts), counts.select("rows"))


def insight_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts_from(loaded_bugs(spark, data_dir))


def insight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.insight_messages(insight_facts(spark, data_dir))


_VERSION_STATS_CTE = """,
vs AS (
  SELECT app_version, count(bug_id) AS total_bugs,
         count(*) FILTER (WHERE severity = 'High') AS high_count,
         count(*) FILTER (WHERE status = 'Reopened') AS reopened_count,
         avg(time_to_fix_days) AS avg_fix_time,
         count(*) FILTER (WHERE status = 'Open') AS open_count
  FROM loaded WHERE app_version IS NOT NULL GROUP BY app_version
),
vq AS (
  SELECT vs.*, round_even((100.0
      - CASE WHEN total_bugs = 0 THEN NULL ELSE CAST(high_count AS DOUBLE) / total_bugs END * 40.0
      - CASE WHEN total_bugs = 0 THEN NULL ELSE CAST(reopened_count AS DOUBLE) / total_bugs END * 30.0
      - CASE WHEN m = 0 THEN NULL ELSE avg_fix_time / m END * 30.0) * 10, 0) / 10 AS quality_score
  FROM vs, (SELECT max(avg_fix_time) AS m FROM vs)
)"""

# Reference SQL (DuckDB) of version_stats.
VERSION_STATS_SQL = "WITH " + LOADED_BUGS_SQL + _VERSION_STATS_CTE + """
SELECT app_version, total_bugs, high_count, reopened_count, avg_fix_time, open_count FROM vs"""

# Reference SQL (DuckDB) of version_quality.
VERSION_QUALITY_SQL = "WITH " + LOADED_BUGS_SQL + _VERSION_STATS_CTE + """
SELECT app_version, total_bugs, high_count, reopened_count, avg_fix_time, open_count,
       CAST(quality_score AS DOUBLE) AS quality_score FROM vq"""

# Reference SQL (DuckDB) of release_date_mismatches.
RELEASE_DATE_MISMATCHES_SQL = "WITH " + LOADED_BUGS_SQL + """
SELECT l.bug_id, l.app_version, l.release_date, r.release_date AS calendar_date,
       CASE WHEN r.app_version IS NULL THEN 'unknown_version' ELSE 'date_mismatch' END AS problem
FROM loaded l LEFT JOIN app_releases r ON l.app_version = r.app_version
WHERE l.app_version IS NOT NULL
  AND (r.app_version IS NULL OR l.release_date IS NULL OR l.release_date <> r.release_date)"""

# Reference SQL (DuckDB) of occurrence_quantile.
OCCURRENCE_QUANTILE_SQL = "WITH " + CURRENT_BUGS_SQL + """
SELECT CAST(0.7 AS DOUBLE) AS q, quantile_cont(CAST(occurrences AS DOUBLE), 0.7) AS value FROM cur"""

# Reference SQL (DuckDB) of reappearing_bugs.
REAPPEARING_BUGS_SQL = "WITH " + CURRENT_BUGS_SQL + """,
t AS (SELECT quantile_cont(CAST(occurrences AS DOUBLE), 0.7) AS threshold FROM cur)
SELECT row_number() OVER (ORDER BY occurrences DESC, bug_id ASC) AS position,
       bug_id, module, bug_description, severity, status, occurrences, app_version
FROM cur, t
WHERE status IN ('Open', 'Reopened') AND occurrences >= threshold - 1e-9
ORDER BY occurrences DESC, bug_id ASC LIMIT 15"""


def _insight_facts_sql() -> str:
    return "WITH " + CURRENT_BUGS_SQL + RISK_CTE + _VERSION_STATS_CTE + """,
k AS (SELECT count(*) FILTER (WHERE status = 'Open') AS open_bugs,
             CASE WHEN count(*) = 0 THEN NULL
                  ELSE CAST(count(*) FILTER (WHERE severity = 'High') AS DOUBLE) / count(*) * 100 END AS pct_high,
             count(*) AS n
      FROM loaded),
r1 AS (SELECT module AS riskiest_module, risk_score AS riskiest_score FROM risk
       WHERE risk_score IS NOT NULL ORDER BY rank LIMIT 1),
mb AS (SELECT app_version AS most_bugs_version FROM vq WHERE total_bugs IS NOT NULL
       ORDER BY total_bugs DESC, app_version LIMIT 1),
ff AS (SELECT app_version AS fastest_fix_version FROM vq WHERE avg_fix_time IS NOT NULL
       ORDER BY avg_fix_time, app_version LIMIT 1),
hs AS (SELECT module AS hotspot_module, reopen_rate AS hotspot_rate FROM risk WHERE reopen_rate IS NOT NULL
       ORDER BY reopen_rate DESC, module LIMIT 1),
tb AS (SELECT bug_id AS top_bug_id, module AS top_bug_module, occurrences AS top_bug_occurrences FROM cur
       WHERE occurrences IS NOT NULL ORDER BY occurrences DESC, bug_id LIMIT 1),
bq AS (SELECT app_version AS best_quality_version FROM vq WHERE quality_score IS NOT NULL
       ORDER BY quality_score DESC, app_version LIMIT 1)
SELECT riskiest_module, riskiest_score, most_bugs_version, fastest_fix_version, hotspot_module,
       hotspot_rate, top_bug_id, top_bug_module, top_bug_occurrences, open_bugs, pct_high,
       best_quality_version
FROM k LEFT JOIN r1 ON true LEFT JOIN mb ON true LEFT JOIN ff ON true LEFT JOIN hs ON true
       LEFT JOIN tb ON true LEFT JOIN bq ON true
WHERE k.n > 0"""


# Reference SQL (DuckDB) of insight_facts.
INSIGHT_FACTS_SQL = _insight_facts_sql()


def severity_drift_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-severity share per module and version, and its change between versions."""
    return V.severity_drift_by_version(loaded_bugs(spark, data_dir))


# Reference SQL (DuckDB) of severity_drift_by_version.
SEVERITY_DRIFT_BY_VERSION_SQL = "WITH " + LOADED_BUGS_SQL + """,
c AS (SELECT module, app_version, count(*) AS rows,
             count(*) FILTER (WHERE severity = 'High') AS high_rows,
             CAST(count(*) FILTER (WHERE severity = 'High') AS DOUBLE) / count(*) AS high_share
      FROM loaded WHERE module IS NOT NULL AND app_version IS NOT NULL GROUP BY module, app_version)
SELECT module, app_version, rows, high_rows, high_share,
       lag(app_version) OVER (PARTITION BY module ORDER BY app_version) AS prev_version,
       high_share - lag(high_share) OVER (PARTITION BY module ORDER BY app_version) AS change
FROM c"""
