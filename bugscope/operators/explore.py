"""Exploratory counts: value distributions, trends, top bugs, effort and backlog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugscope.schema import (APP_VERSION, BUG_ID, DESCRIPTION, FIX_DAYS, MODULE,
                             OCCURRENCES, SEVERITY, STATUS, UNRESOLVED_STATUSES)


def value_counts(bugs: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per distinct non-null value, its share of non-null rows and its position.

    Values compare exactly (case and spaces count). Position runs 1.. by count
    descending, ties by value. The window runs on the aggregated table, which
    has one row per distinct value. With ``by``, each group is counted on its own.
    """
    counts = bugs.where(F.col(col).isNotNull()).groupBy(*by, col) \
        .agg(F.count(F.lit(1)).alias("bug_rows"))
    return rank_counts(counts, col, by)


def rank_counts(counts: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Share and position for an aggregated (value, bug_rows) table."""
    group = Window.partitionBy(*by)
    order = group.orderBy(F.col("bug_rows").desc(), F.col(col).asc())
    return counts.select(
        *by, col, "bug_rows",
        (F.col("bug_rows") / F.sum("bug_rows").over(group)).alias("share"),
        F.row_number().over(order).cast("bigint").alias("position"))


def version_severity_trend(bugs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per (app version, severity) pair that occurs with both set (in each ``by`` group)."""
    return (bugs.where(F.col(APP_VERSION).isNotNull() & F.col(SEVERITY).isNotNull())
            .groupBy(*by, APP_VERSION, SEVERITY).agg(F.count(F.lit(1)).alias("bug_rows")))


TOP_BUG_COLUMNS = [BUG_ID, MODULE, DESCRIPTION, SEVERITY, OCCURRENCES, STATUS]


def top_bugs(current: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` current bugs with the most occurrences, ties by bug id.

    Planned as a distributed top-k (each task keeps its best ``n``); the
    position window then runs over at most ``n`` rows. Descriptions are
    returned if ``current`` has them.
    """
    top = (current.where(F.col(OCCURRENCES).isNotNull())
           .orderBy(F.col(OCCURRENCES).desc(), F.col(BUG_ID).asc()).limit(n))
    order = Window.orderBy(F.col(OCCURRENCES).desc(), F.col(BUG_ID).asc())
    return top.select(F.row_number().over(order).cast("bigint").alias("position"),
                      *[c for c in TOP_BUG_COLUMNS if c in current.columns])


def effort_distribution(bugs: DataFrame, bin_days: float = 1.0) -> DataFrame:
    """Rows per (status, severity, occurrences, fix-time bin): the effort scatter's data."""
    keys = [STATUS, SEVERITY, OCCURRENCES, FIX_DAYS]
    keep = None
    for k in keys:
        keep = F.col(k).isNotNull() if keep is None else keep & F.col(k).isNotNull()
    fix_bin = F.floor(F.col(FIX_DAYS) / F.lit(float(bin_days))).cast("bigint").alias("fix_bin")
    return (bugs.where(keep)
            .groupBy(STATUS, SEVERITY, OCCURRENCES, fix_bin)
            .agg(F.count(F.lit(1)).alias("bug_rows")))


def backlog_kpis(bugs: DataFrame) -> DataFrame:
    """Open bug count (status exactly 'Open') and percent of rows that are 'High'.

    Null severities stay in the denominator; no rows gives a null percent.
    """
    return finish_backlog(backlog_counts(bugs))


def backlog_counts(bugs: DataFrame) -> DataFrame:
    """The additive counts behind the backlog KPIs (one row)."""
    return bugs.agg(F.count_if(F.col(STATUS) == "Open").alias("open_bugs"),
                    F.count_if(F.col(SEVERITY) == "High").alias("high_rows"),
                    F.count(F.lit(1)).alias("rows"))


def finish_backlog(counts: DataFrame) -> DataFrame:
    return counts.select(
        "open_bugs",
        (F.try_divide(F.col("high_rows").cast("double"), F.col("rows").cast("double"))
         * F.lit(100.0)).alias("pct_high"))


def bugs_in_versions(bugs: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Rows of the listed versions (exact text); an empty list keeps every row."""
    if not versions:
        return bugs
    return bugs.where(F.col(APP_VERSION).isin(list(versions)))


def unresolved_bugs(bugs: DataFrame, min_occurrences: int = 20) -> DataFrame:
    """Rows still Open or Reopened (exact case) seen at least ``min_occurrences`` times."""
    return bugs.where(F.col(STATUS).isin(UNRESOLVED_STATUSES)
                      & (F.col(OCCURRENCES) >= F.lit(min_occurrences)))


def approx_distinct_bugs_by_module(bugs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct bug ids per module, with exact row counts.

    The sketch has a fixed size per group, so memory does not grow with the
    number of ids. ``rsd`` is the relative standard deviation of the estimate.
    """
    return (bugs.where(F.col(MODULE).isNotNull() & F.col(BUG_ID).isNotNull())
            .groupBy(MODULE)
            .agg(F.approx_count_distinct(BUG_ID, rsd).cast("bigint").alias("distinct_bugs_est"),
                 F.count(F.lit(1)).alias("exact_rows")))


def monthly_bug_inflow(bugs: DataFrame) -> DataFrame:
    """Rows reported per module and calendar month of the report date."""
    month = F.trunc(F.col("report_date"), "month").alias("report_month")
    return (bugs.where(F.col(MODULE).isNotNull() & F.col("report_date").isNotNull())
            .groupBy(MODULE, month).agg(F.count(F.lit(1)).alias("bug_rows")))


def fix_time_by_severity(bugs: DataFrame) -> DataFrame:
    """For Fixed bugs: count, mean, median and 90th percentile of the fix time per
    (module, severity). Percentiles interpolate linearly; ``percentile`` keeps
    one counter per distinct one-decimal day value."""
    return (bugs.where((F.col(STATUS) == "Fixed") & F.col(MODULE).isNotNull()
                       & F.col(SEVERITY).isNotNull() & F.col(FIX_DAYS).isNotNull())
            .groupBy(MODULE, SEVERITY)
            .agg(F.count(F.lit(1)).alias("fixed_bugs"),
                 F.avg(FIX_DAYS).alias("mean_fix_days"),
                 F.percentile(FIX_DAYS, 0.5).alias("median_fix_days"),
                 F.percentile(FIX_DAYS, 0.9).alias("p90_fix_days")))
