"""Module statistics, risk scores and the reports built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugscope.functions.scalar import (coverage_tier, minmax_norm, percent_text,
                                       risk_level, round_half_even, safe_ratio,
                                       severity_weight)
from bugscope.schema import (BUG_ID, FIX_DAYS, MODULE, OCCURRENCES, SEVERITY,
                             STATUS)

# Default weights of occurrences, severity and reopen rate in the risk score.
RISK_WEIGHTS = (0.35, 0.35, 0.30)
RISK_FACTORS = ["total_occurrences", "avg_severity", "reopen_rate"]

MODULE_STATS_COLUMNS = ["module", "total_bugs", "total_occurrences", "avg_severity",
                        "reopened_count", "avg_fix_time", "reopen_rate"]
RISK_COLUMNS = MODULE_STATS_COLUMNS + ["risk_score", "risk_level", "rank"]


def module_measures() -> dict[str, Column]:
    """What ``module_stats`` aggregates, by column name."""
    return {"total_bugs": F.count(BUG_ID),
            "total_occurrences": F.coalesce(F.sum(OCCURRENCES), F.lit(0)).cast("bigint"),
            "avg_severity": F.avg(severity_weight(SEVERITY)),
            "reopened_count": F.count_if(F.col(STATUS) == "Reopened"),
            "avg_fix_time": F.avg(FIX_DAYS)}


def with_reopen_rate(stats: DataFrame) -> DataFrame:
    return stats.withColumn("reopen_rate", safe_ratio(F.col("reopened_count"), F.col("total_bugs")))


def module_stats(bugs: DataFrame, by: Sequence[str] = (),
                 extra: Sequence[Column] = ()) -> DataFrame:
    """Per module (and per ``by`` columns): counts, sums and means of the bug rows.

    ``total_bugs`` counts non-null ids while ``reopened_count`` counts every
    row with status exactly 'Reopened'. Null modules are left out. ``extra``
    aggregates are computed in the same pass. The aggregation is partial on
    each map task, so a hot module costs one row per task in the shuffle.
    """
    keys = [*by, MODULE]
    keep = F.col(MODULE).isNotNull()
    for k in by:
        keep = keep & F.col(k).isNotNull()
    stats = (bugs.where(keep)
             .groupBy(*keys)
             .agg(*[c.alias(name) for name, c in module_measures().items()], *extra))
    return with_reopen_rate(stats)


def with_group_range(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Attach ``<col>_min`` and ``<col>_max`` over each ``by`` group (or all rows).

    ``df`` is an aggregated table (one row per module, or per version and
    module), so the window runs over a small table and the bug rows are not
    scanned a second time.
    """
    group = Window.partitionBy(*by)
    return df.select("*", *[F.min(c).over(group).alias(f"{c}_min") for c in cols],
                     *[F.max(c).over(group).alias(f"{c}_max") for c in cols])


def with_risk_factors(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``norm_<factor>`` columns: each factor min-max normalised across the modules of its group."""
    ranged = with_group_range(stats, by, RISK_FACTORS)
    return ranged.select(*stats.columns, *[
        minmax_norm(F.col(c).cast("double"), F.col(f"{c}_min").cast("double"),
                    F.col(f"{c}_max").cast("double")).alias(f"norm_{c}") for c in RISK_FACTORS])


def unrounded_score(weights: Sequence[float | Column]) -> Column:
    """``(w1·occ + w2·sev + w3·reopen) × 100`` over ``with_risk_factors`` columns."""
    occurrences, severity, reopen = (F.col(f"norm_{c}") * w for c, w in zip(RISK_FACTORS, weights, strict=True))
    return (occurrences + severity + reopen) * F.lit(100.0)


def score_risk(stats: DataFrame, by: Sequence[str] = (),
               weights: Sequence[float] = RISK_WEIGHTS) -> DataFrame:
    """Risk score, level and rank from ``module_stats`` output.

    The score is rounded half to even to one decimal. A null factor gives a
    null score, ranked last.
    """
    score = round_half_even(unrounded_score([float(w) for w in weights]), 1)
    order = Window.partitionBy(*by).orderBy(F.col("risk_score").desc_nulls_last(),
                                            F.col(MODULE).asc())
    return (with_risk_factors(stats, by).withColumn("risk_score", score)
            .withColumn("risk_level", risk_level(F.col("risk_score")))
            .withColumn("rank", F.row_number().over(order).cast("bigint"))
            .select(*by, *RISK_COLUMNS))


def module_risk_scores(bugs: DataFrame, weights: Sequence[float] = RISK_WEIGHTS) -> DataFrame:
    """Module risk from occurrences, severity and reopen rate, highest first."""
    return score_risk(module_stats(bugs), (), weights)


def module_risk_by_version(bugs: DataFrame, weights: Sequence[float] = RISK_WEIGHTS) -> DataFrame:
    """Module risk computed separately inside each app version."""
    scored = score_risk(module_stats(bugs, by=["app_version"]), ["app_version"], weights)
    return scored.select(*RISK_COLUMNS, "app_version")


def risk_table(risk: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The risk page's table, with the reopen rate as percent text."""
    return risk.select(
        *by, MODULE, "risk_score", "risk_level", "total_bugs", "total_occurrences",
        percent_text(F.col("reopen_rate")).alias("reopen_rate_pct"),
        round_half_even(F.col("avg_fix_time"), 1).alias("avg_fix_time_1dp"))


RISK_LEVELS = ["High", "Medium", "Low"]


def risk_level_counts(risk: DataFrame, by: Sequence[str] = (), groups: DataFrame | None = None) -> DataFrame:
    """Modules per risk level: always three rows (in each ``by`` group), zeros included.

    ``groups`` lists all ``by`` groups, if some may have no module at all.
    """
    counts = risk.groupBy(*by).agg(*[F.count_if(F.col("risk_level") == lvl).alias(lvl) for lvl in RISK_LEVELS])
    if groups is not None:
        counts = groups.join(counts, list(by), "left").fillna(0, RISK_LEVELS)
    pairs = ", ".join(f"'{lvl}', `{lvl}`" for lvl in RISK_LEVELS)
    return counts.selectExpr(*by, f"stack({len(RISK_LEVELS)}, {pairs}) AS (risk_level, modules)") \
        .select(*by, "risk_level", F.col("modules").cast("bigint"))


# Radar factors: output name and source column.
RADAR_FACTORS = [
    ("occurrences", "total_occurrences"),
    ("severity", "avg_severity"),
    ("reopen_rate", "reopen_rate"),
    ("fix_time", "avg_fix_time"),
    ("bug_count", "total_bugs"),
]


def risk_factor_profile(risk: DataFrame, n: int = 5, eps: float = 1e-9) -> DataFrame:
    """Normalised factors of the ``n`` riskiest modules (the radar chart's data).

    Each factor is scaled by ``(x - min) / (max - min + eps)`` over all modules
    before the top ``n`` are taken.
    """
    cols = [src for _, src in RADAR_FACTORS]
    ranged = with_group_range(risk, (), cols)
    scaled = ranged.where(F.col("rank") <= n).select(
        MODULE, "rank",
        *[((F.col(src).cast("double") - F.col(f"{src}_min"))
           / (F.col(f"{src}_max").cast("double") - F.col(f"{src}_min") + F.lit(eps))).alias(name)
          for name, src in RADAR_FACTORS])
    names = [name for name, _ in RADAR_FACTORS]
    return scaled.unpivot([MODULE, "rank"], names, "factor", "value") \
        .select(MODULE, "factor", "value", "rank")


def testing_priorities(risk: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Modules in risk order with reopen percent and recommended coverage."""
    return risk.select(
        *by, "rank", MODULE, "risk_score", "risk_level",
        percent_text(F.col("reopen_rate")).alias("reopen_pct"),
        "total_occurrences",
        coverage_tier(F.col("risk_score")).alias("coverage"))


def hotspot_modules(bugs: DataFrame, reopen_limit: float = 0.20,
                    open_limit: int = 30) -> DataFrame:
    """Modules whose reopen rate or summed Open-bug occurrences exceed limits."""
    open_occ = F.coalesce(F.sum(F.when(F.col(STATUS) == "Open", F.col(OCCURRENCES))),
                          F.lit(0)).cast("bigint").alias("open_occurrences")
    flagged = module_stats(bugs, extra=[open_occ]).select(
        MODULE, "reopen_rate", "open_occurrences",
        F.coalesce(F.col("reopen_rate") > reopen_limit, F.lit(False)).alias("by_reopen"),
        (F.col("open_occurrences") > open_limit).alias("by_open"))
    return flagged.where(F.col("by_reopen") | F.col("by_open"))
