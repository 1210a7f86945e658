"""Choose risk weights by how well they would have foreseen past releases' severe bugs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugscope.functions.scalar import safe_ratio, severity_weight
from bugscope.operators.risk import unrounded_score, with_risk_factors
from bugscope.schema import (APP_VERSION, BUG_ID, MODULE, OCCURRENCES, RELEASE_DATE, REPORT_DATE,
                             SEVERITY, STATUS)

WEIGHT_COLUMNS = ["occurrences_pct", "severity_pct", "reopen_pct"]
STEP_PCT = 5
SAME_SCORE = 1e-9


def history_before_releases(bugs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per release and module, the risk inputs over all rows reported before the release.

    Bug rows are added up per module and day first, so what meets the release
    calendar has at most one row per module and day, however many bugs there are.
    """
    weight = severity_weight(SEVERITY)
    days = (bugs.where(F.col(MODULE).isNotNull() & F.col(REPORT_DATE).isNotNull())
            .groupBy(MODULE, REPORT_DATE)
            .agg(F.count(BUG_ID).alias("bugs"), F.sum(OCCURRENCES).alias("seen"),
                 F.sum(weight).alias("weight"), F.count(weight).alias("weighted"),
                 F.count_if(F.col(STATUS) == "Reopened").alias("reopened")))
    return (days.join(calendar, F.col(REPORT_DATE) < F.col(RELEASE_DATE))
            .groupBy(APP_VERSION, MODULE)
            .agg(F.coalesce(F.sum("seen"), F.lit(0)).alias("total_occurrences"),
                 safe_ratio(F.sum("weight"), F.sum("weighted")).alias("avg_severity"),
                 safe_ratio(F.sum("reopened"), F.sum("bugs")).alias("reopen_rate")))


def severe_bugs_after_releases(bugs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per release and module, the High-severity rows of that version since its release."""
    dates = calendar.select(APP_VERSION, F.col(RELEASE_DATE).alias("released"))
    return (bugs.where((F.col(SEVERITY) == "High") & F.col(MODULE).isNotNull())
            .select(APP_VERSION, MODULE, REPORT_DATE).join(dates, APP_VERSION)
            .where(F.col(REPORT_DATE) >= F.col("released"))
            .groupBy(APP_VERSION, MODULE).agg(F.count(F.lit(1)).alias("severe_bugs")))


def with_mean_rank(df: DataFrame, by: Sequence[str], value: str, rank: str,
                   tolerance: float = 0.0) -> DataFrame:
    """Add the rank of ``value`` within its group, from 1.

    Values no more than ``tolerance`` above the next smaller one are equal to
    it; equal values share the mean of their ranks.
    """
    order = Window.partitionBy(*by).orderBy(value, MODULE)
    is_new = F.coalesce(F.col(value) - F.lag(value).over(order) > tolerance, F.lit(True))
    ties = Window.partitionBy(*by, "tie_")
    return (df.withColumn("row_", F.row_number().over(order)).withColumn("new_", is_new.cast("int"))
            .withColumn("tie_", F.sum("new_").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn(rank, F.avg("row_").over(ties)).drop("row_", "new_", "tie_"))


def _each_weighting(df: DataFrame, step: int) -> DataFrame:
    """Every row once per triple of percentages, multiples of ``step`` that sum to 100."""
    def multiples(most: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), most.cast("bigint"), F.lit(step).cast("bigint")))

    return (df.withColumn("occurrences_pct", multiples(F.lit(100)))
            .withColumn("severity_pct", multiples(100 - F.col("occurrences_pct")))
            .withColumn("reopen_pct", 100 - F.col("occurrences_pct") - F.col("severity_pct")))


def weight_agreement(spark: SparkSession, bugs: DataFrame, releases: DataFrame,
                     step: int = STEP_PCT) -> DataFrame:
    """How well each weighting ranks modules by the severe bugs that a release then brought.

    Modules are scored on what was known before a release. The agreement is
    Spearman's rank correlation of these scores with the High-severity rows of
    the release, averaged over releases. Releases with fewer than two scored
    modules, or with all scores or all counts equal, say nothing and are left
    out. One row per weighting, also when no release is left (null agreement).
    """
    calendar = releases.select(APP_VERSION, F.col(RELEASE_DATE).cast("date").alias(RELEASE_DATE))
    # Whether a score is null does not depend on the weights, so counts are ranked once per release.
    scored = (with_risk_factors(history_before_releases(bugs, calendar), [APP_VERSION])
              .where(unrounded_score([1.0, 1.0, 1.0]).isNotNull())
              .join(severe_bugs_after_releases(bugs, calendar), [APP_VERSION, MODULE], "left")
              .fillna(0, ["severe_bugs"]))
    ranked = with_mean_rank(scored, [APP_VERSION], "severe_bugs", "severe_rank")
    tried = _each_weighting(ranked, step).withColumn(
        "score", unrounded_score([F.col(c) / F.lit(100.0) for c in WEIGHT_COLUMNS]))
    group = [*WEIGHT_COLUMNS, APP_VERSION]
    per_release = (with_mean_rank(tried, group, "score", "score_rank", SAME_SCORE).groupBy(*group)
                   .agg(F.try_divide(F.covar_pop("score_rank", "severe_rank"),
                                     F.stddev_pop("score_rank") * F.stddev_pop("severe_rank")).alias("correlation"))
                   .where(F.col("correlation").isNotNull()))
    found = per_release.groupBy(*WEIGHT_COLUMNS).agg(
        F.count(F.lit(1)).alias("releases"), F.avg("correlation").alias("agreement"))
    return (_each_weighting(spark.range(1), step).drop("id").join(found, WEIGHT_COLUMNS, "left")
            .fillna(0, ["releases"]))


def best_weights(agreement: DataFrame) -> tuple[float, float, float] | None:
    """The weights of highest agreement; ties go to more weight on occurrences, then severity."""
    best = (agreement.where(F.col("agreement").isNotNull())
            .orderBy(F.desc("agreement"), *[F.desc(c) for c in WEIGHT_COLUMNS]).first())
    return tuple(best[c] / 100 for c in WEIGHT_COLUMNS) if best else None
