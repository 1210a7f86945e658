"""Forecast how many High-severity bugs each module will have in a release, before it comes out.

The forecast for a release is its expected number of High rows times the
module's share of them. Both come from earlier releases as known on the day
before: a release that has been out for only part of the reporting time counts
for that part, so that recent releases with reports still to come don't pull the
forecast down. The expected number follows a straight line through the earlier
releases, the later ones weighing more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugscope.schema import APP_VERSION, MODULE, RELEASE_DATE, REPORT_DATE, SEVERITY
from bugscope.workspace import cut_lineage

REPORTING_DAYS = 90   # reports on a release are assumed to arrive evenly over so many days
LEVEL_DECAY = 0.85    # weight of a release against the one after it, for the expected number
SHARE_DECAY = 0.95    # the same for the modules' shares
RELEASES_FOR_TREND = 4


def _known_reports(bugs: DataFrame, calendar: DataFrame) -> DataFrame:
    """High rows per module, release and time of report.

    ``place`` is the release's place in the calendar (null: not in it), ``after``
    the number of releases out by the day of the report, which is thus known before
    every later release. ``high`` leaves out reports from before their release.
    """
    dates = calendar.agg(F.collect_list(RELEASE_DATE).alias("dates"))
    daily = (bugs.where(F.col(MODULE).isNotNull() & F.col(REPORT_DATE).isNotNull())
             .groupBy(MODULE, APP_VERSION, REPORT_DATE).agg(F.count_if(F.col(SEVERITY) == "High").alias("high")))
    out_by_then = F.size(F.filter("dates", lambda day: day <= F.col(REPORT_DATE)))
    return (daily.crossJoin(F.broadcast(dates)).withColumn("after", out_by_then)
            .join(calendar, APP_VERSION, "left").groupBy(MODULE, "place", "after")
            .agg(F.sum(F.when(F.col(REPORT_DATE) >= F.col(RELEASE_DATE), F.col("high")).otherwise(0)).alias("high")))


def _expected_totals(earlier: DataFrame) -> DataFrame:
    """Expected High rows per release (``target``), from one row per earlier release."""
    weight = F.pow(F.lit(LEVEL_DECAY), F.col("gap"))
    seen, high, x = weight * F.col("seen"), weight * F.col("high"), -F.col("gap")
    sums = earlier.groupBy("target").agg(
        F.count("*").alias("n"), F.sum(seen).alias("w"), F.sum(seen * x).alias("wx"), F.sum(seen * x * x).alias("wxx"),
        F.sum(high).alias("wy"), F.sum(high * x).alias("wxy"))
    slope = F.try_divide(F.expr("w * wxy - wx * wy"), F.expr("w * wxx - wx * wx"))
    trend = F.when(F.col("n") >= RELEASES_FOR_TREND, slope)
    level = F.try_divide(F.col("wy") - F.coalesce(trend, F.lit(0.0)) * F.col("wx"), F.col("w"))
    return sums.select("target", F.greatest(level, F.lit(0.0)).alias("expected"))


def release_bug_forecast(bugs: DataFrame, releases: DataFrame) -> DataFrame:
    """Forecast and actual High rows per release and module known before it came out.

    Bug rows are aggregated once; everything after works on counts per module and release.
    """
    order = Window.orderBy(RELEASE_DATE, APP_VERSION)  # of the calendar, a small table
    calendar = cut_lineage(releases.select(APP_VERSION, F.col(RELEASE_DATE).cast("date").alias(RELEASE_DATE),
                                           F.row_number().over(order).alias("place")))
    last = calendar.count()
    known = cut_lineage(_known_reports(bugs, calendar))
    # A row counts for each release after its report.
    later = F.explode(F.sequence(F.col("after") + 1, F.lit(last))).alias("target")
    reports = known.where(F.col("after") < last).select(MODULE, "place", "high", later)
    gap = (F.col("target") - F.col("place")).alias("gap")

    by_release = reports.where("high > 0").groupBy("target", "place").agg(F.sum("high").alias("high"))
    target = calendar.select(F.col("place").alias("target"), F.col(RELEASE_DATE).alias("target_date"))
    days_out = F.datediff("target_date", RELEASE_DATE)
    earlier = (calendar.join(target, F.col("place") < F.col("target")).join(by_release, ["target", "place"], "left")
               .select("target", gap, F.least(days_out / REPORTING_DAYS, F.lit(1.0)).alias("seen"),
                       F.coalesce("high", F.lit(0)).alias("high")))
    weighted = F.when(F.col("high") > 0, F.col("high") * F.pow(F.lit(SHARE_DECAY), gap))
    modules = reports.groupBy("target", MODULE).agg(F.coalesce(F.sum(weighted), F.lit(0.0)).alias("weight"))
    share = F.try_divide("weight", F.sum("weight").over(Window.partitionBy("target")))
    actual = known.groupBy(MODULE, F.col("place").alias("target")).agg(F.sum("high").alias("actual"))
    return (modules.withColumn("share", share).join(_expected_totals(earlier), "target", "left")
            .join(actual, ["target", MODULE], "left")
            .join(calendar.select(APP_VERSION, F.col("place").alias("target")), "target")
            .select(APP_VERSION, MODULE,
                    F.coalesce(F.col("share") * F.col("expected"), F.lit(0.0)).alias("forecast"),
                    F.coalesce("actual", F.lit(0)).alias("actual")))
