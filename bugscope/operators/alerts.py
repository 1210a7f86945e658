"""Days on which a module becomes a hotspot or recovers, from its counts per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugscope.schema import BUG_ID, MODULE, OCCURRENCES, REPORT_DATE, STATUS

WINDOW_DAYS = 90
MAX_REOPEN_RATE = 0.20
MAX_OPEN_OCCURRENCES = 30
COUNTS = ["reopened", "with_id", "open_occurrences"]


def daily_counts(bugs: DataFrame) -> DataFrame:
    """What the alerts need to know of a module's rows of each day; works on streams as well.

    Rows without a module are kept under a null one, as their dates count for the latest day.
    """
    return bugs.where(F.col(REPORT_DATE).isNotNull()).groupBy(MODULE, REPORT_DATE).agg(
        F.count_if(F.col(STATUS) == "Reopened").alias("reopened"), F.count(BUG_ID).alias("with_id"),
        F.coalesce(F.sum(F.when(F.col(STATUS) == "Open", F.col(OCCURRENCES))), F.lit(0)).alias("open_occurrences"))


def hotspot_events(daily: DataFrame, window_days: int = WINDOW_DAYS, max_reopen_rate: float = MAX_REOPEN_RATE,
                   max_open_occurrences: int = MAX_OPEN_OCCURRENCES) -> DataFrame:
    """When each cause began ('raised') or ceased ('cleared') to hold for a module.

    On every day, the rows of the last ``window_days`` count. A day's counts are
    added on that day and taken off again when they leave the window, so only
    days on which something changes are looked at. 'reopen_rate' holds if reopened rows
    per row with an id exceed ``max_reopen_rate``, 'open_occurrences' if open bugs'
    occurrences exceed ``max_open_occurrences``.
    """
    leaving = F.struct(F.date_add(REPORT_DATE, window_days).alias("day"), *[(-F.col(c)).alias(c) for c in COUNTS])
    coming = F.struct(F.col(REPORT_DATE).alias("day"), *COUNTS)
    latest = daily.agg(F.max(REPORT_DATE).alias("latest"))
    changes = (daily.where(F.col(MODULE).isNotNull()).select(MODULE, F.inline(F.array(coming, leaving)))
               .groupBy(MODULE, "day").agg(*[F.sum(c).alias(c) for c in COUNTS])
               .join(F.broadcast(latest), F.col("day") <= F.col("latest")))
    by_day = Window.partitionBy(MODULE).orderBy("day")
    totals = changes.select(MODULE, "day", *[F.sum(c).over(by_day).alias(c) for c in COUNTS])
    rate = F.when(F.col("with_id") > 0, F.col("reopened") / F.col("with_id"))
    causes = F.array(
        F.struct(F.lit("reopen_rate").alias("cause"), rate.alias("value"),
                 F.coalesce(rate > max_reopen_rate, F.lit(False)).alias("holds")),
        F.struct(F.lit("open_occurrences").alias("cause"), F.col("open_occurrences").cast("double").alias("value"),
                 (F.col("open_occurrences") > max_open_occurrences).alias("holds")))
    before = F.lag("holds", 1, False).over(Window.partitionBy(MODULE, "cause").orderBy("day"))
    return (totals.select(MODULE, "day", F.inline(causes)).withColumn("before", before).where("holds != before")
            .select(MODULE, "cause", "day", F.when(F.col("holds"), "raised").otherwise("cleared").alias("event"), "value"))
