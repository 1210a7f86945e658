"""How long fixes take, where many bugs are still waiting for theirs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARES = {"days_p25": 0.75, "days_p50": 0.5, "days_p75": 0.25}


def waiting_time_quantiles(bugs: DataFrame, by: list[str], days: str, fixed: str) -> DataFrame:
    """Kaplan-Meier quantiles of ``days`` per group ``by``, over rows that are ``fixed`` or still waiting.

    The share still unfixed after t days is the product, over the fix times up
    to t, of 1 - fixed then / still waiting just before. Each quantile is the
    smallest fix time that brings the share down to its level; null if none does.
    Rows are counted per group and day first; only those counts are ordered.
    """
    counts = bugs.groupBy(*by, F.col(days).alias("day")).agg(
        F.count("*").alias("bugs"), F.count_if(fixed).alias("fixed"))
    waiting = F.sum("bugs").over(Window.partitionBy(*by).orderBy(F.desc("day")))
    unfixed = F.when(F.col("fixed") == F.col("waiting"), F.lit(float("-inf"))).otherwise(
        F.log1p(-F.col("fixed") / F.col("waiting")))
    share = F.exp(F.sum("unfixed").over(Window.partitionBy(*by).orderBy("day")))
    shares = counts.withColumn("waiting", waiting).withColumn("unfixed", unfixed).withColumn("share", share)
    return shares.groupBy(*by).agg(
        F.sum("bugs").alias("bugs"), F.sum("fixed").alias("fixed_bugs"),
        *[F.min(F.when((F.col("fixed") > 0) & (F.col("share") <= level + 1e-9), F.col("day"))).alias(name)
          for name, level in SHARES.items()])
