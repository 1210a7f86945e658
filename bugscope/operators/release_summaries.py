"""Mergeable summaries of releases, which answer for any run of releases.

A summary holds a release's number of bug rows, a HyperLogLog sketch of its bug
ids and a KLL sketch of its occurrences. Their size doesn't depend on the number of
rows, and sketches of several releases merge into the sketch of all their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugscope.schema import APP_VERSION, BUG_ID, OCCURRENCES, RELEASE_DATE

DISTINCT_BITS = 14     # 2^14 registers: a standard error of 0.8%
QUANTILE_SIZE = 2_000  # a rank error below 0.2%
QUANTILE = 0.7


def release_summaries(bugs: DataFrame, releases: DataFrame) -> DataFrame:
    """One summary per release of the calendar, ordered by ``place`` (release date, then version text)."""
    found = bugs.groupBy(APP_VERSION).agg(
        F.count("*").alias("bug_rows"), F.hll_sketch_agg(BUG_ID, F.lit(DISTINCT_BITS)).alias("ids"),
        F.kll_sketch_agg_bigint(OCCURRENCES, F.lit(QUANTILE_SIZE)).alias("occurrences"))
    order = Window.orderBy(RELEASE_DATE, APP_VERSION)  # of the calendar, a small table
    calendar = releases.select(APP_VERSION, F.row_number().over(order).alias("place"))
    return calendar.join(found, APP_VERSION, "left").withColumn("bug_rows", F.coalesce("bug_rows", F.lit(0)))


def range_estimates(summaries: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Rows, distinct bugs and a quantile of occurrences for every run of consecutive releases."""
    last = summaries.select(F.col(APP_VERSION).alias("last_version"), F.col("place").alias("last"))
    first = summaries.select(F.col(APP_VERSION).alias("first_version"), F.col("place").alias("first"))
    runs = first.join(last, F.col("first") <= F.col("last"))
    merged = runs.join(summaries, F.col("place").between(F.col("first"), F.col("last"))).groupBy(
        "first_version", "last_version").agg(
        F.sum("bug_rows").alias("bug_rows"), F.hll_union_agg("ids").alias("ids"),
        F.kll_merge_agg_bigint("occurrences").alias("occurrences"))
    value = F.when(F.kll_sketch_get_n_bigint("occurrences") > 0,
                   F.kll_sketch_get_quantile_bigint("occurrences", F.lit(quantile)))
    return merged.select("first_version", "last_version", "bug_rows",
                         F.coalesce(F.hll_sketch_estimate("ids"), F.lit(0)).alias("distinct_bugs_est"),
                         value.alias("occurrences_p70_est"))
