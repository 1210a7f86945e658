"""One current row per bug id, and a report of repeated ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bugscope.schema import (BUG_COLUMNS, BUG_ID, DESCRIPTION, FIX_DAYS, OCCURRENCES,
                             REPORT_DATE, STATUS)

# Which copy of a bug wins: latest report, then most occurrences, then longest
# fix time, then greatest status text. Struct ordering puts nulls lowest.
CURRENT_ORDER = [REPORT_DATE, OCCURRENCES, FIX_DAYS, STATUS]


def current_bugs(bugs: DataFrame, description: bool = True) -> DataFrame:
    """Collapse repeats and re-reports to the current row of each bug id.

    One aggregation on ``bug_id`` keeps the maximum of a struct that starts with
    the ordering columns and carries the rest of the row. Spark sorts for it,
    as it can't hash-aggregate structs. Without ``description``, the long texts
    are neither read nor moved. Copies tied on the ordering columns are settled
    by the other columns in table order, the description last (nulls lowest), so
    the choice is the same either way. Rows with a null id are dropped.

    The aggregate is partial on each map task, so many copies of one id (a
    hot id may hold a large share of the rows) collapse before the shuffle;
    the result is hash-partitioned on ``bug_id`` for later per-bug steps.
    """
    rest = [c for c in BUG_COLUMNS if c not in (*CURRENT_ORDER, BUG_ID, DESCRIPTION)]
    if description:
        rest.append(DESCRIPTION)
    best = F.max(F.struct(*[F.col(c) for c in CURRENT_ORDER + rest])).alias("best")
    return (bugs.where(F.col(BUG_ID).isNotNull())
            .groupBy(BUG_ID).agg(best)
            .select(BUG_ID, *[F.col(f"best.{c}").alias(c) for c in BUG_COLUMNS if c in CURRENT_ORDER + rest]))


def with_descriptions(chosen: DataFrame, bugs: DataFrame) -> DataFrame:
    """Add the current description to a few chosen current bugs.

    Only rows of the chosen ids, which must be few enough to be sent to every
    task, have their descriptions moved.
    """
    rows = bugs.join(F.broadcast(chosen.select(BUG_ID)), BUG_ID, "left_semi")
    return chosen.join(current_bugs(rows).select(BUG_ID, DESCRIPTION), BUG_ID)


def row_fingerprint(df: DataFrame) -> tuple[Column, Column, Column]:
    """Independent hashes of a whole row, 128 bits together.

    Values are normalised the way grouping compares them: every NaN is one
    value and -0.0 equals 0.0. A null bitmap is hashed along with the values,
    so a null never looks like a shifted value.
    """
    vals = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
        vals.append(c)
    nulls = F.concat(*[F.when(F.col(f.name).isNull(), "1").otherwise("0") for f in df.schema.fields])
    return F.xxhash64(nulls, *vals), F.hash(nulls, *vals), F.hash(F.lit(7), nulls, *vals)


def duplicate_bug_ids(raw: DataFrame) -> DataFrame:
    """Bug ids on two or more rows, with the number of distinct full rows.

    Rows are compared through a 128-bit fingerprint (nulls equal, NaN equal
    to NaN), so the shuffle carries (id, fingerprint) pairs instead of whole
    rows with their long descriptions. Both aggregations are partial on each
    map task, so copies of a hot id collapse before the shuffle.
    """
    hashes = [h.alias(f"__h{i}") for i, h in enumerate(row_fingerprint(raw))]
    return (raw.where(F.col(BUG_ID).isNotNull())
            .select(BUG_ID, *hashes)
            .groupBy(BUG_ID, "__h0", "__h1", "__h2").agg(F.count(F.lit(1)).alias("copies"))
            .groupBy(BUG_ID).agg(F.sum("copies").alias("row_count"),
                                 F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("row_count") >= 2)
            .select(BUG_ID, "row_count", "distinct_rows",
                    (F.col("distinct_rows") > 1).alias("conflicting")))
