"""How bugs moved through their states, and how the backlog grew and shrank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugscope.operators.current import current_bugs, row_fingerprint
from bugscope.schema import BUG_ID, FIX_DAYS, MODULE, OCCURRENCES, REPORT_DATE, STATUS

UNFIXED = ["Open", "Reopened"]
STATE_ORDER = [REPORT_DATE, OCCURRENCES, FIX_DAYS, STATUS]


def bug_state_history(bugs: DataFrame) -> DataFrame:
    """States of every bug with several rows, in time order, and how often a fix did not hold.

    Exact repeats of a row give one state. They collapse before the shuffle, by
    a fingerprint in place of the long description.
    """
    hashes = [h.alias(f"h{i}") for i, h in enumerate(row_fingerprint(bugs))]
    known = bugs.where(F.col(BUG_ID).isNotNull() & F.col(STATUS).isNotNull())
    distinct = (known.select(BUG_ID, *STATE_ORDER, *hashes)
                .groupBy(BUG_ID, *STATE_ORDER, "h0", "h1", "h2").agg(F.count("*").alias("copies")))
    states = distinct.groupBy(BUG_ID).agg(
        F.sum("copies").alias("copies"),
        F.transform(F.sort_array(F.collect_list(F.struct(*STATE_ORDER))), lambda s: s[STATUS]).alias("states"))
    reopened = F.filter("states", lambda state, i: (i > 0) & state.isin(UNFIXED)
                        & (F.get("states", i - 1) == "Fixed"))
    return states.where("copies >= 2").select(
        BUG_ID, "states", F.size(reopened).cast("bigint").alias("reopen_cycles"))


def backlog_burndown(bugs: DataFrame) -> DataFrame:
    """Per module and day with changes: bugs opened, closed, and open at the end of the day.

    A fixed bug closes after its fix time, rounded up to whole days. Fixed bugs
    without a usable fix time are left out, as are bugs without a module or date.
    """
    modules = bugs.where(F.col(BUG_ID).isNotNull()).groupBy(BUG_ID).agg(F.min(MODULE).alias("bug_module"))
    dated = (current_bugs(bugs, description=False).join(modules, BUG_ID)
             .where(F.col("bug_module").isNotNull() & F.col(REPORT_DATE).isNotNull()
                    & (F.col(STATUS).isin(UNFIXED) | ((F.col(STATUS) == "Fixed") & (F.col(FIX_DAYS) >= 0)))))
    closed_on = F.when(F.col(STATUS) == "Fixed", F.date_add(REPORT_DATE, F.ceil(FIX_DAYS).cast("int")))
    changes = dated.select(F.col("bug_module").alias(MODULE), F.inline(F.array(
        F.struct(F.col(REPORT_DATE).alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(closed_on.alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))))).where("day is not null")
    daily = changes.groupBy(MODULE, "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy(MODULE).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(MODULE, "day", "opened", "closed",
                        F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("backlog"))
