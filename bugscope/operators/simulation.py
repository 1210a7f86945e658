"""Simulate a bug export of the same size and with the same module profiles as a real one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugscope.operators.ordering import seeded_positions
from bugscope.schema import (APP_VERSION, BUG_COLUMNS, BUG_ID, DESCRIPTION, FIX_DAYS, MODULE, OCCURRENCES, RELEASE_DATE,
                             REPORT_DATE, SEVERITY, SEVERITY_WEIGHTS, STATUS, STATUSES)
from bugscope.workspace import cut_lineage

FIRST_NUMBER = 1000
REPORTING_DAYS = 90
MODULES_TO_BROADCAST = 100_000  # profiles of so many modules take about 10 MB
OCCURRENCE_RANGE = {"Low": (1, 5), "Medium": (3, 15), "High": (8, 40)}
# Tenths of days until a fix; bugs that aren't fixed have been open for longer.
FIX_TENTHS = {"Low": (10, 70), "Medium": (30, 140), "High": (70, 300)}
OPEN_TENTHS = {"Low": (70, 140), "Medium": (140, 280), "High": (300, 600)}


def _draw(seed: int, purpose: str, low: Column | int, high: Column | int) -> Column:
    """A whole number from ``low`` to ``high``, each as likely, that depends only on seed, purpose and row number."""
    share = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(purpose), "id"), 11) / F.lit(2.0 ** 53)
    low, high = (F.lit(x) if isinstance(x, int) else x for x in (low, high))
    return (low + F.floor(share * (high - low + 1))).cast("bigint")


def _by_severity(ranges: dict[str, tuple[int, int]], end: int) -> Column:
    """The lower (0) or upper (1) end of the row's severity."""
    return F.element_at(F.create_map(*[F.lit(x) for name, r in ranges.items() for x in (name, r[end])]), F.col(SEVERITY))


def _pick(values: list[str], drawn: Column, prefix: str) -> Column:
    """The value whose stretch of the module's rows holds the drawn one."""
    found, upto = F.lit(values[-1]), F.lit(0)
    ends = []
    for value in values[:-1]:
        upto = upto + F.col(f"{prefix}{value}")
        ends.append((value, upto))
    for value, end in reversed(ends):
        found = F.when(drawn <= end, F.lit(value)).otherwise(found)
    return found


def simulate_bug_export(bugs: DataFrame, releases: DataFrame, seed: int = 42) -> DataFrame:
    """As many simulated rows per release as ``bugs`` has for it.

    Source rows are those of a release in the calendar with a module, a
    description, a clean severity and a clean status. Each simulated row takes module and
    description from one source row drawn at random, severity and status from the
    shares of that module. Rows depend on the seed and the source only, not on how
    Spark divides the work. Without source rows the result is empty.
    """
    severities = list(SEVERITY_WEIGHTS)
    calendar = releases.select(APP_VERSION, F.col(RELEASE_DATE).cast("date").alias("calendar_date"))
    source = (bugs.where(F.col(MODULE).isNotNull() & F.col(DESCRIPTION).isNotNull()
                         & F.col(SEVERITY).isin(severities) & F.col(STATUS).isin(STATUSES))
              .join(calendar, APP_VERSION))
    counts = cut_lineage(source.groupBy(APP_VERSION, "calendar_date", MODULE, SEVERITY, STATUS)
                         .agg(F.count("*").alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    by_release = Window.orderBy("calendar_date", APP_VERSION)  # one row per release
    ends = (counts.groupBy(APP_VERSION, "calendar_date").agg(F.sum("n").alias("n"))
            .select(F.sum("n").over(by_release).alias("end"), APP_VERSION, F.col("calendar_date").alias(RELEASE_DATE)))
    ends = ends.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("ends"))
    profiles = counts.groupBy(MODULE).agg(
        F.sum("n").alias("module_rows"),
        *[F.sum(F.when(F.col(column) == v, F.col("n")).otherwise(0)).alias(f"{column}_{v}")
          for column, values in ((SEVERITY, severities), (STATUS, STATUSES)) for v in values])
    if profiles.count() <= MODULES_TO_BROADCAST:  # else the rows are shuffled by module
        profiles = F.broadcast(profiles)

    # Equal keys mean equal modules and descriptions, so their order doesn't matter.
    keyed = source.select(MODULE, DESCRIPTION, F.struct(
        DESCRIPTION, MODULE, BUG_ID, REPORT_DATE, OCCURRENCES, STATUS, SEVERITY, APP_VERSION).alias("key"))
    numbered = seeded_positions(keyed, "key", seed).select(F.col("position").alias("drawn"), MODULE, DESCRIPTION)

    rows = bugs.sparkSession.range(total).select(
        "id", _draw(seed, "bug", 1, total).alias("drawn")).join(numbered, "drawn").join(profiles, MODULE)
    rows = (rows.withColumn(SEVERITY, _pick(severities, _draw(seed, SEVERITY, 1, F.col("module_rows")), f"{SEVERITY}_"))
            .withColumn(STATUS, _pick(STATUSES, _draw(seed, STATUS, 1, F.col("module_rows")), f"{STATUS}_"))
            .crossJoin(F.broadcast(ends))
            .withColumn("release", F.element_at(F.filter("ends", lambda r: r["end"] > F.col("id")), 1)))
    fixed = F.col(STATUS) == "Fixed"
    tenths = _draw(seed, FIX_DAYS, *[F.when(fixed, _by_severity(FIX_TENTHS, end)).otherwise(
        _by_severity(OPEN_TENTHS, end)) for end in (0, 1)])
    return rows.select(
        F.concat(F.lit("BUG-"), F.col("id") + FIRST_NUMBER).alias(BUG_ID),
        F.col(f"release.{APP_VERSION}").alias(APP_VERSION), MODULE, DESCRIPTION, SEVERITY, STATUS,
        _draw(seed, OCCURRENCES, _by_severity(OCCURRENCE_RANGE, 0), _by_severity(OCCURRENCE_RANGE, 1)).alias(OCCURRENCES),
        (tenths / 10).alias(FIX_DAYS), F.col(f"release.{RELEASE_DATE}").alias(RELEASE_DATE),
        F.date_add(f"release.{RELEASE_DATE}", _draw(seed, REPORT_DATE, 0, REPORTING_DAYS).cast("int")).alias(REPORT_DATE),
    ).select(*BUG_COLUMNS)
