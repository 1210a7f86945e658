"""Typing the bug export: strict date parsing with a quarantine of bad rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugscope.schema import BUG_COLUMNS, DATE_COLUMNS, FIX_DAYS

DATE_FORMAT = "yyyy-MM-dd"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date_strict(text: Column) -> Column:
    """A ``yyyy-MM-dd`` calendar date, or null when the text is anything else."""
    return F.when(text.rlike(_DATE_SHAPE), F.try_to_date(text, DATE_FORMAT))


def date_ok(text: Column) -> Column:
    """True when the raw date is null or a valid ``yyyy-MM-dd`` date."""
    return text.isNull() | parse_date_strict(text).isNotNull()


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


class LoadedBugs(NamedTuple):
    bugs: DataFrame
    quarantine: DataFrame


def bad_date_columns(df: DataFrame) -> Column:
    """Names of all date columns that do not parse, comma-separated; null if none."""
    return F.nullif(F.concat_ws(",", *[F.when(~date_ok(df[c]), F.lit(c)) for c in DATE_COLUMNS]), F.lit(""))


def type_bug_rows(raw: DataFrame) -> DataFrame:
    """Rows whose dates parse, with typed dates and NaN fix times as null."""
    ok = None
    for c in DATE_COLUMNS:
        ok = date_ok(F.col(c)) if ok is None else ok & date_ok(F.col(c))
    return raw.where(ok).select(
        *[
            parse_date_strict(F.col(c)).alias(c) if c in DATE_COLUMNS
            else nan_to_null(F.col(c)).alias(c) if c == FIX_DAYS
            else F.col(c)
            for c in BUG_COLUMNS
        ]
    )


def quarantine_bug_rows(raw: DataFrame) -> DataFrame:
    """Rows with a date that does not parse: raw values plus the failing columns."""
    failing = bad_date_columns(raw)
    return raw.select(*BUG_COLUMNS, failing.alias("failed_columns")) \
        .where(F.col("failed_columns").isNotNull())


def load_bug_table(raw: DataFrame) -> LoadedBugs:
    """Split the raw export into the typed bug table and its quarantine.

    Every input row lands in exactly one of the two. Text columns pass
    through untouched; both dates become ``DATE``.
    """
    return LoadedBugs(type_bug_rows(raw), quarantine_bug_rows(raw))


PROBLEM = "load_problem"
_RAW_SUFFIX = "__raw"


def tag_bug_rows(raw: DataFrame) -> DataFrame:
    """Every raw row once, typed, with its raw dates and ``load_problem``
    (the date columns that do not parse, null when the row is clean).

    Writing this one table partitioned by ``load_problem`` stores the typed
    table and the quarantine in a single pass over the export.
    """
    problem = bad_date_columns(raw)
    fix = F.col(FIX_DAYS)
    return raw.select(
        *[parse_date_strict(F.col(c)).alias(c) if c in DATE_COLUMNS
          else F.when(problem.isNull(), nan_to_null(fix)).otherwise(fix).alias(c) if c == FIX_DAYS
          else F.col(c)
          for c in BUG_COLUMNS],
        *[F.col(c).alias(c + _RAW_SUFFIX) for c in DATE_COLUMNS],
        problem.alias(PROBLEM))


def split_tagged(tagged: DataFrame) -> LoadedBugs:
    """The typed table and the quarantine from a stored ``tag_bug_rows`` table;
    filtering on the partition column reads only the matching folders."""
    bugs = tagged.where(F.col(PROBLEM).isNull()).select(*BUG_COLUMNS)
    quarantine = tagged.where(F.col(PROBLEM).isNotNull()).select(
        *[F.col(c + _RAW_SUFFIX).alias(c) if c in DATE_COLUMNS else F.col(c) for c in BUG_COLUMNS],
        F.col(PROBLEM).alias("failed_columns"))
    return LoadedBugs(bugs, quarantine)
