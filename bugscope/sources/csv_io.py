"""The bug table as headed CSV: the export format testers upload and download."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.schema import BUG_COLUMNS, BUG_SCHEMA, CSV_HEADERS, DATE_COLUMNS, RAW_BUG_SCHEMA
from bugscope.sources.bug_export import DATE_FORMAT, parse_date_strict

# Tokens read as a missing value, besides the empty field.
NULL_TOKENS = ["NA", "N/A", "null", "NULL", "NaN", "None"]

# A quoted empty field ("") is an empty string, an unquoted one is null. The
# reader maps the quoted form to this marker first, then back to "".
_EMPTY_MARK = "\u0001empty\u0001"

# Texts may hold line breaks, so a file can't be split when it is read: one task reads all of it.
ROWS_PER_FILE = 100_000

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',            # a quote inside a field is doubled
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "maxRecordsPerFile": str(ROWS_PER_FILE),
}


def write_bugs_csv(bugs: DataFrame, path: str) -> None:
    """Write the typed bug table as a folder of headed CSV files.

    Columns carry the export's header names, dates are ``yyyy-MM-dd``, nulls
    are empty fields, and fields with commas, quotes or line breaks are quoted.
    ``path`` must not exist yet.
    """
    out = bugs.select(*[F.col(c).alias(CSV_HEADERS[c]) for c in BUG_COLUMNS])
    out.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)


def read_bugs_csv(spark: SparkSession, path: str, null_tokens: Sequence[str] = ()) -> DataFrame:
    """Read headed bug CSV files by header name into the typed bug table.

    Everything is read as text first (so ``1.10.0`` stays a version), then
    numbers and dates are cast. A malformed number or date raises an error. An
    unquoted empty field is null; for files from elsewhere, pass ``NULL_TOKENS``
    to read words such as ``NA`` as null too.
    """
    texts = _read_texts(spark, path, null_tokens)
    cols = []
    for field in BUG_SCHEMA.fields:
        c = F.col(field.name)
        if field.name in DATE_COLUMNS:
            c = F.when(parse_date_strict(c).isNotNull() | c.isNull(), F.to_date(c, DATE_FORMAT)).otherwise(
                F.to_date(F.raise_error(F.concat(F.lit("not a date: "), c))))
        cols.append(c.cast(field.dataType).alias(field.name))
    return texts.select(*cols)


def read_bug_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export as it comes from a tracker: dates stay text and words such as ``NA`` are null.

    The result has the columns and types of the Parquet export. A malformed number raises an error.
    """
    texts = _read_texts(spark, path, NULL_TOKENS)
    return texts.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_BUG_SCHEMA.fields])


def _read_texts(spark: SparkSession, path: str, null_tokens: Sequence[str]) -> DataFrame:
    """All columns as text, found by their header names."""
    raw = (spark.read.option("header", "true").option("multiLine", "true")
           .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
           .option("emptyValue", _EMPTY_MARK)
           .option("inferSchema", "false").csv(path))
    cols = []
    for name in BUG_COLUMNS:
        c = F.col(f"`{CSV_HEADERS[name]}`")
        if null_tokens:
            c = F.when(~c.isin(*null_tokens), c)
        cols.append(F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c).alias(name))
    return raw.select(*cols)
