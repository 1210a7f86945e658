"""Scalar column functions used by risk, quality and report operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bugscope.schema import SEVERITY_WEIGHTS


def severity_weight(col: Column | str) -> Column:
    """Low 1, Medium 2, High 3; any other value (case counts) is null."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for name, weight in SEVERITY_WEIGHTS.items():
        out = (F.when(c == name, F.lit(weight)) if out is None
               else out.when(c == name, F.lit(weight)))
    return out


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals.

    Scales, rounds to the nearest integer with ties to even, and scales back,
    which is how NumPy rounds doubles.
    """
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """True division that gives null for a zero or null divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def minmax_norm(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``, 0 when the range is empty; null stays null."""
    rng = hi - lo
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(rng > 0, (x - lo) / rng) \
        .otherwise(F.lit(0.0))


def risk_level(score: Column, low_max: float = 33.0, medium_max: float = 66.0) -> Column:
    """Right-closed bins of a 0..100 score: Low up to 33, Medium up to 66, else High.

    The bins mirror ``(-1, 33], (33, 66], (66, 101]``; anything outside them,
    null included, has no level.
    """
    return (F.when((score > -1) & (score <= low_max), F.lit("Low"))
            .when((score > low_max) & (score <= medium_max), F.lit("Medium"))
            .when((score > medium_max) & (score <= 101), F.lit("High")))


# Recommended test coverage by risk tier, highest tier first.
COVERAGE_TIERS = [
    (66.0, "≥90% + automated regression"),
    (33.0, "≥75% + smoke tests"),
]
COVERAGE_DEFAULT = "≥60% + exploratory"


def coverage_tier(score: Column) -> Column:
    """Coverage advice: score ≥ 66, ≥ 33, or anything else (null included)."""
    out = None
    for bound, text in COVERAGE_TIERS:
        out = (F.when(score >= bound, F.lit(text)) if out is None
               else out.when(score >= bound, F.lit(text)))
    return out.otherwise(F.lit(COVERAGE_DEFAULT))


def percent_text(rate: Column, digits: int = 1) -> Column:
    """A rate as percent text: ``rate × 100`` rounded half to even, then '%'."""
    pct = round_half_even(rate * F.lit(100.0), digits)
    return F.when(pct.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat(F.format_string(f"%.{digits}f", pct), F.lit("%")))
