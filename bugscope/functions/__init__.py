"""Column expressions shared by the operators; all run inside the JVM."""

from bugscope.functions.scalar import (
    coverage_tier,
    minmax_norm,
    percent_text,
    risk_level,
    round_half_even,
    safe_ratio,
    severity_weight,
)

__all__ = ["coverage_tier", "minmax_norm", "percent_text", "risk_level", "round_half_even",
           "safe_ratio", "severity_weight"]
