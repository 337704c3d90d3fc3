"""Column expressions shared by the feature jobs.

Everything here builds native Spark expressions, so the work stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from duesight.functions.expressions import (
    binarize, clip_unit, days_between, duration_value, exact_flag,
    funnel_flags, log_amount, null_tokens, safe_ratio, strip_ws,
)

__all__ = [
    "binarize", "clip_unit", "days_between", "duration_value", "exact_flag",
    "funnel_flags", "log_amount", "null_tokens", "safe_ratio", "strip_ws",
]
