"""Column expressions shared across layers (all built-in, JVM-side expressions)."""

from orderlake.functions.columns import (
    date_key,
    is_cancelled,
    is_live,
    is_paid,
    mask_email,
    random_below,
    rstrip_spaces,
    safe_ratio,
    strip_spaces,
    ts_lit,
)

__all__ = [
    "date_key",
    "is_cancelled",
    "is_live",
    "is_paid",
    "mask_email",
    "random_below",
    "rstrip_spaces",
    "safe_ratio",
    "strip_spaces",
    "ts_lit",
]
