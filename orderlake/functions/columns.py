"""Scalar column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so that it
stays inside whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal used to mask an email for unprivileged readers: the first character is kept
# and this fixed tail replaces the rest (``bob@example.com`` -> ``bXXX@XXXX.com``).
EMAIL_MASK_TAIL = "XXX@XXXX.com"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: str | _dt.datetime | _dt.date) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def strip_spaces(c: Column | str) -> Column:
    """Removes leading and trailing U+0020 only; tabs and other white space survive."""
    return F.trim(_col(c))


def rstrip_spaces(c: Column | str) -> Column:
    """Removes trailing U+0020 only, the comparison rule for stored status codes."""
    return F.rtrim(_col(c))


def is_cancelled(status: Column | str = "order_status") -> Column:
    """True when the status, without trailing spaces, is CANCELLED; NULL is not cancelled."""
    return F.coalesce(rstrip_spaces(status) == F.lit("CANCELLED"), F.lit(False))


def is_live(status: Column | str = "order_status") -> Column:
    """Every row that is not cancelled, a NULL status included (null-safe ``<>``)."""
    return ~is_cancelled(status)


def is_paid(status: Column | str = "payment_status") -> Column:
    """True when the payment status, without trailing spaces, is PAID."""
    return F.coalesce(rstrip_spaces(status) == F.lit("PAID"), F.lit(False))


def date_key(ts: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a timestamp or date."""
    c = _col(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def mask_email(email: Column | str) -> Column:
    """First character (one code point) followed by ``XXX@XXXX.com``; NULL stays NULL."""
    c = _col(email)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(c, 1, 1), F.lit(EMAIL_MASK_TAIL))
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL on a zero or NULL divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def random_below(n: int, seed: int, *cols: Column | str, salt: int = 0) -> Column:
    """Deterministic pseudo-random integer in ``[0, n)`` from hashing ``cols``.

    The value depends only on the row's columns, the seed and the salt, so a task that
    is re-run after an executor loss draws exactly the same numbers.
    """
    return F.pmod(F.xxhash64(*[_col(c) for c in cols], F.lit(seed), F.lit(salt)), F.lit(n).cast("long"))
