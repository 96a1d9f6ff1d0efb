"""The five dashboard measures and their evaluation at any grouping.

A fact row is *cancelled* when its order status, without trailing spaces, is
CANCELLED; every other row, a NULL status included, is *live*.

* total_revenue     sum of amount over live rows (all currencies and payment states)
* paid_revenue      the same over live rows whose payment status is PAID
* order_count       live rows
* cancelled_orders  cancelled rows
* cancellation_rate cancelled / (live + cancelled), NULL when there are no rows

Each measure is built from additive *parts* (sums and counts). That lets
:func:`evaluate_measures` aggregate the fact by the join keys first, then join the
much smaller partial result to the dimensions and finish the aggregation: the fact is
never shuffled whole across a dimension join, and a hot customer collapses to one row
per map task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.columns import is_cancelled, is_live, is_paid, rstrip_spaces, safe_ratio

REVENUE = T.DecimalType(20, 2)

Picks = Mapping[str, Sequence]


def _picked(column: str, values: Sequence) -> Column:
    """Whether a column holds one of the picked values, texts without trailing spaces."""
    texts = all(isinstance(v, str) for v in values)
    held = rstrip_spaces(column) if texts else F.col(column)
    return F.coalesce(held.isin(list(values)), F.lit(False))


@dataclass(frozen=True)
class Part:
    """A sum of amounts, or a count, over the fact rows that meet a condition.

    ``own`` names the columns of that condition. It replaces what a user picked on them.
    """

    rows: Callable[[], Column]
    own: tuple[str, ...] = ("order_status",)
    counts: bool = False

    def total(self, picks: Picks) -> Column:
        rows = self.rows()
        for column, values in picks.items():
            if column not in self.own:
                rows = rows & _picked(column, values)
        return F.count_if(rows) if self.counts else F.sum(F.when(rows, F.col("amount")))


PARTS = {
    "live_amount": Part(is_live),
    "paid_amount": Part(lambda: is_live() & is_paid(), own=("order_status", "payment_status")),
    "live_rows": Part(is_live, counts=True),
    "cancelled_rows": Part(is_cancelled, counts=True),
}


def _total(part: str) -> Column:
    return F.coalesce(F.col(part), F.lit(0)) if PARTS[part].counts else F.col(part)


MEASURES: dict[str, tuple[tuple[str, ...], Callable[[], Column]]] = {
    "total_revenue": (("live_amount",), lambda: _total("live_amount").cast(REVENUE)),
    "paid_revenue": (("paid_amount",), lambda: _total("paid_amount").cast(REVENUE)),
    "order_count": (("live_rows",), lambda: _total("live_rows").cast("long")),
    "cancelled_orders": (("cancelled_rows",), lambda: _total("cancelled_rows").cast("long")),
    "cancellation_rate": (
        ("live_rows", "cancelled_rows"),
        lambda: safe_ratio(_total("cancelled_rows"), _total("live_rows") + _total("cancelled_rows")),
    ),
}


@dataclass(frozen=True)
class Dimension:
    """A dimension reached from the fact through ``key``.

    ``columns`` are the attributes to bring in; ``how`` is the join type (``left``
    keeps facts without a match in a NULL group); ``bounded`` marks a dimension whose
    size is fixed by parameters and may be broadcast.
    """

    df: DataFrame
    key: str
    columns: tuple[str, ...]
    how: str = "left"
    bounded: bool = False

    def join_to(self, facts: DataFrame, picks: Picks) -> DataFrame:
        """``facts`` with the attributes, and only those of picked members if any are picked."""
        members, how = self.df.select(self.key, *self.columns), self.how
        for column in self.columns:
            if column in picks:
                members, how = members.where(_picked(column, picks[column])), "inner"
        return facts.join(F.broadcast(members) if self.bounded else members, self.key, how)


def _merge(part: str) -> Column:
    return F.sum(part).cast("long" if PARTS[part].counts else REVENUE)


def evaluate_measures(
    fact: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    dims: Sequence[Dimension] = (),
    picks: Picks | None = None,
) -> DataFrame:
    """Measures grouped by ``by``, which names fact or dimension columns.

    The fact is aggregated to one row per join key and grouping column, joined to the
    dimensions, and aggregated to ``by``. Beside dimensions that grow with the data, the
    bounded ones are joined first: a row per customer and month is far less than one per
    customer and day. Derived grouping values (a trimmed country, say) are computed on the
    dimension before it is passed in.

    ``picks`` maps columns to the values a dashboard user picked. Picks on dimensions
    decide which rows there are. Picks on fact columns narrow each measure, unless the
    measure has a condition of its own on that column, which replaces the pick.
    """
    by, picks = list(by), dict(picks or {})
    parts = sorted({p for m in measures for p in MEASURES[m][0]})
    finals = [MEASURES[m][1]().alias(m) for m in measures]
    on_members = {c for d in dims for c in d.columns}
    on_facts = {c: values for c, values in picks.items() if c not in on_members}
    growing = [d for d in dims if not d.bounded]
    if growing:
        for d in dims:
            if d.bounded:
                fact = d.join_to(fact, picks)
    last = growing or list(dims)
    later = {c for d in last for c in d.columns}
    keys = list(dict.fromkeys([d.key for d in last] + [c for c in by if c not in later]))
    totals = fact.groupBy(*keys).agg(*[PARTS[p].total(on_facts).alias(p) for p in parts])
    if last:
        for d in last:
            totals = d.join_to(totals, picks)
        totals = totals.groupBy(*by).agg(*[_merge(p).alias(p) for p in parts])
    return totals.select(*by, *finals)
