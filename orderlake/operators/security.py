"""Row policy, email masking and column denial on the customer dimension.

A Spark view shapes data but does not authenticate: callers pass the role, and the
storage permissions on the files underneath must keep other readers out. Only the
customer dimension is filtered; fact tables stay unfiltered, so fact-only totals still
include every country while joins to the secured dimension drop hidden customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import mask_email, rstrip_spaces
from orderlake.operators.maintenance import union_all

# Countries a non-owner may see.
DEFAULT_ALLOWED_COUNTRIES = ("AE",)

ROLES = ("owner", "analyst", "reporting")


def country_predicate(
    country: Column | str = "country",
    is_owner: bool = False,
    allowed: Sequence[str] = DEFAULT_ALLOWED_COUNTRIES,
) -> Column:
    """True when the caller is an owner or the country is allowed.

    Countries compare without trailing spaces and ignoring letter case; a NULL country
    is hidden from non-owners.
    """
    if is_owner:
        return F.lit(True)
    c = F.col(country) if isinstance(country, str) else country
    wanted = [a.upper() for a in allowed]
    return F.coalesce(F.upper(rstrip_spaces(c)).isin(wanted), F.lit(False))


def apply_row_policy(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)


def mask_columns(df: DataFrame, columns: Sequence[str] = ("email",)) -> DataFrame:
    """Replaces each given column by its masked form (first character + fixed tail)."""
    return df.select(*[mask_email(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def deny_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Withholds columns entirely (absent, not masked)."""
    return df.drop(*columns)


def customer_view(dim: DataFrame, role: str, allowed: Sequence[str] = DEFAULT_ALLOWED_COUNTRIES) -> DataFrame:
    """The customer dimension as ``role`` sees it.

    * owner: every row, raw email
    * analyst: allowed countries only, masked email
    * reporting: the analyst's rows without the email column
    """
    if role == "owner":
        return dim
    visible = apply_row_policy(dim, country_predicate("country", False, allowed))
    if role == "analyst":
        return mask_columns(visible, ["email"])
    if role == "reporting":
        return deny_columns(visible, ["email"])
    raise ValueError(f"unknown role {role!r}; expected one of {ROLES}")


EMAIL_SHOWN = {"owner": "raw", "analyst": "masked", "reporting": "none"}


def publish_role_views(dim: DataFrame, prefix: str = "dim_customer") -> dict[str, DataFrame]:
    """Registers one named view per role (``<prefix>_<role>``) and returns them."""
    views = {}
    for role in ROLES:
        view = customer_view(dim, role)
        view.createOrReplaceTempView(f"{prefix}_{role}")
        views[role] = view
    return views


def role_visibility(views: dict[str, DataFrame]) -> DataFrame:
    """Rows each role's view returns and how it shows the email."""
    return union_all(
        *[
            view.agg(F.count(F.lit(1)).alias("customer_rows")).select(
                F.lit(role).alias("role"),
                F.col("customer_rows").cast("long"),
                F.lit(EMAIL_SHOWN[role]).alias("email_shown"),
            )
            for role, view in views.items()
        ]
    )
