"""Reference SQL for the jobs in ``orderlake.plans``, written for DuckDB.

Each constant states, in plain SQL over the landed tables (registered as views under
their own names), what one job must return. The tests run both and compare the rows.
Jobs whose result is open (random samples, approximate sketches, generated data) have
no entry. The constants share the Silver and fact definitions below.
"""

from __future__ import annotations

from pyspark.sql import types as T

from orderlake.sources.schemas import (
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    NOT_NULL_COLUMNS,
    PRIMARY_KEYS,
    SOURCE_SCHEMAS,
)

SEED = "TIMESTAMP '1900-01-01 00:00:00'"
REFRESH_AS_OF = "TIMESTAMP '2026-07-01 00:00:00'"
LOOKBACK_START = "TIMESTAMP '2026-06-30 00:00:00'"
EARLIER_UNTIL = "TIMESTAMP '2026-06-29 00:00:00'"

_ORDERINGS = {
    "customers": ("customer_id", "updated_at, full_name, email, country, segment, created_at"),
    "products": ("product_id", "updated_at, product_name, category, unit_price, created_at"),
    "orders": ("order_id", "updated_at, customer_id, order_date, status, created_at"),
    "payments": (
        "order_id",
        "updated_at, payment_id, amount, currency, payment_status, payment_date, created_at",
    ),
}


def _newest(entity: str, source: str) -> str:
    key, columns = _ORDERINGS[entity]
    order = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in columns.split(","))
    return (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
        f"FROM {source}) WHERE rn = 1)"
    )


def _stamped(table: str, until: str | None) -> str:
    return table if until is None else f"(SELECT * FROM {table} WHERE updated_at <= {until})"


def silver_ctes(prefix: str = "", until: str | None = None) -> str:
    """Silver tables (``<prefix>s_*``) and the fact (``<prefix>fact``) over the Bronze
    rows stamped at or before ``until`` (all rows when ``None``)."""
    p = prefix
    return f"""
{p}s_customers AS (
  SELECT customer_id, trim(full_name, ' ') AS full_name, lower(trim(email, ' ')) AS email,
         upper(country) AS country, segment, updated_at
  FROM {_newest("customers", _stamped("bronze_customers", until))}),
{p}s_products AS (
  SELECT product_id, trim(product_name, ' ') AS product_name, category, unit_price
  FROM {_newest("products", _stamped("bronze_products", until))}),
{p}s_orders AS (
  SELECT order_id, customer_id, order_date, upper(status) AS status, updated_at
  FROM {_newest("orders", _stamped("bronze_orders", until))}),
{p}s_payments AS (
  SELECT payment_id, order_id, amount, currency, upper(payment_status) AS payment_status,
         payment_date, updated_at
  FROM {_newest("payments", _stamped("bronze_payments", until))}),
{p}s_items AS (
  SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price
  FROM {_stamped("bronze_order_items", until)}),
{p}fact AS (
  SELECT o.order_id, o.customer_id,
         CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_key,
         p.amount, p.currency, o.status AS order_status, p.payment_status,
         o.updated_at AS order_updated_at, p.updated_at AS payment_updated_at,
         coalesce(rtrim(o.status, ' ') = 'CANCELLED', false) AS cancelled,
         NOT coalesce(rtrim(o.status, ' ') = 'CANCELLED', false) AS live,
         coalesce(rtrim(p.payment_status, ' ') = 'PAID', false) AS paid
  FROM {p}s_orders o LEFT JOIN {p}s_payments p ON o.order_id = p.order_id),
{p}dim_customer AS (SELECT customer_id, full_name, email, country, segment FROM {p}s_customers)"""


DIM_DATE = """
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         monthname(d) AS month_name, CAST(day(d) AS INTEGER) AS day, dayname(d) AS day_of_week,
         CAST(quarter(d) AS INTEGER) AS quarter
  FROM (SELECT CAST(DATE '2025-01-01' + CAST(range AS INTEGER) AS DATE) AS d FROM range(730)))"""

FACT_COLUMNS = "order_id, customer_id, date_key, amount, currency, order_status, payment_status"
MASKED = "CASE WHEN email IS NULL THEN NULL ELSE concat(substring(email, 1, 1), 'XXX@XXXX.com') END"
VISIBLE = "coalesce(upper(rtrim(country, ' ')) = 'AE', false)"


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


BASE = silver_ctes()
BASE_DATES = silver_ctes() + "," + DIM_DATE

STAGED = f"""
staged AS (
  SELECT {FACT_COLUMNS} FROM fact
  WHERE order_updated_at >= {LOOKBACK_START} OR payment_updated_at >= {LOOKBACK_START})"""

MERGED = f"""
target AS (SELECT {FACT_COLUMNS} FROM t_fact),
merged AS (
  SELECT coalesce(t.order_id, s.order_id) AS order_id,
         CASE WHEN t.order_id IS NOT NULL THEN t.customer_id ELSE s.customer_id END AS customer_id,
         CASE WHEN t.order_id IS NOT NULL THEN t.date_key ELSE s.date_key END AS date_key,
         CASE WHEN s.order_id IS NOT NULL THEN s.amount ELSE t.amount END AS amount,
         CASE WHEN t.order_id IS NOT NULL THEN t.currency ELSE s.currency END AS currency,
         CASE WHEN s.order_id IS NOT NULL THEN s.order_status ELSE t.order_status END AS order_status,
         CASE WHEN s.order_id IS NOT NULL THEN s.payment_status ELSE t.payment_status END AS payment_status
  FROM target t FULL OUTER JOIN staged s ON t.order_id = s.order_id)"""

MERGE_BASE = _with(BASE, silver_ctes("t_", EARLIER_UNTIL), STAGED, MERGED)


def _constraint_violations() -> str:
    parts = []
    for table, column in NOT_NULL_COLUMNS:
        parts.append(
            f"SELECT '{table}' AS table_name, 'not_null' AS rule, '{column}' AS column_name, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS violations FROM s_{_short(table)}"
        )
    for table, column, limit in LENGTH_LIMITS:
        parts.append(
            f"SELECT '{table}', 'length', '{column}', count(*) FILTER (WHERE length({column}) > {limit}) "
            f"FROM s_{_short(table)}"
        )
    for table, key in PRIMARY_KEYS.items():
        parts.append(
            f"SELECT '{table}', 'primary_key', '{key}', count(*) FROM "
            f"(SELECT {key} FROM s_{_short(table)} GROUP BY {key} HAVING count(*) > 1)"
        )
    for child, column, parent, parent_key in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}', 'foreign_key', '{column}', count(*) FROM s_{_short(child)} c "
            f"WHERE c.{column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM s_{_short(parent)} p WHERE p.{parent_key} = c.{column})"
        )
    return _with(BASE) + "\n" + "\nUNION ALL\n".join(parts)


def _quarantine() -> str:
    """The rows of each Silver table that break a rule, with all broken rules."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        rules = {f"not_null:{c}": f"t.{c} IS NULL" for t, c in NOT_NULL_COLUMNS if t == table}
        rules |= {f"length:{c}": f"length(t.{c}) > {limit}" for t, c, limit in LENGTH_LIMITS if t == table}
        rules[f"primary_key:{key}"] = (
            f"t.{key} IN (SELECT {key} FROM s_{_short(table)} GROUP BY {key} HAVING count(*) > 1)"
        )
        for child, column, parent, parent_key in FOREIGN_KEYS:
            if child == table:
                rules[f"foreign_key:{column}"] = (
                    f"t.{column} IS NOT NULL AND t.{column} NOT IN (SELECT {parent_key} FROM s_{_short(parent)})"
                )
        reasons = ", ".join(f"CASE WHEN {condition} THEN '{name}' END" for name, condition in rules.items())
        texts = [
            f"coalesce({f.name}, '')"
            for f in SOURCE_SCHEMAS[table].fields
            if isinstance(f.dataType, T.StringType)
        ]
        parts.append(
            f"SELECT '{table}' AS table_name, t.{key} AS row_id, "
            f"list_sort(list_filter([{reasons}], lambda x: x IS NOT NULL)) AS reasons, "
            f"{' || chr(124) || '.join(texts) or chr(39) * 2} AS row_text FROM s_{_short(table)} t"
        )
    return _with(BASE) + "\nSELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE len(reasons) > 0"


def _short(table: str) -> str:
    return "items" if table == "order_items" else table


def _orphans() -> str:
    parts = [
        f"SELECT '{child}' AS child_table, '{column}' AS column_name, c.{column} AS missing_id, "
        f"count(*) AS rows FROM s_{_short(child)} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM s_{_short(parent)} p WHERE p.{parent_key} = c.{column}) GROUP BY c.{column}"
        for child, column, parent, parent_key in FOREIGN_KEYS
    ]
    return _with(BASE) + "\n" + "\nUNION ALL\n".join(parts)


def _daily_replay() -> str:
    newest_orders = _ORDERINGS["orders"][1]
    newest_payments = _ORDERINGS["payments"][1]
    o_order = ", ".join(f"b.{c.strip()} DESC NULLS LAST" for c in newest_orders.split(","))
    p_order = ", ".join(f"b.{c.strip()} DESC NULLS LAST" for c in newest_payments.split(","))
    return _with(
        silver_ctes("f_", REFRESH_AS_OF),
        silver_ctes("i_", "TIMESTAMP '2026-06-01 00:00:00'"),
        f"""
first_rows AS (
  SELECT order_id, min(updated_at) AS t0 FROM bronze_orders
  WHERE updated_at <= {REFRESH_AS_OF} GROUP BY order_id),
new_orders AS (
  SELECT order_id,
         CASE WHEN t0 = CAST(date_trunc('day', t0) AS TIMESTAMP) THEN t0
              ELSE CAST(date_trunc('day', t0) AS TIMESTAMP) + INTERVAL 1 DAY END AS d_first
  FROM first_rows WHERE order_id NOT IN (SELECT order_id FROM i_fact)),
o_at AS (
  SELECT * FROM (SELECT b.*, row_number() OVER (PARTITION BY b.order_id ORDER BY {o_order}) AS rn
                 FROM bronze_orders b JOIN new_orders n ON b.order_id = n.order_id
                 WHERE b.updated_at <= n.d_first) WHERE rn = 1),
p_at AS (
  SELECT * FROM (SELECT b.*, row_number() OVER (PARTITION BY b.order_id ORDER BY {p_order}) AS rn
                 FROM bronze_payments b JOIN new_orders n ON b.order_id = n.order_id
                 WHERE b.updated_at <= n.d_first) WHERE rn = 1),
inserted AS (
  SELECT o.order_id, o.customer_id,
         CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_key,
         p.currency
  FROM o_at o LEFT JOIN p_at p ON o.order_id = p.order_id)""",
    ) + """
SELECT f.order_id,
       CASE WHEN i.order_id IS NOT NULL THEN i.customer_id ELSE n.customer_id END AS customer_id,
       CASE WHEN i.order_id IS NOT NULL THEN i.date_key ELSE n.date_key END AS date_key,
       f.amount,
       CASE WHEN i.order_id IS NOT NULL THEN i.currency ELSE n.currency END AS currency,
       f.order_status, f.payment_status
FROM f_fact f LEFT JOIN i_fact i ON f.order_id = i.order_id LEFT JOIN inserted n ON f.order_id = n.order_id"""


def _duck_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    names = {
        T.LongType: "BIGINT",
        T.IntegerType: "INTEGER",
        T.StringType: "VARCHAR",
        T.TimestampNTZType: "TIMESTAMP",
        T.TimestampType: "TIMESTAMP",
        T.BooleanType: "BOOLEAN",
    }
    return names[type(dtype)]


def _schema_validation() -> str:
    declared = ",\n  ".join(
        f"('bronze_{entity}', '{f.name}', '{_duck_type(f.dataType)}')"
        for entity, schema in SOURCE_SCHEMAS.items()
        for f in schema.fields
    )
    return f"""WITH declared(table_name, column_name, data_type) AS (VALUES
  {declared}),
actual AS (SELECT table_name, column_name, data_type FROM information_schema.columns)
SELECT d.table_name,
  coalesce(list_sort(list(d.column_name) FILTER (WHERE a.column_name IS NULL)), CAST([] AS VARCHAR[])) AS missing,
  coalesce(list_sort(list(d.column_name) FILTER (WHERE a.column_name IS NOT NULL AND a.data_type <> d.data_type)),
           CAST([] AS VARCHAR[])) AS mistyped,
  count(*) FILTER (WHERE a.column_name IS NULL OR a.data_type <> d.data_type) = 0 AS ok
FROM declared d LEFT JOIN actual a ON a.table_name = d.table_name AND a.column_name = d.column_name
GROUP BY d.table_name"""


CHANGE_ROUND_TRIP = f"""WITH c AS {_newest("customers", "bronze_customers")},
o AS {_newest("orders", "bronze_orders")},
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC NULLS LAST,
    order_id DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, payment_status DESC NULLS LAST) AS rn
  FROM bronze_payments) WHERE rn = 1),
added AS (SELECT unnest(range(1, 1 + least(25, (SELECT count(*) FROM c)))) AS n),
all_orders AS (
  SELECT order_id, upper(rtrim(status, ' ')) IN ('PLACED', 'CONFIRMED') AS open, false AS is_new FROM o
  UNION ALL SELECT (SELECT max(order_id) FROM o) + n, true, true FROM added),
cancelled AS (SELECT order_id FROM all_orders WHERE open ORDER BY order_id LIMIT 5),
pending AS (
  SELECT payment_id, false AS is_new FROM p WHERE upper(rtrim(payment_status, ' ')) = 'PENDING'
  UNION ALL SELECT (SELECT max(payment_id) FROM p) + n, true FROM added),
settled AS (SELECT *, row_number() OVER (ORDER BY payment_id) AS place FROM pending)
SELECT * FROM (
  SELECT 'customers' AS object_name, customer_id AS row_id,
         CASE WHEN segment = 'Business' THEN 'Leisure' ELSE 'Business' END AS state
  FROM c ORDER BY customer_id LIMIT 10)
UNION ALL SELECT 'orders', order_id, CASE WHEN order_id IN (FROM cancelled) THEN 'CANCELLED' ELSE 'PLACED' END
FROM all_orders WHERE is_new OR order_id IN (FROM cancelled)
UNION ALL SELECT 'payments', payment_id,
       CASE WHEN place <= 15 THEN 'PAID' WHEN place <= 18 THEN 'FAILED' ELSE 'PENDING' END
FROM settled WHERE is_new OR place <= 18"""

REFERENCE_SQL: dict[str, str] = {
    "change_round_trip": CHANGE_ROUND_TRIP,
    # -- Silver and star -----------------------------------------------------------------
    "silver_customers": _with(BASE) + " SELECT * FROM s_customers",
    "silver_products": _with(BASE) + " SELECT * FROM s_products",
    "silver_orders": _with(BASE) + " SELECT * FROM s_orders",
    "silver_payments": _with(BASE) + " SELECT * FROM s_payments",
    "silver_order_items": _with(BASE) + " SELECT * FROM s_items",
    "dim_customer": _with(BASE) + " SELECT * FROM dim_customer",
    "dim_product": _with(BASE) + " SELECT * FROM s_products",
    "fact_sales": _with(BASE) + f" SELECT {FACT_COLUMNS} FROM fact",
    "stage_fact_changes": _with(BASE, STAGED) + " SELECT * FROM staged",
    # -- measures and reports --------------------------------------------------------------
    "revenue_by_segment": _with(BASE)
    + """ SELECT c.segment, count(*) AS orders, CAST(sum(f.amount) AS DECIMAL(20,2)) AS revenue
FROM fact f JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE f.order_status IS NOT NULL AND rtrim(f.order_status, ' ') <> 'CANCELLED'
GROUP BY c.segment ORDER BY revenue DESC""",
    "total_revenue": _with(BASE)
    + " SELECT CAST(sum(amount) FILTER (WHERE live) AS DECIMAL(20,2)) AS total_revenue FROM fact",
    "order_count": _with(BASE) + " SELECT count(*) FILTER (WHERE live) AS order_count FROM fact",
    "cancelled_orders": _with(BASE) + " SELECT count(*) FILTER (WHERE cancelled) AS cancelled_orders FROM fact",
    "cancellation_rate": _with(BASE)
    + " SELECT CAST(count(*) FILTER (WHERE cancelled) AS DOUBLE) / nullif(count(*), 0) AS cancellation_rate FROM fact",
    "paid_revenue": _with(BASE)
    + " SELECT CAST(sum(amount) FILTER (WHERE live AND paid) AS DECIMAL(20,2)) AS paid_revenue FROM fact",
    "revenue_kpis": _with(BASE)
    + """ SELECT CAST(sum(amount) FILTER (WHERE live) AS DECIMAL(20,2)) AS total_revenue,
CAST(count(*) FILTER (WHERE cancelled) AS DOUBLE) / nullif(count(*), 0) AS cancellation_rate FROM fact""",
    "sales_by_month": _with(BASE_DATES)
    + """ SELECT d.year, d.month, d.month_name,
CAST(sum(f.amount) FILTER (WHERE f.live) AS DECIMAL(20,2)) AS total_revenue
FROM fact f LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month, d.month_name
HAVING sum(f.amount) FILTER (WHERE f.live) IS NOT NULL""",
    "sales_by_segment": _with(BASE)
    + """ SELECT c.segment, CAST(sum(f.amount) FILTER (WHERE f.live) AS DECIMAL(20,2)) AS total_revenue
FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.segment HAVING sum(f.amount) FILTER (WHERE f.live) IS NOT NULL""",
    "order_status_breakdown": _with(BASE)
    + """ SELECT s.order_status, (SELECT count(*) FROM fact WHERE live) AS order_count
FROM (SELECT DISTINCT order_status FROM fact) s""",
    "order_status_breakdown_filtered": _with(BASE)
    + " SELECT order_status, count(*) FILTER (WHERE live) AS order_count FROM fact GROUP BY order_status",
    "dashboard_slice_measures": _with(BASE_DATES)
    + """ SELECT d.year, d.month, c.segment,
CAST(sum(amount) FILTER (WHERE live AND pending) AS DECIMAL(20,2)) AS total_revenue,
CAST(sum(amount) FILTER (WHERE live AND paid) AS DECIMAL(20,2)) AS paid_revenue,
count(*) FILTER (WHERE live AND pending) AS order_count,
count(*) FILTER (WHERE cancelled AND pending) AS cancelled_orders,
CAST(count(*) FILTER (WHERE cancelled AND pending) AS DOUBLE) / nullif(count(*) FILTER (WHERE pending), 0)
  AS cancellation_rate
FROM (SELECT *, coalesce(rtrim(payment_status, ' ') = 'PENDING', false) AS pending FROM fact) f
JOIN dim_customer c ON f.customer_id = c.customer_id JOIN dim_date d ON f.date_key = d.date_key
WHERE rtrim(c.country, ' ') IN ('AE', 'IN') AND d.year = 2026 AND d.month <= 6
GROUP BY d.year, d.month, c.segment""",
    "measures_by_country_month": _with(BASE_DATES)
    + """ SELECT rtrim(c.country, ' ') AS country, d.year, d.month,
CAST(sum(f.amount) FILTER (WHERE f.live) AS DECIMAL(20,2)) AS total_revenue,
CAST(sum(f.amount) FILTER (WHERE f.live AND f.paid) AS DECIMAL(20,2)) AS paid_revenue,
count(*) FILTER (WHERE f.live) AS order_count,
count(*) FILTER (WHERE f.cancelled) AS cancelled_orders,
CAST(count(*) FILTER (WHERE f.cancelled) AS DOUBLE) / nullif(count(*), 0) AS cancellation_rate
FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_date d ON f.date_key = d.date_key
GROUP BY rtrim(c.country, ' '), d.year, d.month""",
    "monthly_cancellation_rate": _with(BASE_DATES)
    + """ SELECT d.year, d.month, count(*) FILTER (WHERE f.live) AS live_orders,
count(*) FILTER (WHERE f.cancelled) AS cancelled_orders,
CAST(count(*) FILTER (WHERE f.cancelled) AS DOUBLE) / nullif(count(*), 0) AS cancellation_rate
FROM fact f LEFT JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.month""",
    "revenue_by_customer": _with(BASE)
    + """ SELECT customer_id, count(*) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue,
CAST(sum(amount) FILTER (WHERE paid) AS DECIMAL(20,2)) AS paid_revenue
FROM fact WHERE live GROUP BY customer_id""",
    "top_customers_by_revenue": _with(BASE)
    + """ SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY r.revenue DESC, r.customer_id) AS INTEGER) AS rank,
         r.customer_id, c.segment, c.country, r.revenue
  FROM (SELECT customer_id, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM fact WHERE live
        GROUP BY customer_id HAVING sum(amount) IS NOT NULL) r
  LEFT JOIN dim_customer c ON r.customer_id = c.customer_id) WHERE rank <= 10""",
    "revenue_by_currency": _with(BASE)
    + """ SELECT currency, count(*) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM fact WHERE live GROUP BY currency""",
    "payment_status_breakdown": _with(BASE)
    + """ SELECT rtrim(payment_status, ' ') AS payment_status, count(*) AS orders,
CAST(sum(amount) AS DECIMAL(20,2)) AS amount FROM fact GROUP BY rtrim(payment_status, ' ')""",
    "customers_by_country": _with(BASE)
    + " SELECT rtrim(country, ' ') AS country, count(*) AS customers FROM dim_customer GROUP BY rtrim(country, ' ')",
    "fact_dates_outside_calendar": _with(BASE_DATES)
    + """ SELECT date_key, count(*) AS facts FROM fact
WHERE date_key NOT IN (SELECT date_key FROM dim_date) GROUP BY date_key""",
    "sales_by_product": _with(BASE)
    + """ SELECT i.product_id, p.product_name, p.category, CAST(sum(i.quantity) AS BIGINT) AS units,
CAST(sum(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS revenue
FROM s_items i JOIN s_orders o ON i.order_id = o.order_id
LEFT JOIN s_products p ON i.product_id = p.product_id
WHERE NOT coalesce(rtrim(o.status, ' ') = 'CANCELLED', false)
GROUP BY i.product_id, p.product_name, p.category""",
    "order_totals": _with(BASE)
    + """ SELECT o.order_id, CAST(coalesce(t.item_total, 0) AS DECIMAL(38,2)) AS item_total
FROM s_orders o LEFT JOIN (SELECT order_id, sum(quantity * unit_price) AS item_total
                           FROM s_items GROUP BY order_id) t ON o.order_id = t.order_id""",
    "order_amount_mismatches": _with(BASE)
    + """ SELECT order_id, payment_amount, item_total, CAST(payment_amount - item_total AS DECIMAL(38,2)) AS difference
FROM (SELECT o.order_id, p.amount AS payment_amount,
             CAST(coalesce(t.item_total, 0) AS DECIMAL(38,2)) AS item_total
      FROM s_orders o JOIN s_payments p ON o.order_id = p.order_id
      LEFT JOIN (SELECT order_id, sum(quantity * unit_price) AS item_total FROM s_items GROUP BY order_id) t
        ON o.order_id = t.order_id)
WHERE payment_amount <> item_total""",
    "split_payment_orders": _with(
        BASE,
        f"""
newest_payment AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY
  updated_at DESC NULLS LAST, order_id DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST,
  payment_status DESC NULLS LAST, payment_date DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM bronze_payments) WHERE rn = 1),
pairs AS (SELECT DISTINCT order_id, payment_id FROM bronze_payments)""",
    )
    + """ SELECT pr.order_id, count(*) AS payments, CAST(sum(n.amount) AS DECIMAL(20,2)) AS all_payments_amount,
any_value(k.amount) AS kept_amount
FROM pairs pr JOIN newest_payment n ON pr.payment_id = n.payment_id
LEFT JOIN s_payments k ON pr.order_id = k.order_id
GROUP BY pr.order_id HAVING count(*) > 1""",
    # -- security ------------------------------------------------------------------------------
    "secured_dim_customer": _with(BASE)
    + f" SELECT customer_id, full_name, {MASKED} AS email, country, segment FROM dim_customer WHERE {VISIBLE}",
    "masked_customer_emails": _with(BASE) + f" SELECT customer_id, {MASKED} AS email FROM dim_customer",
    "reporting_customer_view": _with(BASE)
    + f" SELECT customer_id, full_name, country, segment FROM dim_customer WHERE {VISIBLE}",
    "revenue_by_segment_regional": _with(BASE)
    + f""" SELECT c.segment, count(*) AS orders, CAST(sum(f.amount) AS DECIMAL(20,2)) AS revenue
FROM fact f JOIN (SELECT * FROM dim_customer WHERE {VISIBLE}) c ON f.customer_id = c.customer_id
WHERE f.order_status IS NOT NULL AND rtrim(f.order_status, ' ') <> 'CANCELLED'
GROUP BY c.segment ORDER BY revenue DESC""",
    "publish_secured_views": _with(BASE)
    + f""" SELECT 'owner' AS role, count(*) AS customer_rows, 'raw' AS email_shown FROM dim_customer
UNION ALL SELECT 'analyst', count(*), 'masked' FROM dim_customer WHERE {VISIBLE}
UNION ALL SELECT 'reporting', count(*), 'none' FROM dim_customer WHERE {VISIBLE}""",
    # -- quality ---------------------------------------------------------------------------------
    "constraint_violations": _constraint_violations(),
    "orphan_references": _orphans(),
    "duplicate_item_keys": _with(BASE)
    + " SELECT order_item_id, count(*) AS rows FROM s_items GROUP BY order_item_id HAVING count(*) > 1",
    "table_row_counts": "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
        for t in (
            "bronze_customers",
            "bronze_products",
            "bronze_orders",
            "bronze_order_items",
            "bronze_payments",
            "source_config",
            "watermark_control",
            "load_audit",
        )
    ),
    "change_counts": _with(BASE)
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE updated_at >= TIMESTAMP '2026-06-30 00:00:00') "
        f"AS changed_rows FROM s_{t}"
        for t in ("customers", "orders", "payments")
    ),
    "layer_reconciliation": _with(BASE)
    + "\nUNION ALL\n".join(
        f"SELECT '{e}' AS entity, (SELECT count(*) FROM bronze_{e}) AS bronze_rows, "
        f"(SELECT count(DISTINCT {PRIMARY_KEYS[e]}) FROM bronze_{e}) AS bronze_keys, "
        f"(SELECT count(*) FROM s_{_short(e)}) AS silver_rows"
        for e in ("customers", "products", "orders", "order_items", "payments")
    ),
    "require_inputs": "\nUNION ALL\n".join(
        f"SELECT 'bronze_{e}' AS table_name, count(*) AS rows FROM bronze_{e}"
        for e in ("customers", "products", "orders", "order_items", "payments")
    ),
    "validate_source_schema": _schema_validation(),
    # -- monitoring ------------------------------------------------------------------------------
    "audit_report": """WITH
latest AS (SELECT object_name, status AS last_status, start_time AS last_start FROM (
  SELECT *, row_number() OVER (PARTITION BY object_name ORDER BY start_time DESC, audit_id DESC) AS rn
  FROM load_audit) WHERE rn = 1),
latest_ok AS (SELECT object_name, watermark_to AS last_success_watermark FROM (
  SELECT *, row_number() OVER (PARTITION BY object_name ORDER BY start_time DESC, audit_id DESC) AS rn
  FROM load_audit WHERE status = 'SUCCESS') WHERE rn = 1),
totals AS (SELECT object_name, count(*) AS attempts,
  count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
  count(*) FILTER (WHERE status = 'FAILED') AS failed,
  count(*) FILTER (WHERE status = 'RUNNING') AS running,
  CAST(sum(rows_read) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS rows_read,
  CAST(sum(rows_written) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS rows_written,
  count(*) FILTER (WHERE status = 'SUCCESS' AND rows_written IS DISTINCT FROM rows_read) AS count_mismatches
  FROM load_audit GROUP BY object_name)
SELECT t.object_name, attempts, succeeded, failed, running, last_status, last_start,
       last_success_watermark, rows_read, rows_written, count_mismatches
FROM totals t JOIN latest l ON t.object_name = l.object_name
LEFT JOIN latest_ok k ON t.object_name = k.object_name""",
    "watermark_interval_gaps": f"""SELECT object_name, audit_id, watermark_from, expected_from,
  CASE WHEN watermark_from < expected_from THEN 'overlap' WHEN watermark_from > expected_from THEN 'gap' END AS kind
FROM (SELECT *, lag(watermark_to, 1, {SEED}) OVER (PARTITION BY object_name ORDER BY start_time, audit_id)
                AS expected_from
      FROM load_audit WHERE status = 'SUCCESS' AND upper(trim(load_type)) = 'INCREMENTAL')
WHERE watermark_from IS DISTINCT FROM expected_from""",
    "failed_load_report": r"""SELECT audit_id, object_name, pipeline_run_id, start_time,
  regexp_replace(regexp_extract(error_message, '^([^\r\n]*)', 1), '^\s+|\s+$', '', 'g') AS error_head
FROM load_audit WHERE status = 'FAILED'""",
    "rows_missed_by_watermark": "\nUNION ALL\n".join(
        f"""SELECT w.object_name, count(b.updated_at) AS missed_rows FROM watermark_control w
LEFT JOIN bronze_{t} b ON b.created_at > w.last_watermark AND b.updated_at <= w.last_watermark
WHERE w.object_name = '{t}' GROUP BY w.object_name"""
        for t in ("customers", "products", "orders", "order_items", "payments")
    ),
    "late_landed_versions": """SELECT object_name, CAST(landed_at AS DATE) AS landed_day,
  count(*) AS landed_rows, count(*) FILTER (late) AS late_rows,
  max(epoch_us(landed_at) - epoch_us(updated_at)) FILTER (late) / 1000000.0 AS max_delay_seconds
FROM (SELECT *, EXISTS (SELECT 1 FROM change_feed n WHERE n.object_name = f.object_name
    AND n.row_id = f.row_id AND n.updated_at > f.updated_at AND n.landed_at < f.landed_at) AS late
  FROM change_feed f) GROUP BY 1, 2""",
    "load_backlog": "\nUNION ALL\n".join(
        f"""SELECT w.object_name, w.last_watermark, count(b.updated_at) AS pending_rows,
  max(b.updated_at) AS newest_update,
  (epoch_us(max(b.updated_at)) - epoch_us(w.last_watermark)) / 3600000000.0 AS lag_hours
FROM watermark_control w LEFT JOIN bronze_{t} b ON b.updated_at > w.last_watermark
WHERE w.object_name = '{t}' GROUP BY w.object_name, w.last_watermark"""
        for t in ("customers", "products", "orders", "order_items", "payments")
    ),
    # -- control tables --------------------------------------------------------------------------
    "enabled_sources": """SELECT object_name, source_table, target_path, upper(trim(load_type)) AS load_type,
watermark_column FROM source_config WHERE enabled""",
    "seed_watermarks": f"""SELECT object_name, {SEED} AS last_watermark, 'SEEDED' AS last_run_status,
'initial-seed' AS last_run_id FROM source_config WHERE upper(rtrim(load_type, ' ')) = 'INCREMENTAL'""",
    "commit_watermark": f"""SELECT w.object_name,
  CASE WHEN c.object_name IS NOT NULL THEN {REFRESH_AS_OF} ELSE w.last_watermark END AS last_watermark,
  CASE WHEN c.object_name IS NOT NULL THEN 'SUCCESS' ELSE w.last_run_status END AS last_run_status,
  w.last_run_id
FROM watermark_control w LEFT JOIN (SELECT DISTINCT object_name FROM source_config
  WHERE enabled AND upper(trim(load_type)) = 'INCREMENTAL') c ON w.object_name = c.object_name""",
    "extract_incremental_window": """SELECT * FROM bronze_payments
WHERE updated_at > TIMESTAMP '2026-06-20 00:00:00' AND updated_at <= TIMESTAMP '2026-06-30 00:00:00'""",
    # -- maintenance -----------------------------------------------------------------------------
    "bulk_cancel_orders": _with(BASE)
    + """ SELECT order_id, customer_id, order_date,
  CASE WHEN hit THEN 'CANCELLED' ELSE status END AS status,
  CASE WHEN hit THEN TIMESTAMP '2026-07-01 00:00:00' ELSE updated_at END AS updated_at
FROM (SELECT *, coalesce(upper(rtrim(status, ' ')) IN ('PLACED', 'CONFIRMED') AND order_id % 3 = 0, false) AS hit
      FROM s_orders)""",
    "assign_surrogate_keys": """SELECT customer_id,
  CAST(1000000 + row_number() OVER (ORDER BY first_created_at, customer_id) AS BIGINT) AS new_key
FROM (SELECT customer_id, min(created_at) AS first_created_at FROM bronze_customers GROUP BY customer_id
      HAVING min(created_at) >= TIMESTAMP '2026-06-01 00:00:00')""",
    # -- ingestion -------------------------------------------------------------------------------
    "ingest_all_sources": f"""WITH
cfg AS (SELECT object_name, upper(trim(load_type)) AS load_type FROM source_config WHERE enabled),
marks AS (SELECT c.object_name, c.load_type, coalesce(w.last_watermark, {SEED}) AS lo
          FROM cfg c LEFT JOIN watermark_control w ON c.object_name = w.object_name),
src AS (SELECT 'customers' AS object_name, updated_at FROM bronze_customers
        UNION ALL SELECT 'products', updated_at FROM bronze_products
        UNION ALL SELECT 'orders', updated_at FROM bronze_orders
        UNION ALL SELECT 'order_items', updated_at FROM bronze_order_items
        UNION ALL SELECT 'payments', updated_at FROM bronze_payments),
counted AS (SELECT m.object_name, m.load_type, m.lo,
  count(s.updated_at) FILTER (WHERE m.load_type = 'FULL'
    OR (s.updated_at > m.lo AND s.updated_at <= {REFRESH_AS_OF})) AS n
  FROM marks m LEFT JOIN src s ON m.object_name = s.object_name GROUP BY m.object_name, m.load_type, m.lo)
SELECT object_name, load_type, n AS rows_read, n AS rows_written,
  CASE WHEN load_type = 'INCREMENTAL' THEN lo END AS watermark_from,
  CASE WHEN load_type = 'INCREMENTAL' THEN {REFRESH_AS_OF} END AS watermark_to,
  'SUCCESS' AS status
FROM counted""",
    "ingest_incremental_object": f"""SELECT * FROM bronze_orders
WHERE updated_at > (SELECT last_watermark FROM watermark_control WHERE object_name = 'orders')
  AND updated_at <= {REFRESH_AS_OF}""",
    "ingest_full_object": "SELECT * FROM bronze_order_items",
    "ingest_restart_after_failure": f"""SELECT 'payments' AS object_name, count(*) AS landed_rows,
CAST(1 AS BIGINT) AS failed_audits, CAST(1 AS BIGINT) AS success_audits,
{REFRESH_AS_OF} AS last_watermark, 'SUCCESS' AS last_run_status
FROM bronze_payments
WHERE updated_at > (SELECT last_watermark FROM watermark_control WHERE object_name = 'payments')
  AND updated_at <= {REFRESH_AS_OF}""",
    "replay_incremental_loads": f"""WITH runs AS (
  SELECT TIMESTAMP '2025-01-02 00:00:00' + to_days(CAST(range - 1 AS INTEGER)) AS run_as_of,
         CASE WHEN range = 1 THEN {SEED}
              ELSE TIMESTAMP '2025-01-02 00:00:00' + to_days(CAST(range - 2 AS INTEGER)) END AS watermark_from
  FROM range(1, 547))
SELECT r.run_as_of, r.watermark_from, count(o.updated_at) AS rows_landed
FROM runs r LEFT JOIN bronze_orders o ON o.updated_at > r.watermark_from AND o.updated_at <= r.run_as_of
GROUP BY r.run_as_of, r.watermark_from""",
    # -- builds and refreshes ------------------------------------------------------------------
    "build_silver_layer": _with(BASE)
    + """ SELECT 'customers' AS table_name, count(*) AS rows FROM s_customers
UNION ALL SELECT 'products', count(*) FROM s_products
UNION ALL SELECT 'orders', count(*) FROM s_orders
UNION ALL SELECT 'order_items', count(*) FROM s_items
UNION ALL SELECT 'payments', count(*) FROM s_payments""",
    "build_star_schema": _with(BASE_DATES)
    + """ SELECT 'dim_customer' AS table_name, count(*) AS rows FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM s_products
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_sales', count(*) FROM fact""",
    "build_customer_history": """WITH versions AS (
  SELECT customer_id, trim(full_name, ' ') AS full_name, lower(trim(email, ' ')) AS email,
         upper(country) AS country, segment, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY full_name DESC NULLS LAST,
          email DESC NULLS LAST, country DESC NULLS LAST, segment DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
        FROM bronze_customers) WHERE rn = 1),
compared AS (
  SELECT *, row_number() OVER w = 1 OR full_name IS DISTINCT FROM lag(full_name) OVER w
    OR email IS DISTINCT FROM lag(email) OVER w OR country IS DISTINCT FROM lag(country) OVER w
    OR segment IS DISTINCT FROM lag(segment) OVER w AS opens
  FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST))
SELECT customer_id, full_name, email, country, segment, updated_at AS valid_from,
  lead(updated_at) OVER w AS valid_to, lead(true) OVER w IS NULL AS is_current
FROM compared WHERE opens WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)""",
    "build_order_item_fact": _with(BASE)
    + """ SELECT i.order_item_id, i.order_id, i.product_id, f.customer_id, f.date_key, i.quantity, i.unit_price,
CAST(i.quantity * i.unit_price AS DECIMAL(38,2)) AS line_amount, f.order_status
FROM s_items i JOIN fact f ON i.order_id = f.order_id""",
    "quarantine_silver_rows": _quarantine(),
    "merge_fact_sales": MERGE_BASE + " SELECT * FROM merged",
    "refresh_star": MERGE_BASE
    + """ SELECT 'fact_sales' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS duplicate_keys FROM merged
UNION ALL SELECT 'dim_customer', count(*), CAST(0 AS BIGINT) FROM dim_customer""",
    "end_to_end_refresh": MERGE_BASE
    + """ SELECT CAST(sum(amount) FILTER (WHERE NOT coalesce(rtrim(order_status, ' ') = 'CANCELLED', false))
  AS DECIMAL(20,2)) AS total_revenue,
CAST(count(*) FILTER (WHERE coalesce(rtrim(order_status, ' ') = 'CANCELLED', false)) AS DOUBLE)
  / nullif(count(*), 0) AS cancellation_rate FROM merged""",
    "daily_refresh_replay": _daily_replay(),
    "refresh_drift": _with(BASE, silver_ctes("t_", EARLIER_UNTIL), silver_ctes("r_", REFRESH_AS_OF), STAGED, MERGED)
    + """ SELECT coalesce(m.order_id, b.order_id) AS order_id,
  CASE WHEN m.order_id IS NULL THEN 'missing' WHEN b.order_id IS NULL THEN 'extra' ELSE 'stale' END AS kind,
  m.amount AS refreshed_amount, b.amount AS rebuilt_amount,
  m.currency AS refreshed_currency, b.currency AS rebuilt_currency,
  m.order_status AS refreshed_order_status, b.order_status AS rebuilt_order_status,
  m.payment_status AS refreshed_payment_status, b.payment_status AS rebuilt_payment_status
FROM merged m FULL OUTER JOIN r_fact b ON m.order_id = b.order_id
WHERE m.order_id IS NULL OR b.order_id IS NULL
   OR m.amount IS DISTINCT FROM b.amount OR m.currency IS DISTINCT FROM b.currency
   OR m.order_status IS DISTINCT FROM b.order_status OR m.payment_status IS DISTINCT FROM b.payment_status
   OR m.customer_id IS DISTINCT FROM b.customer_id OR m.date_key IS DISTINCT FROM b.date_key""",
    # -- streaming -------------------------------------------------------------------------------
    "stream_ingest_orders": "SELECT * FROM bronze_orders",
    "stream_silver_orders_upsert": _with(BASE) + " SELECT * FROM s_orders",
    "stream_order_status_counts": _with(BASE)
    + " SELECT upper(rtrim(status, ' ')) AS status, count(*) AS orders FROM s_orders GROUP BY upper(rtrim(status, ' '))",
}

REFERENCE_SQL["stream_fact_sales"] = REFERENCE_SQL["fact_sales"]

REFERENCE_SQL["monthly_revenue_in_aed"] = _with(BASE) + """,
rates AS (
  SELECT upper(rtrim(currency, ' ')) AS code, rate_date, arg_max(rate_to_aed, rate_id) AS rate
  FROM fx_rates GROUP BY ALL),
live AS (
  SELECT o.order_date, upper(rtrim(f.currency, ' ')) AS code, f.amount
  FROM fact f JOIN s_orders o ON f.order_id = o.order_id WHERE f.live),
rated AS (
  SELECT l.*, CASE WHEN l.code = 'AED' THEN CAST(1 AS DECIMAL(12,6)) ELSE r.rate END AS rate
  FROM live l ASOF LEFT JOIN rates r ON l.code = r.code AND l.order_date >= r.rate_date)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
  CAST(round(sum(amount * rate), 2) AS DECIMAL(38,2)) AS revenue_aed,
  count(*) FILTER (WHERE amount IS NOT NULL AND rate IS NOT NULL) AS converted_orders,
  count(*) FILTER (WHERE amount IS NOT NULL AND rate IS NULL) AS unconverted_orders
FROM rated GROUP BY ALL"""

REFERENCE_SQL["revenue_moved_between_segments"] = _with(BASE) + f""",
periods AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) = 1 AS is_first
  FROM ({REFERENCE_SQL["build_customer_history"]}))
SELECT p.segment AS segment_then, c.segment AS segment_now, count(*) AS orders,
  CAST(sum(f.amount) AS DECIMAL(20,2)) AS revenue
FROM fact f JOIN s_orders o ON f.order_id = o.order_id
LEFT JOIN periods p ON f.customer_id = p.customer_id AND (p.is_first OR o.order_date >= p.valid_from)
  AND (p.valid_to IS NULL OR o.order_date < p.valid_to)
LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE f.live GROUP BY ALL"""

REFERENCE_SQL["order_completion_times"] = _with(BASE) + """,
seen AS (
  SELECT order_id, min(created_at) AS placed_at,
    min(updated_at) FILTER (WHERE upper(rtrim(status, ' ')) = 'COMPLETED') AS completed_at
  FROM bronze_orders GROUP BY order_id),
timed AS (
  SELECT year(placed_at) AS year, month(placed_at) AS month, rtrim(o.status, ' ') AS status,
    CASE WHEN rtrim(o.status, ' ') = 'COMPLETED' THEN epoch_us(completed_at) - epoch_us(placed_at) END AS took
  FROM seen JOIN s_orders o ON seen.order_id = o.order_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY took NULLS LAST) AS place,
    count(took) OVER (PARTITION BY year, month) AS n FROM timed)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(*) AS orders,
  count(*) FILTER (WHERE status = 'COMPLETED') AS completed, count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('COMPLETED', 'CANCELLED')) AS open_orders,
  CAST(min(took) FILTER (WHERE 100 * place >= 50 * n) AS DOUBLE) / 3600000000 AS median_hours,
  CAST(min(took) FILTER (WHERE 100 * place >= 90 * n) AS DOUBLE) / 3600000000 AS p90_hours
FROM ranked GROUP BY ALL"""
