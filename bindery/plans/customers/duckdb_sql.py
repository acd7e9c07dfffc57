"""DuckDB reference queries for the customer jobs' expected output, excluding surrogate keys."""

from __future__ import annotations

from bindery.functions.duckdb_sql import instant_sql
from bindery.plans.star.duckdb_sql import LINE_TOTAL

_ATTRIBUTES = "full_name, email, country, city, segment"

_EXTRACTS_CTE = f"""
clean AS (
    SELECT source_customer_id AS customer_id, trim(full_name, ' ') AS full_name,
           lower(trim(email, ' ')) AS email, trim(country, ' ') AS country,
           trim(city, ' ') AS city, trim(segment, ' ') AS segment,
           {instant_sql("trim(created_at, ' ')")} AS created_at, raw_event_id, batch_id,
           coalesce(updated_at, ingested_at) AS changed_at
    FROM customers_raw WHERE source_customer_id IS NOT NULL),
staged AS (
    FROM clean QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, raw_event_id DESC) = 1),
shop AS (
    SELECT *, coalesce(updated_at, loaded_at) AS valid_from FROM shop_customers
    WHERE NOT is_deleted)"""

_CHANGE_CONDITION = """[c.full_name, lower(c.email), c.country, c.city, c.segment]
    IS DISTINCT FROM [s.full_name, s.email, s.country, s.city, s.segment]"""

DIM_CUSTOMER_INITIAL_LOAD_SQL = f"""
SELECT customer_id, {_ATTRIBUTES}, coalesce(updated_at, created_at, loaded_at) AS valid_from,
       CAST(NULL AS TIMESTAMPTZ) AS valid_to, true AS is_current, source_lsn
FROM shop_customers WHERE NOT is_deleted
"""

CUSTOMERS_BRONZE_TO_SILVER_SQL = (
    f"WITH {_EXTRACTS_CTE} SELECT * EXCLUDE (changed_at) FROM staged"
)

CUSTOMER_STAGING_DIFF_SQL = f"""
WITH {_EXTRACTS_CTE}
SELECT s.customer_id, CASE WHEN c.customer_id IS NULL THEN 'NEW' ELSE 'CHANGED' END AS change_type,
       c.full_name AS old_full_name, s.full_name AS new_full_name,
       c.email AS old_email, s.email AS new_email, c.country AS old_country,
       s.country AS new_country, c.city AS old_city, s.city AS new_city,
       c.segment AS old_segment, s.segment AS new_segment
FROM staged s LEFT JOIN shop c ON c.customer_id = s.customer_id
WHERE c.customer_id IS NULL OR {_CHANGE_CONDITION}
"""

SCD2_CUSTOMER_MERGE_SQL = f"""
WITH {_EXTRACTS_CTE},
accepted AS (
    SELECT s.* FROM staged s LEFT JOIN shop c ON c.customer_id = s.customer_id
    WHERE c.customer_id IS NULL OR ({_CHANGE_CONDITION}) AND s.changed_at > c.valid_from)
SELECT customer_id, {_ATTRIBUTES}, valid_from, changed_at AS valid_to,
       changed_at IS NULL AS is_current
FROM shop LEFT JOIN (SELECT customer_id, changed_at FROM accepted) USING (customer_id)
UNION ALL
SELECT customer_id, {_ATTRIBUTES}, changed_at, NULL, true FROM accepted
"""

_VERSIONS_CTE = f"""{_EXTRACTS_CTE},
states AS (
    FROM clean
    QUALIFY raw_event_id = max(raw_event_id) OVER (PARTITION BY customer_id, changed_at)),
starts AS (
    FROM states QUALIFY [{_ATTRIBUTES}] IS DISTINCT FROM
        lag([{_ATTRIBUTES}]) OVER (PARTITION BY customer_id ORDER BY changed_at)),
versions AS (
    SELECT customer_id, {_ATTRIBUTES},
           first_value(segment) OVER (
               PARTITION BY customer_id ORDER BY changed_at DESC) AS current_segment,
           lag(segment) OVER w AS previous_segment, changed_at AS valid_from,
           lead(changed_at) OVER w AS valid_to, valid_to IS NULL AS is_current
    FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at))"""

SCD6_CUSTOMER_HISTORY_SQL = f"WITH {_VERSIONS_CTE} SELECT * FROM versions"

_SALES_CTE = f"""{_VERSIONS_CTE},
sales AS (
    SELECT order_item_id, order_id, placed_at, o.customer_id, v.full_name,
           v.segment AS segment_at_time_of_order, n.segment AS current_segment,
           v.previous_segment, {LINE_TOTAL} AS line_total, order_status
    FROM order_items i JOIN shop_orders o USING (order_id)
    ASOF LEFT JOIN versions v ON v.customer_id = o.customer_id AND placed_at >= v.valid_from
    LEFT JOIN (FROM versions WHERE is_current) n ON n.customer_id = o.customer_id
    WHERE NOT i.is_deleted AND NOT o.is_deleted)"""

SCD6_SALES_REPORT_SQL = f"WITH {_SALES_CTE} SELECT * EXCLUDE (order_status) FROM sales"

SEGMENT_MIGRATION_REVENUE_SQL = f"""
WITH {_SALES_CTE}
SELECT segment_at_time_of_order, current_segment, sum(line_total) AS revenue,
       count(*) AS order_lines
FROM sales WHERE order_status IN ('PAID', 'SHIPPED') GROUP BY ALL
"""
