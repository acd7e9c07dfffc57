"""DuckDB reference queries that define the expected output of the order export jobs."""

from __future__ import annotations

from bindery.functions.duckdb_sql import amount_sql, day_sql
from bindery.plans.exports.countries import COUNTRY_CODES

_EXPORTS_CTE = f"""
flat AS (
    SELECT *, {day_sql("placed_at")} AS order_date, {amount_sql("amount")} AS parsed,
           CASE WHEN isfinite(price_each) THEN quantity * price_each END AS revenue
    FROM order_exports),
clean AS (
    SELECT order_id, customer_id, order_date, upper(trim(status, ' ')) AS status,
           coalesce(lower(trim(channel, ' ')), 'unknown') AS channel, parsed AS amount,
           CASE WHEN customer_id IS NULL OR order_date IS NULL OR parsed IS NULL
                THEN 'INVALID' ELSE 'VALID' END AS data_quality_status
    FROM flat),
monthly AS (
    SELECT country, strftime(order_date, '%Y-%m') AS month, coalesce(sum(revenue), 0) AS revenue,
           count(*) AS orders
    FROM flat WHERE status = 'paid' AND order_date IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL)"""

_ENRICHED_CTE = f"""{_EXPORTS_CTE},
enriched AS (
    SELECT order_id, o.customer_id, order_date, channel, amount,
           CASE WHEN amount >= 200 THEN 'HIGH' ELSE 'STANDARD' END AS amount_band,
           full_name AS customer_name, country,
           CASE WHEN c.customer_id IS NULL THEN 'MISSING' ELSE 'MATCHED' END
               AS customer_match_status
    FROM clean o LEFT JOIN shop_customers c ON c.customer_id = o.customer_id AND NOT c.is_deleted
    WHERE status = 'PAID' AND amount IS NOT NULL)"""

_COUNTRY_CODE_CASES = " ".join(
    f"WHEN '{name}' THEN '{code}'" for name, code in COUNTRY_CODES.items()
)
_COUNTRY_CODE_EXPR = f"CASE country {_COUNTRY_CODE_CASES} END"

ORDERS_CLEAN_QUALITY_SQL = f"WITH {_EXPORTS_CTE} SELECT * FROM clean"

ORDERS_QUALITY_METRICS_SQL = f"""
WITH {_EXPORTS_CTE}
SELECT count(*) AS input_rows, count(*) - count(amount) AS invalid_amount_rows,
       count(*) - count(customer_id) AS missing_customer_id_rows,
       count(*) FILTER (data_quality_status = 'VALID' AND status = 'PAID') AS valid_paid_rows
FROM clean
"""

ORDERS_AMOUNT_REPAIR_SQL = f"""
WITH {_EXPORTS_CTE},
mended AS (
    SELECT order_id, amount, regexp_replace(trim(amount, ' '), ' [A-Z][A-Z][A-Z]$', '') AS bare,
           CASE WHEN len(string_split(bare, ',')) = 2 AND NOT contains(bare, '.')
                THEN replace(bare, ',', '.') ELSE bare END AS pointed
    FROM flat WHERE amount IS NOT NULL AND parsed IS NULL)
SELECT order_id, amount AS raw_amount, {amount_sql("pointed")} AS repaired_amount,
       repaired_amount IS NOT NULL AS is_repaired
FROM mended
"""

PAID_ORDERS_ENRICHED_SQL = f"WITH {_ENRICHED_CTE} SELECT * FROM enriched"

DAILY_COUNTRY_SALES_SQL = f"""
WITH {_ENRICHED_CTE}
SELECT order_date, country, count(DISTINCT order_id) AS orders_count, sum(amount) AS revenue
FROM enriched WHERE customer_match_status = 'MATCHED' GROUP BY ALL
"""

DAILY_CHANNEL_SALES_SQL = f"""
WITH {_EXPORTS_CTE}
SELECT order_date, channel, count(*) AS orders_count, sum(amount) AS revenue,
       CAST(sign(sum(amount)) * ((CAST(abs(sum(amount)) * 200 AS BIGINT) + count(*))
            // (2 * count(*))) * 0.01 AS DECIMAL(12, 2)) AS average_order_value
FROM clean WHERE data_quality_status = 'VALID' AND status = 'PAID' GROUP BY ALL
"""

COUNTRY_PAID_ORDERS_SQL = f"""
WITH {_ENRICHED_CTE}
SELECT country, count(DISTINCT order_id) AS paid_orders_count
FROM enriched WHERE customer_match_status = 'MATCHED' GROUP BY ALL
"""

CSV_COUNTRY_REVENUE_SQL = f"""
WITH {_EXPORTS_CTE}
SELECT coalesce({_COUNTRY_CODE_EXPR}, country) AS country, sum(revenue) AS revenue, count(*) AS orders
FROM flat WHERE status = 'paid' GROUP BY 1
"""

COUNTRY_MONTH_REVENUE_SQL = f"WITH {_EXPORTS_CTE} SELECT * FROM monthly"

COUNTRY_MONTH_REVENUE_PANDAS_SQL = COUNTRY_MONTH_REVENUE_SQL

BEST_MONTH_PER_COUNTRY_SQL = f"""
WITH {_EXPORTS_CTE}
SELECT * FROM monthly
QUALIFY row_number() OVER (PARTITION BY country ORDER BY round(revenue, 2) DESC, month) = 1
"""

COUNTRY_REVENUE_POLICIES_SQL = f"""
WITH {_EXPORTS_CTE}, paid AS (SELECT country, {_COUNTRY_CODE_EXPR} AS code, revenue FROM flat WHERE status = 'paid')
SELECT policy, country, coalesce(sum(revenue), 0) AS revenue, count(*) AS orders
FROM (SELECT 'drop' AS policy, code AS country, revenue FROM paid WHERE code IS NOT NULL
      UNION ALL SELECT 'other', coalesce(code, 'other'), revenue FROM paid
      UNION ALL SELECT 'keep', coalesce(code, country), revenue FROM paid)
GROUP BY ALL
"""

_MONTH_PIVOT_COLUMNS = ", ".join(
    f"coalesce(sum(revenue) FILTER (month LIKE '%-{month:02d}'), 0) AS m{month:02d}"
    for month in range(1, 13)
)

COUNTRY_MONTH_PIVOT_SQL = f"""
WITH {_EXPORTS_CTE}
SELECT country, CAST(month[:4] AS INTEGER) AS year, {_MONTH_PIVOT_COLUMNS} FROM monthly GROUP BY 1, 2
"""

COUNTRY_MONTH_UNPIVOT_SQL = f"""
WITH {_EXPORTS_CTE},
cells AS (
    SELECT country, unnest((SELECT list(DISTINCT month) FROM monthly)) AS month
    FROM (SELECT DISTINCT country FROM monthly))
SELECT country, month, coalesce(revenue, 0) AS revenue
FROM cells LEFT JOIN monthly USING (country, month)
"""

COUNTRY_UNIT_TOTALS_SQL = f"""
WITH {_EXPORTS_CTE}
SELECT country, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(quantity) FILTER (status = 'paid'), 0) AS BIGINT) AS paid_quantity,
       coalesce(sum(revenue), 0) AS revenue,
       (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM flat WHERE status = 'paid')
           AS all_paid_quantity
FROM flat GROUP BY country
"""

COUNTRY_ORDER_LISTS_SQL = """
SELECT country, (place + 999) // 1000 AS page_no, list(order_id ORDER BY order_id) AS order_ids
FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY order_id) AS place
      FROM order_exports)
GROUP BY 1, 2
"""

CUSTOMER_ORDER_SEQUENCE_SQL = f"""
WITH {_EXPORTS_CTE},
numbered AS (
    SELECT customer_id,
           row_number() OVER (PARTITION BY customer_id
               ORDER BY order_date, order_id, round(revenue, 2) NULLS LAST) AS seq,
           order_id, order_date, round(revenue, 2) AS revenue
    FROM flat WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT *, lag(revenue) OVER w AS prev_amt, lag(order_date) OVER w AS prev_date,
       CAST(order_date - prev_date AS INTEGER) AS days_since_prev,
       round(sum(coalesce(revenue, 0)) OVER w, 2) AS running_revenue,
       round(sum(coalesce(revenue, 0)) OVER (PARTITION BY customer_id ORDER BY order_date), 2)
           AS running_revenue_by_day
FROM numbered WINDOW w AS (PARTITION BY customer_id ORDER BY seq)
"""

CUSTOMER_BEST_ORDER_SQL = f"""
WITH {_EXPORTS_CTE}
SELECT customer_id, order_id, round(revenue, 2) AS revenue
FROM flat WHERE customer_id IS NOT NULL AND revenue IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY round(revenue, 2) DESC, order_id) = 1
"""

SEGMENT_PAID_REVENUE_SQL = f"""
WITH {_EXPORTS_CTE}
SELECT segment, count(*) AS order_rows,
       coalesce(sum(revenue) FILTER (status = 'paid'), 0) AS paid_revenue
FROM flat o LEFT JOIN shop_customers c ON c.customer_id = o.customer_id AND NOT c.is_deleted
GROUP BY segment
"""

PRICE_TIER_DISCOUNTS_SQL = f"""
WITH {_EXPORTS_CTE}
SELECT tier, count(*) AS order_rows, sum(revenue) AS plain_revenue,
       sum(revenue * CASE tier WHEN 'high' THEN 0.8 WHEN 'mid' THEN 0.9 ELSE 1 END)
           AS discounted_revenue,
       coalesce(sum(revenue) FILTER (country = 'Poland'), 0) AS poland_revenue
FROM (SELECT *, CASE WHEN price_each >= 150 THEN 'high' WHEN price_each >= 50 THEN 'mid'
                     ELSE 'low' END AS tier FROM flat WHERE revenue IS NOT NULL)
GROUP BY tier
"""

LARGE_PAID_ORDERS_SUMMARY_SQL = f"""
WITH {_EXPORTS_CTE}
SELECT count(*) AS matching_rows, min(order_id) AS first_order_id,
       first(round(revenue, 2) ORDER BY order_id, revenue DESC) AS first_revenue
FROM flat WHERE status = 'paid' AND round(revenue, 2) > 100
"""

_VALID_NUMERIC_ROWS = (
    "order_exports WHERE quantity IS NOT NULL AND isfinite(price_each)"
)

QUANTITY_PRICE_CORRELATION_SQL = f"""
SELECT count(*) AS pairs,
       CASE WHEN count(DISTINCT quantity) > 1 AND count(DISTINCT price_each) > 1
            THEN corr(quantity, price_each) END AS correlation,
       round(correlation, 2) AS correlation_rounded
FROM {_VALID_NUMERIC_ROWS}
"""

PRICE_QUARTILE_BUCKETS_SQL = """
SELECT order_id, price_each,
       CAST(1 + len([q FOR q IN edges IF q < price_each]) AS INTEGER) AS price_bucket,
       edges[price_bucket] AS upper_edge
FROM (SELECT *, quantile_cont(price_each, [0.25, 0.5, 0.75]) OVER () AS edges
      FROM order_exports WHERE isfinite(price_each))
"""

DAILY_REVENUE_RESAMPLED_SQL = f"""
WITH {_EXPORTS_CTE},
days AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE)
               AS order_date
    FROM flat),
daily AS (
    SELECT order_date, coalesce(sum(revenue), 0) AS revenue
    FROM days LEFT JOIN flat USING (order_date) GROUP BY ALL)
SELECT *, avg(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS avg_7d,
       sum(revenue) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date)
           AS month_to_date
FROM daily
"""

ORDER_FEATURE_SCALING_SQL = f"""
SELECT order_id, country, quantity, price_each,
       coalesce((price_each - min(price_each) OVER ())
           / nullif(max(price_each) OVER () - min(price_each) OVER (), 0), 0) AS price_scaled,
       coalesce((quantity - avg(quantity) OVER ())
           / nullif(stddev_pop(quantity) OVER (), 0), 0) AS quantity_z,
       CASE WHEN min(revenue) OVER w = max(revenue) OVER w THEN 0
            ELSE (revenue - avg(revenue) OVER w) / stddev_samp(revenue) OVER w END AS revenue_z
FROM (SELECT *, quantity * price_each AS revenue FROM {_VALID_NUMERIC_ROWS})
WINDOW w AS (PARTITION BY country)
"""

COUNTRY_ONE_HOT_SQL = """
SELECT order_id, country, list_position(countries, country) - 1 AS country_index,
       [CASE WHEN c = country THEN 1 ELSE 0 END FOR c IN countries] AS one_hot
FROM (SELECT *, (SELECT coalesce(list_sort(list(DISTINCT country)), []) FROM order_exports
                 WHERE country IS NOT NULL) AS countries
      FROM order_exports)
"""
