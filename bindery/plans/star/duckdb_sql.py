"""DuckDB reference queries for the star schema jobs' expected output, excluding surrogate keys."""

from __future__ import annotations

from bindery.functions.duckdb_sql import day_sql, utc_day_sql
from bindery.plans.changelog import duckdb_sql as log

_DAY = utc_day_sql("o.placed_at")
_DATE_KEY = f"CAST(strftime({_DAY}, '%Y%m%d') AS INTEGER)"
LINE_TOTAL = "CAST(i.quantity * CAST(i.price_each AS DECIMAL(20, 2)) AS DECIMAL(20, 2))"


def _order_lines_sql(prefix: str = "") -> str:
    return f"""
    SELECT i.order_item_id, i.order_id, o.customer_id, i.book_id, {_DATE_KEY} AS date_key,
           o.order_status, i.quantity, i.price_each, {LINE_TOTAL} AS line_total, o.placed_at,
           o.source_lsn AS source_order_lsn, i.source_lsn AS source_order_item_lsn,
           {_DAY} AS full_date, CAST(year(full_date) AS INTEGER) AS year,
           CAST(month(full_date) AS INTEGER) AS month, c.full_name, c.segment, c.country, c.city,
           b.title, b.genre, b.publisher, a.author_id, a.author_name, a.author_country
    FROM {prefix}order_items i
    JOIN {prefix}shop_orders o ON o.order_id = i.order_id
    JOIN {prefix}shop_customers c ON c.customer_id = o.customer_id
    JOIN {prefix}books b ON b.book_id = i.book_id
    JOIN {prefix}authors a ON a.author_id = b.author_id
    WHERE NOT (i.is_deleted OR o.is_deleted OR c.is_deleted OR b.is_deleted OR a.is_deleted)
      AND year({_DAY}) BETWEEN 2020 AND 2035"""


LINES_CTE = f"""
lines AS ({_order_lines_sql()}),
sold AS (SELECT * FROM lines WHERE order_status IN ('PAID', 'SHIPPED'))"""

_UPDATED_LINES_CTE = f"""{log.VALIDATED_CTE},
new_shop_customers AS ({log.MERGED_CUSTOMERS}), new_authors AS ({log.MERGED_AUTHORS}),
new_books AS ({log.MERGED_BOOKS}), new_shop_orders AS ({log.MERGED_ORDERS}),
new_order_items AS ({log.MERGED_ITEMS}), new_lines AS ({_order_lines_sql("new_")})"""

_REVENUE = "sum(line_total) AS revenue"
_UNITS = "CAST(sum(quantity) AS BIGINT) AS sold_units"
_ORDER_COUNT = "count(DISTINCT order_id) AS orders_count"
_CUSTOMER_COUNT = "count(DISTINCT customer_id) AS customers"

MEDALLION_END_TO_END_SQL = f"""
WITH {_UPDATED_LINES_CTE}
SELECT year, month, genre, {_REVENUE}, {_UNITS}, count(*) AS order_lines, {_ORDER_COUNT}
FROM new_lines WHERE order_status IN ('PAID', 'SHIPPED') GROUP BY ALL
"""

DIM_DATE_LOAD_SQL = f"""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) AS INTEGER) AS day_of_week,
       dayname(d) AS day_name, CAST(week(d) AS INTEGER) AS week_of_year,
       isodow(d) > 5 AS is_weekend, count(o.order_id) AS orders_placed
FROM (SELECT DATE '2020-01-01' + CAST(range AS INTEGER) AS d FROM range(5844))
LEFT JOIN (FROM shop_orders WHERE NOT is_deleted) o ON {_DAY} = d GROUP BY d
"""

DIM_BOOK_LOAD_SQL = """
SELECT book_id, author_id, title, isbn, genre, publisher, author_name, author_country,
       published_at, price AS list_price, b.source_lsn
FROM books b JOIN authors a USING (author_id) WHERE NOT b.is_deleted AND NOT a.is_deleted
"""

FACT_ORDER_LINE_LOAD_SQL = f"""
WITH {LINES_CTE}
SELECT order_item_id, order_id, customer_id, book_id, date_key, order_status, quantity,
       price_each, line_total, placed_at, source_order_lsn, source_order_item_lsn
FROM lines
"""

FACT_ORDER_LINE_REFRESH_SQL = f"""
WITH {LINES_CTE}, {_UPDATED_LINES_CTE}
SELECT order_item_id,
       CASE WHEN one.order_id IS NULL THEN 'INSERTED' WHEN two.order_id IS NULL THEN 'GONE'
            WHEN one.order_status = two.order_status AND one.line_total = two.line_total
            THEN 'UNCHANGED' ELSE 'UPDATED' END AS outcome,
       coalesce(one.order_status, two.order_status) AS kept_status,
       coalesce(one.line_total, two.line_total) AS kept_total,
       coalesce(two.order_status, one.order_status) AS upserted_status,
       coalesce(two.line_total, one.line_total) AS upserted_total
FROM lines one FULL JOIN new_lines two USING (order_item_id)
"""

REVENUE_BY_GENRE_SQL = f"""
WITH {LINES_CTE} SELECT genre, {_REVENUE}, {_UNITS}, count(*) AS order_lines FROM sold GROUP BY ALL
"""

REVENUE_BY_CUSTOMER_SQL = f"""
WITH {LINES_CTE} SELECT full_name, segment, {_CUSTOMER_COUNT}, {_REVENUE}, {_UNITS} FROM sold GROUP BY ALL
"""

REVENUE_BY_SEGMENT_SQL = (
    f"WITH {LINES_CTE} SELECT segment, {_REVENUE}, {_UNITS} FROM sold GROUP BY ALL"
)

REVENUE_BY_DAY_SQL = f"""
WITH {LINES_CTE}
SELECT full_date, dayname(full_date) AS day_name, {_REVENUE}, {_ORDER_COUNT} FROM sold GROUP BY ALL
"""

REVENUE_BY_MONTH_SQL = f"""
WITH {LINES_CTE} SELECT year, month, {_REVENUE}, {_ORDER_COUNT} FROM sold GROUP BY ALL
"""

REVENUE_BY_YEAR_SQL = f"""
WITH {LINES_CTE}, years AS (SELECT year, {_REVENUE}, {_ORDER_COUNT} FROM sold GROUP BY ALL)
SELECT this.*, this.revenue - earlier.revenue AS revenue_change
FROM years this LEFT JOIN years earlier ON earlier.year = this.year - 1
"""

REVENUE_BY_AUTHOR_SQL = f"""
WITH {LINES_CTE} SELECT author_name, author_country, {_REVENUE}, {_UNITS} FROM sold GROUP BY ALL
"""

REVENUE_BY_COUNTRY_CITY_SQL = f"""
WITH {LINES_CTE}
SELECT country, city, segment, {_CUSTOMER_COUNT}, {_REVENUE}, {_UNITS} FROM sold GROUP BY ALL
"""

REVENUE_BY_QUARTER_WEEKEND_SQL = f"""
WITH {LINES_CTE}
SELECT year, CAST(quarter(full_date) AS INTEGER) AS quarter, {_REVENUE},
       coalesce(sum(line_total) FILTER (isodow(full_date) > 5), 0) AS weekend_revenue,
       coalesce(sum(line_total) FILTER (isodow(full_date) <= 5), 0) AS weekday_revenue,
       sum(sum(line_total)) OVER (PARTITION BY year) AS year_revenue
FROM sold GROUP BY 1, 2
"""

BOOK_AND_PUBLISHER_UNITS_SQL = f"""
WITH {LINES_CTE}
SELECT *, CAST(sum(sold_units) OVER (PARTITION BY publisher) AS BIGINT) AS publisher_units,
       sum(revenue) OVER (PARTITION BY publisher) AS publisher_revenue,
       CAST(sum(sold_units) OVER (PARTITION BY genre) AS BIGINT) AS genre_units,
       sum(revenue) OVER (PARTITION BY genre) AS genre_revenue
FROM (SELECT book_id, title, genre, publisher, {_UNITS}, {_REVENUE} FROM sold GROUP BY ALL)
"""

CATEGORY_MONTH_STAR_SQL = f"""
WITH {LINES_CTE}
SELECT year, month, monthname(full_date) AS month_name, genre AS category_name, {_REVENUE}
FROM lines GROUP BY ALL
"""

CATEGORY_MONTH_SNOWFLAKE_SQL = CATEGORY_MONTH_STAR_SQL

EXACT_MONTHLY_BUYERS_SQL = f"""
WITH {LINES_CTE}
SELECT make_date(year, month, 1) AS month_start, genre, count(*) AS order_lines,
       {_ORDER_COUNT}, {_CUSTOMER_COUNT}
FROM sold GROUP BY ALL
"""

_ITEMS_CTE = f"""
items AS (
    SELECT order_item_id, order_id, customer_id, book_id, {_DATE_KEY} AS order_date_key,
           promotion_id,
           CASE WHEN promotion_id IS NULL THEN 'No Promotion' ELSE (
               SELECT min(promotion_name) FROM order_items p WHERE p.promotion_id = i.promotion_id)
           END AS promotion_name,
           quantity, price_each AS unit_price, {LINE_TOTAL} AS gross_amount,
           CAST(coalesce(discount_amount, 0) AS DECIMAL(20, 2)) AS discount_amount,
           CAST(coalesce(tax_amount, 0) AS DECIMAL(20, 2)) AS tax_amount, order_status
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE NOT i.is_deleted AND NOT o.is_deleted)"""

FACT_ORDER_ITEMS_AMOUNTS_SQL = f"""
WITH {_ITEMS_CTE}
SELECT * EXCLUDE (tax_amount, order_status), gross_amount - discount_amount AS net_amount,
       tax_amount, net_amount + tax_amount AS final_amount
FROM items
"""

PROMOTION_PERFORMANCE_SQL = f"""
WITH {_ITEMS_CTE}
SELECT promotion_id, promotion_name, count(*) AS uses, {_ORDER_COUNT},
       sum(gross_amount) AS gross_revenue, sum(discount_amount) AS discount_given,
       sum(gross_amount - discount_amount) AS net_revenue
FROM items WHERE order_status IN ('PAID', 'SHIPPED') GROUP BY ALL
"""

FACT_ORDERS_TOTALS_SQL = f"""
SELECT order_id, customer_id, order_status, {_DATE_KEY} AS order_date_key,
       count(order_item_id) AS items_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       coalesce(sum({LINE_TOTAL}), 0) AS gross_amount,
       coalesce(sum(i.discount_amount), 0) AS order_discount_amount,
       coalesce(sum(i.tax_amount), 0) AS tax_amount,
       gross_amount - order_discount_amount + coalesce(sum(i.tax_amount), 0) AS order_total_amount
FROM shop_orders o LEFT JOIN (FROM order_items WHERE NOT is_deleted) i USING (order_id)
WHERE NOT o.is_deleted GROUP BY 1, 2, 3, 4
"""

MANAGED_ORDERS_TABLE_SQL = f"""
SELECT order_id, CASE WHEN c.is_deleted THEN NULL ELSE o.customer_id END AS customer_id,
       (SELECT try_cast(sum({LINE_TOTAL}) AS DECIMAL(12, 2)) FROM order_items i
        WHERE i.order_id = o.order_id AND NOT i.is_deleted) AS amount
FROM shop_orders o LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
WHERE NOT o.is_deleted
"""

_REVIEWS_CTE = """
reviews AS (
    FROM book_reviews WHERE customer_id IS NOT NULL AND rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, book_id ORDER BY reviewed_at DESC, review_id DESC) = 1)"""

FACT_REVIEWS_RATINGS_SQL = f"""
WITH {_REVIEWS_CTE}
SELECT book_id, genre, count(*) AS review_count, avg(rating) AS avg_rating,
       CAST(coalesce(sum(helpful_votes), 0) AS BIGINT) AS helpful_votes, genre_avg_rating
FROM (SELECT *, avg(rating) OVER (PARTITION BY genre) AS genre_avg_rating
      FROM reviews JOIN books USING (book_id) WHERE NOT is_deleted)
GROUP BY ALL
"""

SALES_VS_RATING_SQL = f"""
WITH {LINES_CTE}, {_REVIEWS_CTE}
SELECT book_id, coalesce(sold_units, 0) AS sold_units, coalesce(revenue, 0) AS revenue,
       (SELECT count(*) FROM reviews r WHERE r.book_id = b.book_id) AS review_count,
       (SELECT avg(rating) FROM reviews r WHERE r.book_id = b.book_id) AS avg_rating
FROM books b LEFT JOIN (SELECT book_id, {_UNITS}, {_REVENUE} FROM sold GROUP BY ALL) USING (book_id)
WHERE NOT is_deleted
"""

GOLD_STAR_REPORTS_SQL = f"""
WITH {LINES_CTE}, {_UPDATED_LINES_CTE},
credited AS (
    SELECT two.* REPLACE (coalesce(one.full_name, two.full_name) AS full_name,
                          coalesce(one.segment, two.segment) AS segment)
    FROM new_lines two LEFT JOIN lines one
      ON one.order_item_id = two.order_item_id AND one.customer_id = two.customer_id
    WHERE two.order_status IN ('PAID', 'SHIPPED')),
labelled AS (
    SELECT *, unnest([['genre', genre, ''], ['segment', segment, ''],
        ['customer', full_name, segment], ['author', author_name, author_country],
        ['day', strftime(full_date, '%Y-%m-%d'), ''], ['month', strftime(full_date, '%Y-%m'), '']])
        AS labels
    FROM credited)
SELECT labels[1] AS report, labels[2] AS label, labels[3] AS detail, {_REVENUE}, {_UNITS},
       count(*) AS order_lines, {_ORDER_COUNT}
FROM labelled GROUP BY ALL
"""

RAW_EXTRACTS_TO_STAR_SQL = f"""
WITH segments AS (
    SELECT source_customer_id AS customer_id, trim(segment, ' ') AS segment FROM customers_raw
    QUALIFY row_number() OVER (PARTITION BY source_customer_id
        ORDER BY coalesce(updated_at, ingested_at) DESC, raw_event_id DESC) = 1),
typed AS (
    SELECT DISTINCT order_id, book_id, customer_id, {day_sql("placed_at")} AS order_date,
           trim(status, ' ') AS status, quantity,
           try_cast(CAST(price_each AS TEXT) AS DECIMAL(10, 2)) AS price_each
    FROM order_exports)
SELECT order_id, book_id, customer_id, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_key,
       status, quantity, price_each, {LINE_TOTAL} AS line_total, genre, author_name, segment
FROM typed i JOIN segments USING (customer_id) JOIN books b USING (book_id)
JOIN authors a USING (author_id)
WHERE status IS NOT NULL AND year(order_date) BETWEEN 2020 AND 2035 AND quantity > 0
  AND price_each >= 0 AND NOT b.is_deleted AND NOT a.is_deleted
QUALIFY count(DISTINCT (customer_id, order_date, status)) OVER (PARTITION BY order_id) = 1
    AND count(*) OVER (PARTITION BY order_id, book_id) = 1
"""
