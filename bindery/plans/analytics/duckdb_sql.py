"""DuckDB reference queries for the expected output of the analytics jobs."""

from __future__ import annotations

from bindery.functions.duckdb_sql import utc_day_sql
from bindery.plans.star.duckdb_sql import LINE_TOTAL, LINES_CTE

_ORDERS_CTE = f"""
live AS (
    SELECT order_id, customer_id, order_status, placed_at, {utc_day_sql("placed_at")} AS day,
           CAST(date_trunc('month', day) AS DATE) AS month_start
    FROM shop_orders WHERE NOT is_deleted),
amounts AS (
    SELECT order_id, sum({LINE_TOTAL}) AS amount FROM order_items i WHERE NOT is_deleted
    GROUP BY order_id),
priced AS (FROM live JOIN amounts USING (order_id))"""

DAILY_REVENUE_TRAILING_SQL = f"""
WITH {_ORDERS_CTE}
SELECT *, sum(daily_revenue) OVER (ORDER BY order_date) AS cumulative_revenue,
       avg(daily_revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS moving_avg_7d
FROM (SELECT day AS order_date, sum(amount) AS daily_revenue FROM priced GROUP BY day)
"""

RUNNING_TOTAL_ROWS_VS_RANGE_SQL = f"""
WITH {_ORDERS_CTE}
SELECT *, sum(amount) OVER (ORDER BY placed_at, order_id) AS running_sum_rows,
       sum(amount) OVER (ORDER BY placed_at) AS running_sum_range
FROM (SELECT order_id, placed_at, coalesce(amount, 0) AS amount
      FROM live LEFT JOIN amounts USING (order_id))
"""

STATUS_MONTH_COUNTS_SQL = f"""
WITH {_ORDERS_CTE}
SELECT DISTINCT order_status, month_start,
       count(*) OVER (PARTITION BY order_status, month_start) AS orders,
       count(*) OVER (PARTITION BY order_status, month(day)) AS orders_same_month_all_years,
       count(*) OVER (PARTITION BY order_status) AS status_total
FROM live
"""

NEWEST_ORDERS_SQL = f"""
WITH {_ORDERS_CTE},
lists AS (
    SELECT 'all' AS list_name, * FROM live
    UNION ALL SELECT 'paid', * FROM live WHERE order_status = 'PAID'
    UNION ALL SELECT 'recent', * FROM live
    WHERE placed_at >= (SELECT max(placed_at) FROM live) - INTERVAL 720 HOUR)
SELECT list_name,
       CAST(row_number() OVER (PARTITION BY list_name ORDER BY placed_at DESC, order_id DESC)
           AS INTEGER) AS list_rank,
       order_id, customer_id, order_status, placed_at
FROM lists QUALIFY list_rank <= 100
"""

ORDERS_AWAITING_SHIPMENT_SQL = f"""
WITH {_ORDERS_CTE} SELECT order_id, customer_id, placed_at FROM live WHERE order_status = 'PAID'
"""

COHORT_RETENTION_SQL = f"""
WITH {_ORDERS_CTE},
cohorts AS (SELECT customer_id, min(month_start) AS cohort_month FROM live GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month_start) AS INTEGER) AS month_number,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       CAST((20000 * active_customers + cohort_size) // (2 * cohort_size) * 0.01 AS DECIMAL(5, 2))
           AS retention_pct
FROM live JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2, 4
"""

TOP_THREE_ORDERS_PER_CUSTOMER_SQL = f"""
WITH {_ORDERS_CTE}
SELECT customer_id, email, order_id, placed_at, amount AS order_price,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY amount DESC, order_id) AS INTEGER)
           AS order_rank
FROM priced JOIN shop_customers USING (customer_id) WHERE NOT is_deleted QUALIFY order_rank <= 3
"""

_RFM_CTE = f"""{_ORDERS_CTE},
rfm AS (
    SELECT customer_id, max(placed_at) AS last_order_date,
           CAST((SELECT max(day) FROM live) - max(day) AS INTEGER) AS recency_days,
           count(*) AS frequency, sum(amount) AS monetary
    FROM priced GROUP BY customer_id)"""

RFM_SCORES_SQL = f"""
WITH {_RFM_CTE}
SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM rfm
"""

# Covers only the RFM metrics, because the cluster assignment cannot be expressed in SQL.
RFM_CLUSTERS_SQL = f"WITH {_RFM_CTE} SELECT * EXCLUDE (last_order_date) FROM rfm"

AUTHORS_WITHOUT_BOOKS_SQL = """
SELECT author_id, author_name FROM authors
WHERE NOT is_deleted AND author_id NOT IN (SELECT author_id FROM books WHERE NOT is_deleted)
"""

AUTHOR_INFLUENCE_TREE_SQL = """
WITH RECURSIVE pupils AS (
    SELECT CAST(1 AS BIGINT) AS author_id, 0 AS depth
    UNION ALL
    SELECT a.author_id, depth + 1 FROM authors a JOIN pupils p ON a.mentor_id = p.author_id
    WHERE a.author_id <> 1)
SELECT author_id, author_name, mentor_id, depth FROM pupils JOIN authors USING (author_id)
WHERE depth > 0
"""

MANAGEMENT_CHAIN_REPORT_SQL = """
WITH RECURSIVE staff AS (
    SELECT id, name, salary, CAST([] AS BIGINT[]) AS above, name AS management_chain
    FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.id, e.name, e.salary, list_append(above, s.id), management_chain || ' > ' || e.name
    FROM employees e JOIN staff s ON e.manager_id = s.id),
teams AS (
    SELECT id, sum(salary) AS total_team_salary
    FROM (SELECT unnest(above) AS id, salary FROM staff) GROUP BY id)
SELECT id, name, salary, CAST(len(above) AS INTEGER) AS depth, management_chain, total_team_salary
FROM staff LEFT JOIN teams USING (id)
"""

MENTOR_LINEAGE_REVENUE_SQL = f"""
WITH RECURSIVE {LINES_CTE},
own AS (
    SELECT author_id, coalesce(sum(line_total), 0) AS own_revenue
    FROM authors LEFT JOIN sold USING (author_id) GROUP BY author_id),
reaches AS (
    SELECT author_id AS pupil, mentor_id AS mentor FROM authors
    UNION
    SELECT pupil, mentor_id FROM reaches JOIN authors ON author_id = mentor)
SELECT a.author_id, a.own_revenue, count(p.author_id) AS influenced_authors,
       coalesce(sum(p.own_revenue), 0) AS influenced_revenue
FROM own a LEFT JOIN (FROM reaches WHERE pupil <> mentor) ON mentor = a.author_id
LEFT JOIN own p ON p.author_id = pupil GROUP BY ALL
"""
