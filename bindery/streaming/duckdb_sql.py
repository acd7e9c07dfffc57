"""DuckDB reference queries for each streaming job's expected output after the full feed."""

from __future__ import annotations

from bindery.functions.dates import EPOCH_MILLIS_RANGE
from bindery.functions.duckdb_sql import (
    instant_sql,
    json_integer_sql,
    json_object_sql,
    utc_day_sql,
)
from bindery.plans.changelog import duckdb_sql as log
from bindery.plans.star.duckdb_sql import LINE_TOTAL, MEDALLION_END_TO_END_SQL
from bindery.plans.transfers.duckdb_sql import MOVEMENTS_CTE

_TOPIC_CTES = f"""
envelopes AS (
    SELECT *, json_extract_string(doc, '$.op') AS op,
           json_extract(doc, if(op = 'd', '$.before', '$.after')) AS image
    FROM (SELECT DISTINCT *, {json_object_sql("message_value")} AS doc FROM customer_topic)),
usable AS (
    SELECT topic_partition, topic_offset, op,
           {json_integer_sql("doc", "$.source.lsn")} AS source_lsn,
           {json_integer_sql("doc", "$.source.ts_ms")} AS ts_ms,
           CASE WHEN ts_ms BETWEEN {EPOCH_MILLIS_RANGE[0]} AND {EPOCH_MILLIS_RANGE[1]}
                THEN epoch_ms(ts_ms) AT TIME ZONE 'UTC' END AS source_time,
           {json_integer_sql("image", "$.id")} AS id,
           json_extract_string(image, '$.customer_name') AS customer_name,
           json_extract_string(image, '$.email') AS email,
           json_extract_string(image, '$.status') AS status,
           CASE WHEN op = 'u' THEN json_extract_string(doc, '$.before.status') END AS old_status,
           {instant_sql("json_extract_string(image, '$.updated_at')")} AS updated_at, received_at
    FROM envelopes
    WHERE op IN ('r', 'c', 'u', 'd') AND source_lsn NOT NULL AND ts_ms NOT NULL AND id NOT NULL),
topic_changes AS (
    SELECT *, min(received_at) OVER w AS arrival, count(*) OVER w AS messages FROM usable
    WINDOW w AS (PARTITION BY id, source_lsn)
    QUALIFY row_number() OVER (w ORDER BY topic_offset, topic_partition) = 1)"""

STREAM_TOPIC_DECODE_SQL = (
    f"WITH {_TOPIC_CTES} SELECT * EXCLUDE (ts_ms, received_at) FROM usable"
)

STREAM_TOPIC_CURRENT_STATE_SQL = f"""
WITH {_TOPIC_CTES}
SELECT id, customer_name, email, status, source_lsn, op = 'd' AS is_deleted,
       CASE WHEN op = 'd' THEN source_time END AS deleted_at
FROM topic_changes QUALIFY source_lsn = max(source_lsn) OVER (PARTITION BY id)
"""

STREAM_TOPIC_SCD2_HISTORY_SQL = f"""
WITH {_TOPIC_CTES},
turns AS (
    FROM topic_changes WINDOW w AS (PARTITION BY id ORDER BY source_lsn)
    QUALIFY op = 'd' OR lag(op, 1, 'd') OVER w = 'd'
         OR [customer_name, email, status]
            IS DISTINCT FROM lag([customer_name, email, status]) OVER w)
SELECT id, source_lsn, customer_name, email, status, source_time AS valid_from,
       lead(source_time) OVER (PARTITION BY id ORDER BY source_lsn) AS valid_to,
       valid_to IS NULL AS is_current
FROM turns QUALIFY op <> 'd'
"""

STREAM_CDC_LAG_MONITOR_SQL = f"""
WITH {_TOPIC_CTES}
SELECT date_trunc('hour', epoch_ms(ts_ms)) AT TIME ZONE 'UTC' AS hour_start, count(*) AS changes,
       count(*) FILTER (lag_ms > 300000) AS late_changes, max(lag_ms) AS max_lag_ms,
       CAST(sum(messages - 1) AS BIGINT) AS resent_messages
FROM (SELECT *, epoch_us(arrival) // 1000 - ts_ms AS lag_ms FROM topic_changes) GROUP BY 1
"""

STREAM_WAL_BRONZE_SQL = f"""
WITH {log.EVENTS_CTE}
SELECT source_slot, source_lsn, source_xid, change_hash, source_table, operation FROM bronze
"""

_LIVE_TABLE_CTES = f"""{log.RULE_CHECKS_CTE},
live_orders AS ({log.merged_sql("shop_orders", "orders", log.ORDER_COLUMNS, "ruled")}),
live_items AS ({log.merged_sql("order_items", "order_items", log.ITEM_COLUMNS, "ruled")})"""

STREAM_WAL_SILVER_ORDERS_SQL = f"""
WITH {_LIVE_TABLE_CTES} SELECT {log.ORDER_COLUMNS}, source_lsn, is_deleted FROM live_orders
"""

STREAM_GOLD_DAILY_REVENUE_SQL = f"""
WITH {_LIVE_TABLE_CTES}
SELECT {utc_day_sql("placed_at")} AS order_date, sum({LINE_TOTAL}) AS revenue,
       count(DISTINCT order_id) AS orders_count
FROM live_items i JOIN live_orders o USING (order_id)
WHERE order_status IN ('PAID', 'SHIPPED') AND NOT i.is_deleted AND NOT o.is_deleted GROUP BY 1
"""

STREAM_MEDALLION_SQL = MEDALLION_END_TO_END_SQL

STREAM_ACCOUNT_BALANCES_SQL = f"""
WITH {MOVEMENTS_CTE}
SELECT account_id, sum(signed) AS balance, count(*) AS movements,
       max(created_at) AS last_movement_at
FROM movements GROUP BY account_id
"""
