"""DuckDB reference queries for the change log jobs. Generated IDs and messages are excluded."""

from __future__ import annotations

from bindery.functions.duckdb_sql import day_sql, instant_sql, utc_day_sql

_VALUE_PATTERN = "'(?:[^']|'')*'|[^ ']+"
_FIELD_PATTERN = rf"\w+\[[^\]]*\]:(?:{_VALUE_PATTERN})"
_FIELDS_PATTERN = f"{_FIELD_PATTERN}(?: {_FIELD_PATTERN})*"
_INSERT_DELETE_PATTERN = f"(?:INSERT|DELETE): ({_FIELDS_PATTERN})"
_UPDATE_PATTERN = f"UPDATE: old-key: ({_FIELDS_PATTERN}) new-tuple: ({_FIELDS_PATTERN})"


def _field_pairs_sql(image: str) -> str:
    value = r"regexp_replace(f, '^\w+\[[^\]]*\]:', '')"
    return rf"""[{{'name': regexp_extract(f, '^\w+'), 'value': CASE
            WHEN {value} = 'null' THEN NULL
            WHEN starts_with({value}, '''') THEN replace({value}[2:-2], '''''', '''')
            ELSE {value} END}} FOR f IN regexp_extract_all({image}, $re${_FIELD_PATTERN}$re$)]"""


def _text(name: str, image: str = "image") -> str:
    return f"[f.value FOR f IN {image} IF f.name = '{name}'][1]"


def _numeric_field_sql(
    name: str, sql_type: str = "BIGINT", image: str = "image"
) -> str:
    pattern = r"-?\d+(\.\d\d?)?" if sql_type.startswith("DECIMAL") else r"-?\d+"
    text = _text(name, image)
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {sql_type}) END"


def lsn_position_sql(lsn: str) -> str:
    """Build SQL that converts an LSN to a numeric log position, or 0 if it is malformed."""
    return f"""CASE WHEN regexp_full_match({lsn}, '[0-9A-Fa-f]{{1,8}}/[0-9A-Fa-f]{{1,8}}')
        THEN try_cast('0x' || split_part({lsn}, '/', 1) AS UBIGINT) * 4294967296
           + try_cast('0x' || split_part({lsn}, '/', 2) AS UBIGINT) ELSE 0 END"""


EVENTS_CTE = rf"""
events AS (
    SELECT slot_name AS source_slot, lsn AS source_lsn, xid AS source_xid, data,
           md5(data) AS change_hash, min(received_at) AS arrival,
           nullif(regexp_extract(data,
               '^table oltp\.(customers|authors|books|orders|order_items): ', 1), '')
               AS source_table,
           regexp_replace(data, '^table oltp\.\w+: ', '') AS body,
           CASE WHEN source_table IS NOT NULL
                THEN nullif(regexp_extract(body, '^(INSERT|UPDATE|DELETE):', 1), '')
           END AS operation,
           {lsn_position_sql("lsn")} AS place
    FROM wal_changes GROUP BY slot_name, lsn, xid, data),
bronze AS (SELECT * FROM events WHERE operation IS NOT NULL)"""

_LOG_ORDER_DESC = (
    "place DESC, data DESC, source_xid DESC, source_slot DESC, source_lsn DESC"
)
_EVENT_KEY = "source_slot, source_lsn, source_xid, change_hash"
_TEXT_COLUMNS = (
    """full_name email country city segment author_name author_country title isbn genre
    publisher order_status gift_note""".split()
)
_ID_COLUMNS = "customer_id author_id book_id order_id order_item_id".split()

_CHANGES_CTE = f"""{EVENTS_CTE},
images AS MATERIALIZED (
    SELECT *, {_field_pairs_sql("new_text")} AS image, {_field_pairs_sql("old_text")} AS old_image
    FROM (SELECT *, regexp_extract(body, $re$^{_UPDATE_PATTERN}$$re$, 1) AS old_text,
                 regexp_extract(body, $re$^{_UPDATE_PATTERN}$$re$, 2)
                     || regexp_extract(body, $re$^{_INSERT_DELETE_PATTERN}$$re$, 1) AS new_text
          FROM bronze)
    WHERE new_text <> ''),
changes AS MATERIALIZED (
    SELECT *,
           {", ".join(f"{_numeric_field_sql(name)} AS {name}" for name in _ID_COLUMNS)},
           {", ".join(f"{_text(name)} AS {name}" for name in _TEXT_COLUMNS)},
           {_numeric_field_sql("quantity", "INTEGER")} AS quantity,
           {_numeric_field_sql("price", "DECIMAL(9, 2)")} AS price,
           {_numeric_field_sql("price_each", "DECIMAL(9, 2)")} AS price_each,
           {day_sql(_text("published_at"))} AS published_at,
           {instant_sql(_text("placed_at"))} AS placed_at,
           {instant_sql(_text("created_at"))} AS created_at,
           {instant_sql(_text("updated_at"))} AS updated_at,
           CASE source_table WHEN 'customers' THEN customer_id WHEN 'authors' THEN author_id
                WHEN 'books' THEN book_id WHEN 'orders' THEN order_id
                ELSE order_item_id END AS row_key
    FROM images)"""


def _key_exists_sql(key: str, stored_table: str, source_table: str) -> str:
    return f"""{key} IN (SELECT {key} FROM {stored_table} UNION
        SELECT row_key FROM changes WHERE source_table = '{source_table}' AND row_key IS NOT NULL)"""


RULE_CHECKS_CTE = f"""{_CHANGES_CTE},
ruled AS MATERIALIZED (
    SELECT *, CASE
        WHEN NOT list_has_all([f.name FOR f IN image], CASE source_table
            WHEN 'customers' THEN ['customer_id', 'full_name', 'email', 'segment']
            WHEN 'authors' THEN ['author_id', 'author_name', 'author_country']
            WHEN 'books' THEN ['book_id', 'author_id', 'title', 'isbn', 'genre', 'publisher',
                               'price', 'published_at']
            WHEN 'orders' THEN ['order_id', 'customer_id', 'order_status', 'placed_at']
            ELSE ['order_item_id', 'order_id', 'book_id', 'quantity', 'price_each'] END)
            THEN 'SCHEMA_MISMATCH'
        WHEN source_table = 'books' AND published_at IS NULL AND {_text("published_at")} NOT NULL
          OR source_table = 'orders' AND placed_at IS NULL AND {_text("placed_at")} NOT NULL
            THEN 'INVALID_DATE'
        WHEN row_key IS NULL OR CASE source_table
            WHEN 'customers' THEN full_name || email || segment
            WHEN 'authors' THEN author_name || author_country
            WHEN 'books' THEN title || author_id || isbn || genre || publisher || price
                              || published_at
            WHEN 'orders' THEN order_status || customer_id || placed_at
            ELSE '' || order_id || book_id || quantity || price_each END IS NULL
            THEN 'MISSING_REQUIRED_FIELD'
        WHEN source_table = 'customers' AND segment NOT IN ('RETAIL', 'PREMIUM', 'BUSINESS')
          OR source_table = 'orders'
             AND order_status NOT IN ('NEW', 'PAID', 'SHIPPED', 'CANCELLED', 'REFUNDED')
            THEN 'INVALID_STATUS'
        WHEN source_table = 'customers' AND len(string_split(email, '@')) <> 2 THEN 'INVALID_EMAIL'
        WHEN source_table = 'order_items' AND quantity <= 0 THEN 'INVALID_QUANTITY'
        WHEN source_table = 'order_items' AND price_each <= 0
          OR source_table = 'books' AND price <= 0 THEN 'INVALID_PRICE'
        WHEN source_table = 'books' AND length(isbn) <> 13 THEN 'SCHEMA_MISMATCH'
        END AS error_type
    FROM changes)"""

VALIDATED_CTE = f"""{RULE_CHECKS_CTE},
checked AS MATERIALIZED (
    SELECT * REPLACE (coalesce(error_type, CASE WHEN NOT CASE source_table
        WHEN 'books' THEN {_key_exists_sql("author_id", "authors", "authors")}
        WHEN 'orders' THEN {_key_exists_sql("customer_id", "shop_customers", "customers")}
        WHEN 'order_items' THEN {_key_exists_sql("order_id", "shop_orders", "orders")}
                            AND {_key_exists_sql("book_id", "books", "books")}
        END THEN 'FK_NOT_FOUND' END) AS error_type)
    FROM ruled)"""


def merged_sql(
    stored_table: str, source_table: str, columns: str, validated_cte: str = "checked"
) -> str:
    """Build SQL that upserts each key's latest valid change; ``columns`` must list the key first."""
    key = columns.split(",")[0]
    valid_changes = (
        f"{validated_cte} WHERE source_table = '{source_table}' AND error_type IS NULL"
    )
    return f"""
    SELECT {columns}, updated_at, source_lsn, is_deleted, deleted_at
    FROM {stored_table} WHERE {key} NOT IN (SELECT row_key FROM {valid_changes})
    UNION ALL
    SELECT {columns}, updated_at, source_lsn, operation = 'DELETE',
           CASE WHEN operation = 'DELETE' THEN arrival END
    FROM {valid_changes} QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY {_LOG_ORDER_DESC}) = 1"""


ORDER_COLUMNS = "order_id, customer_id, order_status, placed_at"
ITEM_COLUMNS = "order_item_id, order_id, book_id, quantity, price_each"
CUSTOMER_COLUMNS = "customer_id, full_name, email, country, city, segment"
AUTHOR_COLUMNS = "author_id, author_name, author_country"
BOOK_COLUMNS = "book_id, author_id, title, isbn, genre, publisher, price, published_at"
MERGED_CUSTOMERS = merged_sql("shop_customers", "customers", CUSTOMER_COLUMNS)
MERGED_AUTHORS = merged_sql("authors", "authors", AUTHOR_COLUMNS)
MERGED_BOOKS = merged_sql("books", "books", BOOK_COLUMNS)
MERGED_ORDERS = merged_sql("shop_orders", "orders", ORDER_COLUMNS)
MERGED_ITEMS = merged_sql("order_items", "order_items", ITEM_COLUMNS)

SILVER_CUSTOMERS_MERGE_SQL = f"WITH {VALIDATED_CTE} {MERGED_CUSTOMERS}"
SILVER_AUTHORS_MERGE_SQL = f"WITH {VALIDATED_CTE} {MERGED_AUTHORS}"
SILVER_BOOKS_MERGE_SQL = f"WITH {VALIDATED_CTE} {MERGED_BOOKS}"
SILVER_ORDERS_MERGE_SQL = f"WITH {VALIDATED_CTE} {MERGED_ORDERS}"
SILVER_ORDER_ITEMS_MERGE_SQL = f"WITH {VALIDATED_CTE} {MERGED_ITEMS}"

WAL_BRONZE_INGEST_SQL = f"""
WITH {EVENTS_CTE}
SELECT source_slot, source_lsn, source_xid, 'oltp' AS source_schema, source_table, operation,
       data AS raw_change, change_hash, arrival AS ingested_at
FROM bronze
"""

WAL_CONSUMER_RESUME_SQL = f"""
WITH {EVENTS_CTE}
SELECT source_slot AS slot_name, source_lsn AS last_lsn, source_xid AS last_xid,
       count(*) OVER (PARTITION BY source_slot) AS events_stored
FROM bronze QUALIFY row_number() OVER (PARTITION BY source_slot ORDER BY {_LOG_ORDER_DESC}) = 1
"""

BRONZE_ORDERS_TYPED_SQL = f"""
WITH {_CHANGES_CTE}
SELECT {_EVENT_KEY}, operation, order_id, customer_id, order_status,
       {_text("order_status", "old_image")} AS old_order_status,
       placed_at, created_at, updated_at, gift_note
FROM changes WHERE source_table = 'orders'
"""

BRONZE_RETENTION_PURGE_SQL = f"""
WITH {EVENTS_CTE},
aged AS (SELECT *, arrival < max(arrival) OVER () - INTERVAL 2160 HOUR AS expired FROM bronze)
SELECT source_table, count(*) FILTER (expired) AS events_deleted,
       count(*) FILTER (NOT expired) AS events_kept,
       min(arrival) FILTER (NOT expired) AS oldest_kept
FROM aged GROUP BY source_table
"""

WAL_QUALITY_ERRORS_SQL = f"""
WITH {VALIDATED_CTE}
SELECT source_slot, source_lsn, source_xid, e.source_table, CAST(row_key AS TEXT) AS business_key,
       CASE WHEN e.operation IS NULL THEN 'UNKNOWN_OPERATION' WHEN c.data IS NULL THEN 'PARSE_ERROR'
            ELSE c.error_type END AS error_type,
       e.data AS raw_payload
FROM events e LEFT JOIN checked c USING ({_EVENT_KEY})
WHERE e.source_table IS NOT NULL AND (c.data IS NULL OR c.error_type IS NOT NULL)
"""

WAL_RUN_LOG_SQL = f"""
WITH {VALIDATED_CTE},
firsts AS (
    SELECT source_slot AS slot_name, {utc_day_sql("e.arrival")} AS run_date, count(*) AS seen,
           count(*) FILTER (c.data IS NOT NULL AND c.error_type IS NULL) AS written,
           count(*) FILTER (e.source_table IS NULL) AS skipped
    FROM events e LEFT JOIN checked c USING ({_EVENT_KEY}) GROUP BY 1, 2),
runs AS (
    SELECT slot_name, run_date, rows_read, coalesce(written, 0) AS rows_written,
           coalesce(seen - written - skipped, 0) AS rows_failed,
           coalesce(skipped, 0) AS rows_skipped, rows_read - coalesce(seen, 0) AS duplicate_rows
    FROM (SELECT slot_name, {utc_day_sql("received_at")} AS run_date, count(*) AS rows_read
          FROM wal_changes GROUP BY 1, 2) LEFT JOIN firsts USING (slot_name, run_date))
SELECT slot_name, run_date,
       CASE WHEN rows_failed = 0 THEN 'SUCCESS' WHEN rows_written > 0 THEN 'PARTIAL'
            ELSE 'FAILED' END AS status,
       rows_read, rows_written, rows_failed, rows_skipped, duplicate_rows
FROM runs
"""

WAL_UPDATE_AUDIT_SQL = f"""
WITH {_CHANGES_CTE},
named AS (
    SELECT *, unnest(list_distinct([f.name FOR f IN image || old_image])) AS column_name
    FROM images WHERE operation = 'UPDATE')
SELECT {_EVENT_KEY}, source_table, column_name,
       [f.value FOR f IN old_image IF f.name = column_name][1] AS old_value,
       [f.value FOR f IN image IF f.name = column_name][1] AS new_value
FROM named WHERE column_name <> 'updated_at' AND old_value IS DISTINCT FROM new_value
"""

WAREHOUSE_FRESHNESS_REPORT_SQL = f"""
WITH {EVENTS_CTE},
stored (source_table, stored_rows, deleted_rows, last_loaded_at) AS (
    SELECT 'customers', count(*), count(*) FILTER (is_deleted), max(loaded_at) FROM shop_customers
    UNION ALL SELECT 'authors', count(*), count(*) FILTER (is_deleted), max(loaded_at) FROM authors
    UNION ALL SELECT 'books', count(*), count(*) FILTER (is_deleted), max(loaded_at) FROM books
    UNION ALL
    SELECT 'orders', count(*), count(*) FILTER (is_deleted), max(loaded_at) FROM shop_orders
    UNION ALL
    SELECT 'order_items', count(*), count(*) FILTER (is_deleted), max(loaded_at) FROM order_items)
SELECT source_table, stored_rows, deleted_rows, last_loaded_at,
       count(arrival) AS bronze_events, max(arrival) AS last_arrival,
       count(arrival) FILTER (last_loaded_at IS NULL OR arrival > last_loaded_at) AS pending_events,
       CASE WHEN last_arrival <= last_loaded_at THEN 0
            ELSE (epoch_us(last_arrival) - epoch_us(last_loaded_at)) // 60000000 END AS lag_minutes,
       coalesce(pending_events = 0 OR lag_minutes <= 60, false) AS is_fresh
FROM stored LEFT JOIN bronze USING (source_table) GROUP BY 1, 2, 3, 4
"""


def _old_value_sql(name: str) -> str:
    if name.endswith("_at"):
        return (day_sql if name == "published_at" else instant_sql)(
            _text(name, "old_image")
        )
    if name in _TEXT_COLUMNS:
        return _text(name, "old_image")
    sql_type = (
        "BIGINT"
        if name in _ID_COLUMNS
        else "INTEGER" if name == "quantity" else "DECIMAL(9, 2)"
    )
    return _numeric_field_sql(name, sql_type, "old_image")


def _drift_sql(stored_table: str, source_table: str, columns: str) -> str:
    column_names = columns.split(", ")
    diff_exprs = ", ".join(
        f"""CASE WHEN held.{name} IS DISTINCT FROM
            if(operation = 'UPDATE', {_old_value_sql(name)}, {name}) THEN '{name}' END"""
        for name in sorted(column_names)
    )
    image, stored_row = (
        ", ".join(f"'{name}': {alias}.{name}" for name in column_names)
        for alias in "cs"
    )
    return f"""
    SELECT source_slot, source_lsn, source_xid, data, source_table, row_key, operation,
           held IS NOT NULL AS is_held, concat_ws(',', {diff_exprs}) AS differing
    FROM (SELECT c.*, CASE
              WHEN lag(operation) OVER w <> 'DELETE' THEN lag({{{image}}}) OVER w
              WHEN lag(operation) OVER w IS NULL AND NOT s.is_deleted THEN {{{stored_row}}}
              END AS held
          FROM checked c LEFT JOIN {stored_table} s ON s.{column_names[0]} = row_key
          WHERE source_table = '{source_table}' AND error_type IS NULL
          WINDOW w AS (
              PARTITION BY row_key ORDER BY place, data, source_xid, source_slot, c.source_lsn))"""


SILVER_DRIFT_AUDIT_SQL = f"""
WITH {VALIDATED_CTE},
replayed AS (
    {_drift_sql("shop_customers", "customers", CUSTOMER_COLUMNS)}
    UNION ALL {_drift_sql("authors", "authors", AUTHOR_COLUMNS)}
    UNION ALL {_drift_sql("books", "books", BOOK_COLUMNS)}
    UNION ALL {_drift_sql("shop_orders", "orders", ORDER_COLUMNS)}
    UNION ALL {_drift_sql("order_items", "order_items", ITEM_COLUMNS)})
SELECT source_slot, source_lsn, source_xid, data AS raw_change, source_table,
       row_key AS business_key,
       CASE WHEN operation = 'INSERT' THEN if(is_held, 'ALREADY_PRESENT', NULL)
            WHEN NOT is_held THEN 'ROW_MISSING'
            WHEN differing <> '' THEN 'VALUES_DIFFER' END AS finding,
       if(finding = 'VALUES_DIFFER', differing, NULL) AS differing_columns
FROM replayed WHERE finding IS NOT NULL
"""
