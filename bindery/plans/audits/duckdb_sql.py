"""DuckDB reference queries for the expected output of the audit jobs, excluding error messages."""

from __future__ import annotations

_KEYS = {
    "shop_customers": "customer_id",
    "authors": "author_id",
    "books": "book_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
}
_RULE_VIOLATIONS = (
    (
        "shop_customers",
        "segment",
        "NOT IN ('RETAIL', 'PREMIUM', 'BUSINESS')",
        "INVALID_STATUS",
    ),
    ("shop_customers", "email", "NOT SIMILAR TO '[^@]*@[^@]*'", "INVALID_EMAIL"),
    ("books", "isbn", "NOT SIMILAR TO '(?s).{13}'", "SCHEMA_MISMATCH"),
    ("books", "price", "<= 0", "INVALID_PRICE"),
    (
        "shop_orders",
        "order_status",
        "NOT IN ('NEW', 'PAID', 'SHIPPED', 'CANCELLED', 'REFUNDED')",
        "INVALID_STATUS",
    ),
    ("order_items", "quantity", "<= 0", "INVALID_QUANTITY"),
    ("order_items", "price_each", "<= 0", "INVALID_PRICE"),
    *((table, "deleted_at", "IS NULL = is_deleted", "INVALID_DATE") for table in _KEYS),
)
_FOREIGN_KEYS = (
    ("books", "author_id", "authors"),
    ("authors", "mentor_id", "authors"),
    ("shop_orders", "customer_id", "shop_customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "book_id", "books"),
)

SILVER_RULE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, {_KEYS[table]} AS business_key,
               '{column}' AS column_name, '{error_type}' AS error_type
        FROM {table} WHERE {column} {predicate}"""
    for table, column, predicate, error_type in _RULE_VIOLATIONS
)

FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS source_table, c.{_KEYS[child]} AS business_key,
               '{column}' AS column_name, c.{column} AS parent_id,
               CASE WHEN p.is_deleted THEN 'DELETED' ELSE 'MISSING' END AS parent_state
        FROM {child} c LEFT JOIN {parent} p ON p.{_KEYS[parent]} = c.{column}
        WHERE NOT c.is_deleted AND c.{column} IS NOT NULL AND coalesce(p.is_deleted, true)"""
    for child, column, parent in _FOREIGN_KEYS
)

DUPLICATE_BUSINESS_KEYS_SQL = """
SELECT * EXCLUDE (is_deleted),
       count(*) OVER (PARTITION BY source_table, business_key) AS occurrences
FROM (SELECT 'shop_customers' AS source_table, customer_id AS row_id,
             lower(email) AS business_key, is_deleted FROM shop_customers
      UNION ALL SELECT 'books', book_id, isbn, is_deleted FROM books
      UNION ALL
      SELECT 'order_items', order_item_id, order_id || ':' || book_id, is_deleted FROM order_items)
WHERE NOT is_deleted QUALIFY occurrences > 1
"""
