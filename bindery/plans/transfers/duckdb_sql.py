"""DuckDB reference queries that define the expected output of the transfer jobs."""

from __future__ import annotations

from bindery.functions.duckdb_sql import json_integer_sql, json_object_sql

MOVEMENTS_CTE = f"""
parsed AS (
    SELECT *, {json_integer_sql("doc", "$.fromAccountId")} AS payer,
           {json_integer_sql("doc", "$.toAccountId")} AS payee,
           {json_integer_sql("doc", "$.accountId")} AS owner,
           try_cast(CAST(json_extract(doc, '$.amount') AS TEXT) AS DECIMAL(38, 20)) AS exact,
           CASE WHEN exact = round(exact, 2) THEN try_cast(exact AS DECIMAL(12, 2)) END AS amount
    FROM (SELECT *, {json_object_sql("payload")} AS doc FROM outbox_events)),
steps AS (
    FROM parsed WHERE aggregate_type = 'TRANSFER' AND event_type IN (
        'TransferRequested', 'MoneyDebited', 'MoneyCredited', 'MoneyCreditFailed',
        'MoneyRefunded', 'TransferCompleted', 'TransferFailed')
    QUALIFY event_id = min(event_id) OVER (PARTITION BY aggregate_id, event_type)),
taken AS (SELECT aggregate_id, list(event_type) AS types FROM steps GROUP BY aggregate_id),
movements AS (
    SELECT *, CASE WHEN kind = 'debited' THEN -amount ELSE amount END AS signed
    FROM (SELECT owner AS account_id, 'deposited' AS kind, amount, created_at FROM parsed
          WHERE aggregate_type = 'ACCOUNT' AND event_type = 'AccountBalanceChanged'
          UNION ALL
          SELECT payer, 'debited', amount, created_at FROM steps WHERE event_type = 'MoneyDebited'
          UNION ALL
          SELECT payee, 'credited', amount, created_at FROM steps WHERE event_type = 'MoneyCredited'
          UNION ALL
          SELECT payer, 'refunded', amount, created_at FROM steps
          WHERE event_type = 'MoneyRefunded')
    WHERE account_id IS NOT NULL AND amount IS NOT NULL)"""

TRANSFER_STATUS_REPLAY_SQL = f"""
WITH {MOVEMENTS_CTE},
last_steps AS (FROM steps QUALIFY event_id = max(event_id) OVER (PARTITION BY aggregate_id))
SELECT aggregate_id AS transfer_id, r.payer AS from_account_id, r.payee AS to_account_id, r.amount,
       CASE WHEN l.event_type = 'TransferRequested' THEN 'PENDING'
            WHEN l.event_type IN ('MoneyDebited', 'MoneyCreditFailed') THEN 'DEBITED'
            WHEN l.event_type = 'TransferFailed' THEN 'FAILED'
            WHEN l.event_type = 'MoneyRefunded' THEN 'COMPENSATED' ELSE 'COMPLETED' END AS status,
       l.created_at AS updated_at,
       len(list_intersect(types, ['MoneyCredited', 'MoneyRefunded']))
           <= len(list_intersect(types, ['MoneyDebited']))
           AND coalesce(r.payer <> r.payee, true) AS is_consistent
FROM last_steps l JOIN taken USING (aggregate_id)
LEFT JOIN (FROM steps WHERE event_type = 'TransferRequested') r USING (aggregate_id)
"""

ACCOUNT_LEDGER_REPLAY_SQL = f"""
WITH {MOVEMENTS_CTE}
SELECT account_id, coalesce(sum(amount) FILTER (kind = 'deposited'), 0) AS deposited,
       coalesce(sum(amount) FILTER (kind = 'debited'), 0) AS debited,
       coalesce(sum(amount) FILTER (kind = 'credited'), 0) AS credited,
       coalesce(sum(amount) FILTER (kind = 'refunded'), 0) AS refunded, sum(signed) AS balance
FROM movements GROUP BY account_id
"""

SAGA_DEBIT_PENDING_SQL = f"""
WITH RECURSIVE {MOVEMENTS_CTE},
queue AS MATERIALIZED (
    SELECT aggregate_id, payer, amount,
           row_number() OVER (PARTITION BY payer ORDER BY created_at, event_id) AS turn
    FROM steps JOIN taken USING (aggregate_id)
    WHERE types = ['TransferRequested'] AND amount > 0 AND payer <> payee),
turns AS (
    SELECT payer, CAST(0 AS BIGINT) AS turn, false AS granted, coalesce(sum(signed), 0) AS balance
    FROM (SELECT DISTINCT payer FROM queue) LEFT JOIN movements ON account_id = payer GROUP BY payer
    UNION ALL
    SELECT q.payer, q.turn, amount <= balance,
           CASE WHEN amount <= balance THEN balance - amount ELSE balance END
    FROM turns t JOIN queue q ON q.payer = t.payer AND q.turn = t.turn + 1)
SELECT aggregate_id AS transfer_id, payer AS from_account_id, amount,
       CASE WHEN granted THEN 'DEBITED' ELSE 'PENDING' END AS status, balance AS balance_after
FROM queue JOIN turns USING (payer, turn)
"""

SAGA_SETTLE_DEBITED_SQL = f"""
WITH {MOVEMENTS_CTE},
due AS (
    SELECT aggregate_id, payer, payee, amount, list_contains(types, 'MoneyCreditFailed') AS refund
    FROM steps JOIN taken USING (aggregate_id)
    WHERE event_type = 'MoneyDebited' AND payer NOT NULL AND payee NOT NULL AND amount NOT NULL
      AND NOT list_has_any(
          types, ['MoneyCredited', 'MoneyRefunded', 'TransferCompleted', 'TransferFailed']))
SELECT 'TRANSFER' AS aggregate_type, aggregate_id,
       if(refund, 'MoneyRefunded', 'MoneyCredited') AS event_type,
       '{{"transferId":' || aggregate_id || ',"fromAccountId":' || payer || ',"toAccountId":'
           || payee || ',"amount":' || amount || if(refund, ',"reason":"Credit failed"', '') || '}}'
           AS payload,
       'NEW' AS status, if(refund, 'COMPENSATED', 'COMPLETED') AS transfer_status,
       if(refund, payer, payee) AS account_id
FROM due
"""

OUTBOX_RELAY_SQL = """
SELECT event_id, aggregate_id, event_type, if(o.status = 'NEW', 'PUBLISHED', o.status) AS status,
       if(o.status = 'NEW', max(created_at) OVER (), published_at) AS published_at, retry_count,
       o.status = 'NEW' AS published_now
FROM outbox_events o
"""
