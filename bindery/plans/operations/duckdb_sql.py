"""DuckDB reference queries defining the expected output of the run log jobs."""

from __future__ import annotations

from bindery.plans.changelog.duckdb_sql import EVENTS_CTE, lsn_position_sql

_RUNS_CTE = """
runs AS (
    SELECT *, greatest(started_at, finished_at) AS activity, max(activity) OVER () AS report_time,
           CASE WHEN status IN ('SUCCESS', 'PARTIAL', 'FAILED') AND finished_at >= started_at
                THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 END AS seconds
    FROM pipeline_runs)"""

_ROW_COUNTS = ", ".join(
    f"CAST(sum(coalesce({name}, 0)) AS DECIMAL(38, 0)) AS {name}"
    for name in ("rows_read", "rows_written", "rows_failed", "duplicate_rows")
)

PIPELINE_HEALTH_REPORT_SQL = f"""
WITH {_RUNS_CTE}
SELECT layer, pipeline_name, count(*) AS runs,
       count(*) FILTER (status = 'SUCCESS') AS successful_runs,
       count(*) FILTER (status = 'PARTIAL') AS partial_runs,
       count(*) FILTER (status = 'FAILED') AS failed_runs,
       count(*) FILTER (status = 'RUNNING') AS running_runs,
       last(status ORDER BY started_at, run_id) AS last_status, {_ROW_COUNTS},
       avg(seconds) AS avg_seconds, max(seconds) AS max_seconds,
       max(finished_at) FILTER (status = 'SUCCESS' AND seconds NOT NULL) AS last_success_at,
       coalesce(last_success_at >= max(report_time) - INTERVAL 60 MINUTE, false) AS is_fresh
FROM runs GROUP BY GROUPING SETS ((layer, pipeline_name), (layer))
"""

MONTHLY_AVAILABILITY_REPORT_SQL = f"""
WITH {_RUNS_CTE},
gaps AS (
    SELECT pipeline_name, status = 'FAILED' AS down, finished_at AT TIME ZONE 'UTC' AS opens,
           coalesce(lead(finished_at) OVER w, report_time) AT TIME ZONE 'UTC' AS closes,
           count(*) FILTER (status <> 'FAILED') OVER w AS outage
    FROM runs WHERE seconds NOT NULL
    WINDOW w AS (PARTITION BY pipeline_name ORDER BY finished_at, run_id)),
parts AS (
    SELECT *, epoch_us(least(closes, month + INTERVAL 1 MONTH))
            - epoch_us(greatest(opens, month)) AS micros
    FROM (SELECT *, unnest(generate_series(
              CAST(date_trunc('month', opens) AS TIMESTAMP), closes, INTERVAL 1 MONTH)) AS month
          FROM gaps)),
months AS (
    SELECT pipeline_name, CAST(month AS DATE) AS month_start, sum(micros) AS observed,
           sum(if(down, micros, 0)) AS lost, count(DISTINCT outage) FILTER (down) AS outages
    FROM parts WHERE micros > 0 GROUP BY ALL)
SELECT pipeline_name, month_start, observed / 1e6 AS observed_seconds, lost / 1e6 AS down_seconds,
       outages, 100 * (observed - lost) / observed AS availability_pct,
       100 * lost <= observed AS meets_sla
FROM months
"""

CONSUMER_OFFSET_LAG_SQL = f"""
WITH {EVENTS_CTE},
reached AS (
    SELECT pipeline_name, slot_name, last_lsn, finished_at, {lsn_position_sql("last_lsn")} AS offset_at
    FROM pipeline_runs WHERE status IN ('SUCCESS', 'PARTIAL') AND last_lsn NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pipeline_name, slot_name ORDER BY offset_at DESC, run_id DESC) = 1)
SELECT pipeline_name AS consumer_name, slot_name, last_lsn, finished_at AS updated_at,
       count(place) AS pending_events, min(arrival) AS oldest_pending_at,
       CAST(coalesce(max(place - coalesce(offset_at, 0)), 0) AS DECIMAL(20, 0)) AS lag_bytes
FROM (SELECT DISTINCT pipeline_name, slot_name FROM pipeline_runs WHERE slot_name NOT NULL)
LEFT JOIN reached USING (pipeline_name, slot_name)
LEFT JOIN bronze ON source_slot = slot_name AND (offset_at IS NULL OR place > offset_at)
GROUP BY ALL
"""

RUN_LOG_RETENTION_PURGE_SQL = f"""
WITH {_RUNS_CTE}
SELECT layer, pipeline_name, count(*) FILTER (expired) AS runs_deleted,
       count(*) FILTER (NOT expired) AS runs_kept, min(activity) FILTER (NOT expired) AS oldest_kept
FROM (SELECT *, activity < report_time - INTERVAL 4320 HOUR AS expired FROM runs) GROUP BY ALL
"""
