"""CDC monitoring: daily load metrics, column-level update auditing, and table freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    concat,
    expr,
    inline,
    lit,
    struct,
    transform,
)

from bindery.functions import wal
from bindery.functions.columns import is_distinct_from
from bindery.functions.dates import MICROS_PER_MINUTE, utc_date
from bindery.jobs import job
from bindery.operators.merge import union_all
from bindery.plans.changelog.changes import (
    ValidatedEvents,
    field_text,
    with_image_fields,
)
from bindery.plans.changelog.errors import validate_full_log
from bindery.plans.changelog.events import (
    EVENT_KEY,
    is_table_event,
    get_row_event_arrivals,
    get_table_events,
)
from bindery.plans.entities import ENTITIES
from bindery.plans.metadata import run_status
from bindery.sources.inputs import ShopTables, read_table
from bindery.sources.scratch import materialize
from bindery.sources.warehouse import Warehouse

FRESHNESS_LIMIT_MINUTES = 60


def summarize_daily_runs(log: DataFrame, validated: ValidatedEvents) -> DataFrame:
    """Count rows by outcome per replication slot and day, dating events by their first arrival."""
    skipped_events = (
        log.where(~is_table_event(ENTITIES))
        .groupBy("slot_name", "lsn", "xid", "data")
        .agg(F.min("received_at").alias("received_at"))
    )
    first_delivery = ("source_slot AS slot_name", "ingested_at AS received_at")
    outcomes = union_all(
        [
            log.selectExpr("slot_name", "received_at", "'read' AS tally"),
            skipped_events.selectExpr("slot_name", "received_at", "'skipped' AS tally"),
            validated.valid.selectExpr(*first_delivery, "'written' AS tally"),
            validated.rejected.selectExpr(*first_delivery, "'failed' AS tally"),
        ]
    )
    metrics = ("read", "written", "failed", "skipped")
    runs = outcomes.groupBy("slot_name", utc_date("received_at").alias("run_date")).agg(
        *(expr(f"count_if(tally = '{metric}') AS rows_{metric}") for metric in metrics)
    )
    return runs.select(
        "slot_name",
        "run_date",
        run_status().alias("status"),
        *(f"rows_{metric}" for metric in metrics),
        expr("rows_read - rows_written - rows_failed - rows_skipped AS duplicate_rows"),
    )


def find_changed_columns(
    events: DataFrame, ignore: tuple[str, ...] = ("updated_at",)
) -> DataFrame:
    """Return one row per changed column of each well-formed update, comparing values as text."""
    updates = events.where("operation = 'UPDATE'")
    for prefix, get_image in (("old", wal.old_image), ("new", wal.new_image)):
        updates = with_image_fields(updates, prefix, get_image("raw_change"))

    column_names = array_except(concat("old_names", "new_names"), lit(list(ignore)))
    value_pairs = transform(
        column_names,
        lambda name: struct(
            name.alias("column_name"),
            field_text("old", name).alias("old_value"),
            field_text("new", name).alias("new_value"),
        ),
    )
    changed_fields = F.filter(
        value_pairs,
        lambda field: is_distinct_from(field["old_value"], field["new_value"]),
    )
    return updates.select(*EVENT_KEY, "source_table", inline(changed_fields))


def freshness(shop: ShopTables, events: DataFrame, max_lag_minutes: int) -> DataFrame:
    """Compute the lag between each shop table's last load and its latest change event."""
    table_stats = materialize(
        union_all(
            entity.rows_in(shop).selectExpr(
                f"'{entity.name}' AS source_table",
                "count(*) AS stored_rows",
                "count_if(is_deleted) AS deleted_rows",
                "max(loaded_at) AS last_loaded_at",
            )
            for entity in ENTITIES
        )
    )
    event_stats = (
        events.join(table_stats, "source_table", "left")
        .groupBy("source_table")
        .agg(
            expr("count(*) AS events"),
            expr("max(ingested_at) AS last_arrival"),
            expr(
                "count_if(last_loaded_at IS NULL OR ingested_at > last_loaded_at) AS pending"
            ),
        )
    )
    lag = f"(unix_micros(last_arrival) - unix_micros(last_loaded_at)) div {MICROS_PER_MINUTE}"
    report = table_stats.join(event_stats, "source_table", "left").selectExpr(
        *table_stats.columns,
        "coalesce(events, 0) AS bronze_events",
        "last_arrival",
        "coalesce(pending, 0) AS pending_events",
        f"if(last_arrival < last_loaded_at, 0, {lag}) AS lag_minutes",
    )
    is_fresh = expr(f"(pending_events = 0 OR lag_minutes <= {max_lag_minutes}) IS TRUE")
    return report.withColumn("is_fresh", is_fresh)


@job
def wal_run_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Record read, written, failed, skipped and duplicate row counts per slot and day."""
    run_log = Warehouse(spark, target).table("daily_loads", ["slot_name", "run_date"])
    log = read_table(spark, data_dir, "wal_changes")
    run_log.upsert(summarize_daily_runs(log, validate_full_log(spark, data_dir)))
    return run_log.read()


@job
def wal_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns changed by each update in the log, with their old and new values."""
    return find_changed_columns(
        get_table_events(read_table(spark, data_dir, "wal_changes"))
    )


@job
def warehouse_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's lag behind the change log against the 60-minute freshness limit."""
    events = get_row_event_arrivals(read_table(spark, data_dir, "wal_changes"))
    return freshness(ShopTables.read(spark, data_dir), events, FRESHNESS_LIMIT_MINUTES)
