"""Tables maintained from the contact topic: messages, current state, SCD2 history and feed lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, timestamp_micros, unix_micros

from bindery.functions.columns import ColumnLike
from bindery.functions.dates import utc_hour
from bindery.jobs import job
from bindery.operators.merge import (
    BEFORE_COL,
    among,
    get_latest_records,
    filter_new_keys,
    compute_changes,
)
from bindery.operators.quality import ErrorType, Rule
from bindery.operators.scd import VALIDITY_COLUMNS, Scd2Spec
from bindery.plans.metadata import log_errors, build_rule_errors
from bindery.sources.partitioning import BY_LOAD_DAY, Partitioning
from bindery.sources.scratch import materialize, stage
from bindery.sources.table import Table
from bindery.sources.warehouse import Warehouse
from bindery.streaming.messages import (
    CHANGE_KEY,
    CONTACT_ATTRIBUTES,
    MESSAGE_KEY,
    decode,
    get_message_dedup_ordering,
    get_valid_changes,
)
from bindery.streaming.runner import Feed, replay

LAG_TARGET_MS = 5 * 60 * 1000

# Recent changes have nearby LSNs, so each batch affects only a few partitions.
_BY_LSN_RANGE = Partitioning.by_range("source_lsn", 1 << 36)
_VALID_SOURCE_TIME_RULE = Rule(
    "source.ts_ms",
    "source_time IS NOT NULL",
    ErrorType.INVALID_DATE,
    "the source time is outside the years 1 to 9999",
)


def _get_message_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(name, MESSAGE_KEY, partitioning=BY_LOAD_DAY)


def _get_change_ordering() -> list[ColumnLike]:
    return ["source_lsn", *get_message_dedup_ordering()]


def _filter_new_messages(messages: DataFrame, *tables: Table) -> DataFrame:
    """Deduplicate messages and drop those already stored in any of ``tables``."""
    new_messages_df = messages.dropDuplicates(list(MESSAGE_KEY))
    # Offsets increase monotonically, so files from earlier batches can be skipped.
    offset_filter = col("topic_offset") >= messages.agg(F.min("topic_offset")).scalar()
    for table in tables:
        if table.exists():
            new_messages_df = filter_new_keys(
                new_messages_df, table.read().where(offset_filter), MESSAGE_KEY
            )
    return new_messages_df


class DecodedMessages:
    """Deduplicated messages, with valid ones in ``table`` and invalid ones in ``rejected``."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = _get_message_table(warehouse, "contact_messages")
        self.rejected = _get_message_table(warehouse, "contact_messages_rejected")

    def apply(self, messages: DataFrame) -> None:
        """Decode and append the messages that are not already stored."""
        tables = {"usable": self.table, "rejected": self.rejected}
        outcome = expr("if(error_type IS NULL, 'usable', 'rejected')")
        decoded_df = decode(
            _filter_new_messages(messages, *tables.values())
        ).withColumn("outcome", outcome)
        self.warehouse.append_split(self.table.name, decoded_df, "outcome", tables)

    def read(self) -> DataFrame:
        """Return the valid decoded messages without ingestion and validation metadata."""
        metadata_columns = (
            "received_at",
            "error_type",
            "error_message",
            "rejected_value",
            "outcome",
        )
        return self.table.read().drop(*metadata_columns)


def current_contacts(messages: DataFrame) -> DataFrame:
    """Return the latest state of each contact by LSN, treating deletes as soft deletes.

    On a stream, this keeps one row per contact in the state store and emits the contacts affected
    by each micro-batch.
    """
    latest_df = get_latest_records(
        get_valid_changes(messages), ["id"], _get_change_ordering()
    )
    deleted_at = "if(is_deleted, source_time, NULL) AS deleted_at"
    state_columns = ("id", *CONTACT_ATTRIBUTES, "source_lsn", "is_deleted", deleted_at)
    return latest_df.selectExpr(*state_columns, *MESSAGE_KEY)


class ContactHistory:
    """SCD Type 2 contact history, backed by a table of all contact changes.

    Each batch rebuilds a contact's history only from the last version that began before its
    earliest new change, so the cost depends on how late changes are, not on history length.
    """

    _VERSIONING = Scd2Spec("id", CONTACT_ATTRIBUTES, close_deleted=True)

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table("contact_history", CHANGE_KEY)
        self._changes = warehouse.table("contact_changes", CHANGE_KEY)

    def apply(self, messages: DataFrame) -> None:
        """Merge changes into the history; roll back if a contact has multiple current versions."""
        with self.warehouse.transaction():
            changes_df = materialize(get_valid_changes(messages))
            new_changes = self._changes.advance(
                changes_df, get_message_dedup_ordering()
            )
            if self.table.exists():
                restart_lsns_df = self._restart_points(new_changes.rows)
                self._rebuild_from(restart_lsns_df)
                rebuilt_df = self.table.matching(restart_lsns_df.select("id"))
            else:
                rebuilt_df = self.table.append(
                    self._versions(new_changes.rows, new_changes.count)
                ).rows
            self._VERSIONING.require_single_current(rebuilt_df)

    def _versions(self, changes_df: DataFrame, row_count: int) -> DataFrame:
        versions_df = self._VERSIONING.history(
            changes_df, ["source_lsn"], "source_time", row_count
        )
        return versions_df.select(*CHANGE_KEY, *CONTACT_ATTRIBUTES, *VALIDITY_COLUMNS)

    def _restart_points(self, new_changes_df: DataFrame) -> DataFrame:
        min_lsns_df = materialize(
            new_changes_df.groupBy("id").agg(expr("min(source_lsn) AS earliest"))
        )
        prior_versions_df = (
            self.table.near(min_lsns_df)
            .join(min_lsns_df, "id")
            .where("source_lsn < earliest")
        )
        candidates_df = prior_versions_df.select("id", "source_lsn").unionByName(
            min_lsns_df, allowMissingColumns=True
        )
        restart_lsn = expr("coalesce(max(source_lsn), max(earliest)) AS restart")
        return materialize(candidates_df.groupBy("id").agg(restart_lsn))

    def _rebuild_from(self, restart_lsns_df: DataFrame) -> None:
        def read_from_restart(table: Table) -> DataFrame:
            df = table.near(restart_lsns_df).join(restart_lsns_df, "id")
            return df.where("source_lsn >= restart").drop("restart")

        changes = stage(read_from_restart(self._changes))
        versions_df = self._versions(changes.rows, changes.count)
        self.table.upsert(
            compute_changes(
                read_from_restart(self.table), versions_df, CHANGE_KEY
            ).drop(BEFORE_COL)
        )


class FeedLag:
    """Feed volume, redelivery and lag metrics per hour of source time.

    State is stored at three grains: messages, deliveries per change, and hourly metrics. Each is
    updated only where the previous one changed. Messages with an out-of-range source timestamp
    are written to the error log.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table("feed_lag_hours", ["hour_start"])
        self._messages = _get_message_table(warehouse, "feed_messages")
        self._changes = warehouse.table(
            "feed_deliveries", CHANGE_KEY, partitioning=_BY_LSN_RANGE
        )

    def apply(self, messages: DataFrame) -> None:
        """Update the metrics with messages that have not already been processed."""
        new_messages_df = _filter_new_messages(messages, self._messages)
        with self.warehouse.transaction():
            appended_df = self._messages.append(
                get_valid_changes(new_messages_df).drop(*CONTACT_ATTRIBUTES)
            ).rows
            deliveries_df = appended_df.selectExpr(
                *CHANGE_KEY,
                "struct(topic_offset, topic_partition, source_time) AS first",
                "received_at",
                "1L AS messages",
            )
            if self._changes.exists():
                affected_keys_df = appended_df.select(*CHANGE_KEY).distinct()
                deliveries_df = deliveries_df.unionByName(
                    self._changes.matching(affected_keys_df)
                )
            self._changes.upsert(
                deliveries_df.groupBy(*CHANGE_KEY).agg(
                    expr("min(first) AS first"),
                    expr("min(received_at) AS received_at"),
                    expr("sum(messages) AS messages"),
                )
            )
            # A change can move to another hour, so its previous hour is recomputed too.
            affected_hours = deliveries_df.select(
                utc_hour("first.source_time").alias("hour_start")
            ).distinct()
            min_hour_micros = F.min(unix_micros("hour_start"))
            affected_hours = stage(
                affected_hours, dated=count("hour_start"), first=min_hour_micros
            )
            self._recount(
                affected_hours.rows,
                timestamp_micros(lit(affected_hours.metrics["first"] or 0)),
            )
            if affected_hours.metrics["dated"] < affected_hours.count:
                errors_df = build_rule_errors(
                    appended_df,
                    "customer_topic",
                    "topic_offset",
                    [_VALID_SOURCE_TIME_RULE],
                )
                log_errors(self.warehouse, errors_df)

    def _recount(self, hours_df: DataFrame, start_time: Column) -> None:
        changes_df = self._changes.read().where(col("first.source_time") >= start_time)
        changes_df = changes_df.select(
            utc_hour("first.source_time").alias("hour_start"),
            expr("unix_millis(received_at) - unix_millis(first.source_time) AS lag_ms"),
            "messages",
        )
        hourly_metrics_df = changes_df.groupBy("hour_start").agg(
            expr("count(*) AS changes"),
            expr(f"count_if(lag_ms > {LAG_TARGET_MS}) AS late_changes"),
            expr("max(lag_ms) AS max_lag_ms"),
            expr("sum(messages - 1) AS resent_messages"),
        )
        self.table.sync(among(hourly_metrics_df, hours_df), scope=hours_df)


def _get_topic_feed(data_dir: str) -> Feed:
    return Feed(data_dir, "customer_topic", arrived_at="received_at")


@job
def stream_topic_decode(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Decode CDC messages into typed rows, skipping tombstones and quarantining invalid records."""
    messages = DecodedMessages(Warehouse(spark, target))
    replay(
        _get_topic_feed(data_dir),
        messages.warehouse,
        messages.table.name,
        messages.apply,
    )
    return messages.read()


@job
def stream_topic_current_state(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the current-state contact table from the topic, with soft deletes."""
    warehouse = Warehouse(spark, target)
    contacts = warehouse.table("contacts", ["id"])

    def upsert_if_newer(batch_df: DataFrame) -> None:
        """Upsert only newer records, so a restart with empty state cannot apply stale changes."""
        contacts.advance(materialize(batch_df), _get_change_ordering())

    # A table created by this run is never ahead of the state store, so a plain upsert is safe.
    merge_batch = upsert_if_newer if contacts.exists() else contacts.upsert
    replay(
        _get_topic_feed(data_dir),
        warehouse,
        contacts.name,
        merge_batch,
        transform=current_contacts,
    )
    return contacts.read().drop(*MESSAGE_KEY)


@job
def stream_topic_scd2_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 contact history, closing versions on delete and merging late changes."""
    history = ContactHistory(Warehouse(spark, target))
    replay(
        _get_topic_feed(data_dir), history.warehouse, history.table.name, history.apply
    )
    return history.table.read()


@job
def stream_cdc_lag_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track hourly topic metrics: changes, redeliveries and lag above the five-minute target."""
    monitor = FeedLag(Warehouse(spark, target))
    replay(
        _get_topic_feed(data_dir), monitor.warehouse, monitor.table.name, monitor.apply
    )
    return monitor.table.read()
