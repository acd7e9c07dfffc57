"""Run streaming queries into a warehouse and replay stored feeds as streams."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bindery.sources.feeds import FileListing, split_by_arrival, stream_files
from bindery.sources.inputs import read_table, get_table_path
from bindery.sources.scratch import scratch_scope
from bindery.sources.warehouse import Warehouse

REPLAY_DELIVERIES = 3
MAX_FILES_PER_BATCH = 10_000

ApplyBatch = Callable[[DataFrame], Any]


@dataclass(frozen=True)
class Feed:
    """A stored feed, defined by an input table and its arrival timestamp column."""

    data_dir: str
    table: str
    arrived_at: str


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: ApplyBatch,
    trigger_interval: str | None = None,
    atomic: bool = True,
) -> StreamingQuery:
    """Start a query that applies each micro-batch, resuming from the checkpoint for ``name``.

    With ``trigger_interval`` (such as ``"1 minute"``) the query keeps running; otherwise it stops
    after processing the available data. Each batch runs in one transaction unless ``atomic`` is
    false, in which case ``apply_batch`` manages its own commits. A failure between the commit and
    the checkpoint makes Spark redeliver the batch, so ``apply_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(warehouse.spark), (
            warehouse.transaction() if atomic else nullcontext()
        ):
            apply_batch(batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )
    return (
        writer.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
        .start()
    )


def replay(
    feed: Feed,
    warehouse: Warehouse,
    name: str,
    apply_batch: ApplyBatch,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    atomic: bool = True,
) -> None:
    """Stream the feed's unprocessed files in several micro-batches.

    A directory is read in place. A single-file feed is split into multiple files once, because a
    micro-batch reads whole files. Spark tracks files by name only, so if a previously seen file
    has been replaced or removed, the stream restarts with a new checkpoint to avoid data loss.
    """
    state_key = f"replay.{name}"
    path = get_table_path(feed.data_dir, feed.table)
    state = warehouse.marks.get(state_key, {})
    listing = FileListing.of(
        warehouse.spark, path, earlier_until=state.get("newest", 0)
    )
    known_digest = (
        listing.earlier_digest if state.get("folder") == path else listing.digest
    )
    if state.get("digest") != known_digest:
        source_dir, file_count = (
            (path, listing.files)
            if listing.is_folder
            else _write_deliveries(feed, warehouse, name)
        )
        files_per_batch = min(
            math.ceil(file_count / REPLAY_DELIVERIES), MAX_FILES_PER_BATCH
        )
        state = {
            "folder": source_dir,
            "per_batch": files_per_batch,
            "stream": f"{name}/{uuid.uuid4().hex}",
        }
    with warehouse.transaction():
        warehouse.marks[state_key] = state | {
            "digest": listing.digest,
            "newest": listing.newest,
        }

    stream_df = stream_files(
        warehouse.spark,
        state["folder"],
        feed.table,
        max_files_per_batch=state["per_batch"],
    )
    query = start_stream(
        transform(stream_df), warehouse, state["stream"], apply_batch, atomic=atomic
    )
    query.awaitTermination()


def _write_deliveries(feed: Feed, warehouse: Warehouse, name: str) -> tuple[str, int]:
    """Write the feed in chunks by arrival time; return the landing directory and file count."""
    landing_dir = warehouse.new_path(f"_landing/{name}")
    feed_df = read_table(warehouse.spark, feed.data_dir, feed.table)
    for delivery_df in split_by_arrival(feed_df, feed.arrived_at, REPLAY_DELIVERIES):
        delivery_df.write.mode("append").parquet(landing_dir)
    return landing_dir, len(
        warehouse.spark.read.schema(feed_df.schema).parquet(landing_dir).inputFiles()
    )
