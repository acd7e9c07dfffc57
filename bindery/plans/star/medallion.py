"""End-to-end medallion pipeline: change log to bronze, silver and gold."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from bindery.jobs import job
from bindery.plans.changelog.consumer import LogConsumer
from bindery.plans.changelog.events import (
    is_table_event,
    is_row_event,
    get_table_events,
)
from bindery.plans.changelog.silver import Silver
from bindery.plans.entities import ENTITIES
from bindery.plans.metadata import LoadCounts, record_run
from bindery.plans.star.gold import Gold
from bindery.plans.star.model import Star
from bindery.plans.star.reports import monthly_genre_revenue, build_sales_summaries
from bindery.sources.inputs import ShopTables, read_table
from bindery.sources.scratch import materialize
from bindery.sources.warehouse import Warehouse

_SILVER_WATERMARK = "medallion.last_event_in_silver"
_GOLD_WATERMARK = "medallion.last_load_in_gold"

Report = Callable[[Star], DataFrame]


class Medallion:
    """The bronze, silver and gold layers, initialized from a ``snapshot`` of the shop.

    Each layer atomically commits its tables, its run record and its watermark on the upstream
    layer. Runs are therefore incremental, and a rerun after a failure in any layer produces the
    same tables. Each of ``reports`` is stored in a table of the same name and published with the
    star schema.
    """

    def __init__(self, warehouse: Warehouse, snapshot: ShopTables, **reports: Report):
        self.warehouse = warehouse
        self._reports = reports
        self.consumer = LogConsumer(warehouse)
        self.silver = Silver(warehouse, snapshot)
        self.gold = Gold(warehouse)

    def run(self, change_log: DataFrame) -> None:
        """Process new or replayed change log rows through all layers."""
        # A single pass counts the log rows and selects the table entries that bronze skips.
        observation = Observation()
        is_event = is_row_event()
        counts = (count("*").alias("rows"), count_if(is_event).alias("events"))
        skipped_rows = change_log.observe(observation, *counts).where(
            is_table_event(ENTITIES) & ~is_event
        )
        get_skipped_rows = cache(partial(materialize, skipped_rows))

        def load_bronze() -> LoadCounts:
            stored_count, _ = self.warehouse.together(
                partial(self.consumer.consume, change_log), get_skipped_rows
            )
            return LoadCounts(
                observation.get["rows"],
                stored_count,
                duplicate_rows=observation.get["events"] - stored_count,
            )

        self._record("bronze", load_bronze)
        self._record("silver", lambda: self._load_silver(get_skipped_rows()))
        self.update_gold()

    def update_gold(self) -> None:
        """Refresh gold from silver, which equals the snapshot until a change has been applied."""
        self._record("gold", self._load_gold)

    def _record(self, layer: str, load_fn: Callable[[], LoadCounts]) -> None:
        record_run(self.warehouse, layer, layer, load_fn)

    def _load_silver(self, skipped_rows: DataFrame) -> LoadCounts:
        """Apply new bronze events to silver and log the rows that bronze skipped as errors."""
        bronze = self.consumer.bronze
        watermarks = self.warehouse.marks
        events = bronze.read(after_id=watermarks.get(_SILVER_WATERMARK, 0)).drop(
            "raw_event_id"
        )
        watermarks[_SILVER_WATERMARK] = bronze.last_event_id
        return self.silver.apply(
            events.unionByName(get_table_events(skipped_rows))
        ).counts

    def _load_gold(self) -> LoadCounts:
        """Apply silver changes since the watermark to the star schema and rebuild stale reports."""
        watermarks = self.warehouse.marks
        counts = LoadCounts()
        if watermarks.get(_GOLD_WATERMARK) != self.silver.last_load:
            counts = self.gold.refresh(
                self.silver.shop(), watermarks.get(_GOLD_WATERMARK, 0)
            )
            watermarks[_GOLD_WATERMARK] = self.silver.last_load
        for name, report in self._reports.items():
            if watermarks.get(f"{_GOLD_WATERMARK}.{name}") != self.silver.last_load:
                self.warehouse.table(name).overwrite(report(self.gold.star()))
                watermarks[f"{_GOLD_WATERMARK}.{name}"] = self.silver.last_load
        return counts


@job
def medallion_end_to_end(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run bronze, silver and gold in order, and report revenue per month and genre."""
    medallion = Medallion(Warehouse(spark, target), ShopTables.read(spark, data_dir))
    medallion.run(read_table(spark, data_dir, "wal_changes"))
    return monthly_genre_revenue(medallion.gold.star())


@job
def gold_star_reports(
    spark: SparkSession, data_dir: str, target: str | None = None, refresh: bool = True
) -> DataFrame:
    """Load the star schema, refresh it from the change log, and publish six sales reports.

    If ``refresh`` is false, only read the star schema that an earlier job stored in ``target``.
    """
    warehouse = Warehouse(spark, target)
    if refresh:
        medallion = Medallion(warehouse, ShopTables.read(spark, data_dir))
        if not medallion.gold.lines.exists():
            medallion.update_gold()
        medallion.run(read_table(spark, data_dir, "wal_changes"))
    return build_sales_summaries(Gold(warehouse))
