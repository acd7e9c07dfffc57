"""Order analysis using the pandas API on Spark."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from bindery.functions.dates import format_year_month
from bindery.jobs import job
from bindery.plans.exports.reading import read_exports, with_measures

if TYPE_CHECKING:
    import pyspark.pandas as ps


def as_pandas_on_spark(orders: DataFrame) -> ps.DataFrame:
    """Convert orders to pandas-on-Spark, adding ``order_date``, ``month`` and ``revenue``.

    Indexing by ``order_id`` avoids the extra pass needed to generate a default index.
    """
    enriched_orders = with_measures(orders).withColumn(
        "month", format_year_month("order_date")
    )
    return enriched_orders.pandas_api(index_col="order_id")


@job
def country_month_revenue_pandas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid revenue and order count per country and month using the pandas API on Spark."""
    orders = as_pandas_on_spark(read_exports(spark, data_dir))
    paid_orders = orders[orders["status"] == "paid"]
    report = paid_orders.groupby(["country", "month"]).agg(
        revenue=("revenue", "sum"), orders=("status", "count")
    )
    return report.fillna({"revenue": 0.0}).to_spark(index_col=["country", "month"])
