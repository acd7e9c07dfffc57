"""Fact tables with discount and tax amounts, at order item and order grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when, zeroifnull

from bindery.functions.dates import date_key, utc_date
from bindery.functions.numbers import (
    LINE_AMOUNT_TYPE,
    TOTAL_TYPE,
    line_total,
    sum_amounts,
)
from bindery.jobs import job
from bindery.plans.entities import is_sold
from bindery.plans.star.dimensions import (
    NO_PROMOTION_KEY,
    NO_PROMOTION_NAME,
    load_promotions,
    resolve_promotion_names,
)
from bindery.sources.inputs import filter_active, read_orders_and_items
from bindery.sources.warehouse import Warehouse


def _order_date_key() -> Column:
    return date_key(utc_date("placed_at")).alias("order_date_key")


def compute_item_amounts(
    orders: DataFrame, items: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Compute gross, discount, net, tax and final amounts for active items of active orders."""
    gross = line_total()
    discount = zeroifnull("discount_amount")
    tax = zeroifnull("tax_amount")
    amounts = {
        "gross_amount": gross,
        "discount_amount": discount,
        "net_amount": gross - discount,
        "tax_amount": tax,
        "final_amount": gross - discount + tax,
    }
    has_no_promotion = isnull("promotion_id")
    promotion_name = when(has_no_promotion, NO_PROMOTION_NAME).otherwise(
        col("promotion_name")
    )
    return (
        filter_active(items)
        .drop("promotion_name")
        .join(
            filter_active(orders).select("order_id", "customer_id", _order_date_key()),
            "order_id",
        )
        .join(promotions, "promotion_id", "left")
        .select(
            "order_item_id",
            "order_id",
            "customer_id",
            "book_id",
            "order_date_key",
            coalesce("promotion_key", lit(NO_PROMOTION_KEY)).alias("promotion_key"),
            "promotion_id",
            promotion_name.alias("promotion_name"),
            "quantity",
            expr("price_each AS unit_price"),
            *(
                amount.cast(LINE_AMOUNT_TYPE).alias(column)
                for column, amount in amounts.items()
            ),
        )
    )


def compute_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute totals per active order. Items are pre-aggregated to avoid join fan-out."""
    item_totals = (
        filter_active(items)
        .groupBy("order_id")
        .agg(
            expr("count(*) AS items"),
            expr("sum(quantity) AS units"),
            F.sum(line_total()).alias("gross"),
            expr("sum(discount_amount) AS discount"),
            expr("sum(tax_amount) AS tax"),
        )
    )
    gross, discount, tax = map(zeroifnull, ("gross", "discount", "tax"))
    amounts = {
        "gross_amount": gross,
        "order_discount_amount": discount,
        "tax_amount": tax,
        "order_total_amount": gross - discount + tax,
    }
    return (
        filter_active(orders)
        .join(item_totals, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_status",
            _order_date_key(),
            zeroifnull("items").alias("items_count"),
            zeroifnull("units").alias("units"),
            *(
                amount.cast(TOTAL_TYPE).alias(column)
                for column, amount in amounts.items()
            ),
        )
    )


def compute_promotion_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate uses, orders, discount and revenue per promotion for paid and shipped orders."""
    sold_orders = filter_active(orders).where(is_sold())
    order_totals = (
        filter_active(items)
        .groupBy("order_id", "promotion_id")
        .agg(
            expr("count(*) AS uses"),
            F.sum(line_total()).alias("gross"),
            expr("sum(discount_amount) AS discount"),
        )
        .join(sold_orders.select("order_id"), "order_id")
    )
    promotion_totals = order_totals.groupBy("promotion_id").agg(
        expr("sum(uses) AS uses"),
        expr("count(*) AS orders_count"),
        sum_amounts("gross").alias("gross_revenue"),
        sum_amounts("discount").alias("discount_given"),
    )
    promotion_name = when(isnull("promotion_id"), NO_PROMOTION_NAME).otherwise(
        col("promotion_name")
    )
    return promotion_totals.join(
        resolve_promotion_names(items), "promotion_id", "left"
    ).select(
        "promotion_id",
        promotion_name.alias("promotion_name"),
        *promotion_totals.columns[1:],
        expr("gross_revenue - discount_given").cast(TOTAL_TYPE).alias("net_revenue"),
    )


@job
def fact_order_items_amounts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the item fact with promotion keys and gross, discount, net, tax and final amounts."""
    warehouse = Warehouse(spark, target)
    orders, items = read_orders_and_items(spark, data_dir)
    fact = warehouse.table("fact_order_items", ["order_item_id"])
    with warehouse.transaction():
        fact.sync(
            compute_item_amounts(
                orders, items, load_promotions(warehouse, items).read()
            )
        )
    return fact.read()


@job
def fact_orders_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the fact table at order grain, so totals are not double-counted across lines."""
    fact = Warehouse(spark, target).table("fact_orders", ["order_id"])
    fact.sync(compute_order_totals(*read_orders_and_items(spark, data_dir)))
    return fact.read()


@job
def promotion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage, total discount and revenue per promotion."""
    return compute_promotion_performance(*read_orders_and_items(spark, data_dir))
