"""Clean raw orders and enrich them with customer data, flagging invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    current_timestamp,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    trim,
    upper,
)

from bindery.functions.columns import bucketize
from bindery.functions.numbers import AMOUNT_TYPE, sum_amounts
from bindery.functions.parsing import parse_amount, parse_day, repair_amount
from bindery.jobs import job
from bindery.operators.quality import DataQualityError
from bindery.plans.exports.reading import read_exports
from bindery.sources.inputs import filter_active, read_table
from bindery.sources.warehouse import Warehouse

HIGH_AMOUNT_THRESHOLD = 200
ENRICHED_VIEW = "enriched_orders"


def clean_orders(raw: DataFrame) -> DataFrame:
    """Normalise and parse orders, marking rows without a customer, date or amount as INVALID."""
    parsed = raw.select(
        "order_id",
        "customer_id",
        parse_day("placed_at").alias("order_date"),
        upper(trim("status")).alias("status"),
        coalesce(lower(trim("channel")), lit("unknown")).alias("channel"),
        parse_amount("amount").alias("amount"),
    )
    is_complete = (
        "customer_id IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL"
    )
    return parsed.withColumn(
        "data_quality_status", expr(f"if({is_complete}, 'VALID', 'INVALID')")
    )


def compute_quality_metrics(cleaned_orders: DataFrame) -> DataFrame:
    """Return a single row of data quality metrics for a load."""
    return cleaned_orders.selectExpr(
        "count(*) AS input_rows",
        "count_if(amount IS NULL) AS invalid_amount_rows",
        "count_if(customer_id IS NULL) AS missing_customer_id_rows",
        "count_if(status = 'PAID' AND data_quality_status = 'VALID') AS valid_paid_rows",
    )


def repair_amounts(raw: DataFrame) -> DataFrame:
    """Return non-null amounts that fail to parse, with the repaired value where there is one."""
    unparseable = raw.where(isnotnull("amount") & isnull(parse_amount("amount")))
    repairs = unparseable.select(
        "order_id",
        expr("amount AS raw_amount"),
        repair_amount("amount").alias("repaired_amount"),
    )
    return repairs.withColumn("is_repaired", isnotnull("repaired_amount"))


def filter_paid_orders(cleaned_orders: DataFrame) -> DataFrame:
    """Return paid orders with a non-null amount."""
    return cleaned_orders.where("status = 'PAID' AND amount IS NOT NULL")


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add amount bands and active customers to cleaned orders; flag unmatched ones as MISSING."""
    active_customers = filter_active(customers).selectExpr(
        "customer_id", "full_name AS customer_name", "country", "'MATCHED' AS match"
    )
    return orders.join(active_customers, "customer_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        "channel",
        "amount",
        bucketize("amount", [HIGH_AMOUNT_THRESHOLD], ["STANDARD", "HIGH"]).alias(
            "amount_band"
        ),
        "customer_name",
        "country",
        expr("coalesce(match, 'MISSING') AS customer_match_status"),
    )


def publish_enriched(
    warehouse: Warehouse, paid_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Write and return the enriched paid orders, also writing the HIGH band to a separate table.

    Nothing is committed if the customer join changes the row count.
    """
    table = warehouse.table("paid_orders_enriched")
    metadata_columns = {"is_paid": lit(True), "processed_at": current_timestamp()}
    enriched = enrich_orders(paid_orders, customers).withColumns(metadata_columns)
    with warehouse.transaction():
        result, expected_count = warehouse.together(
            lambda: table.overwrite(enriched), paid_orders.count
        )
        if result.count != expected_count:
            raise DataQualityError(
                f"{expected_count} paid orders became {result.count} enriched ones"
            )
        warehouse.table("high_value_orders").overwrite(
            result.rows.where("amount_band = 'HIGH'")
        )
    return table.read()


def compute_daily_country_sales(enriched: DataFrame) -> DataFrame:
    """Compute distinct orders and revenue per day and country for orders with a matched customer."""
    return (
        enriched.where("customer_match_status = 'MATCHED'")
        .groupBy("order_date", "country")
        .agg(
            count_distinct("order_id").alias("orders_count"),
            sum_amounts("amount").alias("revenue"),
        )
        .orderBy("order_date", "country")
    )


def compute_daily_channel_sales(cleaned_orders: DataFrame) -> DataFrame:
    """Compute the count, revenue and average value of valid paid orders per day and channel."""
    return (
        cleaned_orders.where("status = 'PAID' AND data_quality_status = 'VALID'")
        .groupBy("order_date", "channel")
        .agg(
            expr("count(*) AS orders_count"),
            sum_amounts("amount").alias("revenue"),
            expr("sum(amount) / count(*)")
            .cast(AMOUNT_TYPE)
            .alias("average_order_value"),
        )
    )


def _read_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    paid_orders = filter_paid_orders(clean_orders(read_exports(spark, data_dir)))
    return enrich_orders(paid_orders, read_table(spark, data_dir, "shop_customers"))


@job
def orders_clean_quality(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the cleaned orders, retaining and flagging invalid rows."""
    table = Warehouse(spark, target).table("orders_clean")
    table.overwrite(clean_orders(read_exports(spark, data_dir)))
    return table.read()


@job
def orders_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an order load's rows, invalid amounts, missing customer IDs and valid paid rows."""
    return compute_quality_metrics(clean_orders(read_exports(spark, data_dir)))


@job
def orders_amount_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair amounts with a decimal comma or currency code, returning raw and repaired values."""
    return repair_amounts(read_exports(spark, data_dir))


@job
def paid_orders_enriched(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write paid orders with their amount band and customer details, flagging unmatched orders."""
    paid_orders = filter_paid_orders(clean_orders(read_exports(spark, data_dir)))
    customers = read_table(spark, data_dir, "shop_customers")
    enriched = publish_enriched(Warehouse(spark, target), paid_orders, customers)
    return enriched.drop("is_paid", "processed_at")


@job
def daily_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paid sales per day and customer country."""
    return compute_daily_country_sales(_read_enriched_orders(spark, data_dir))


@job
def daily_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, revenue and average order value per day and sales channel."""
    return compute_daily_channel_sales(clean_orders(read_exports(spark, data_dir)))


@job
def country_paid_orders_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``enriched_orders`` temp view and query it for paid order counts per country."""
    _read_enriched_orders(spark, data_dir).createOrReplaceTempView(ENRICHED_VIEW)
    return spark.sql(f"""
        SELECT country, count(DISTINCT order_id) AS paid_orders_count
        FROM {ENRICHED_VIEW}
        WHERE customer_match_status = 'MATCHED'
        GROUP BY country
        """)
