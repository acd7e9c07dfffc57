"""Feature engineering for orders, and a model that predicts cancellations and refunds."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    count_if,
    exp,
    expr,
    isnotnull,
    lower,
    trim,
    zeroifnull,
)

from bindery.functions.numbers import is_finite
from bindery.jobs import job
from bindery.operators.clustering import ConvergenceError
from bindery.operators.features import (
    ColumnStats,
    index_categories,
    checked_finite,
    compute_column_stats,
    one_hot,
    with_group_z_score,
)
from bindery.plans.exports.reading import read_exports
from bindery.sources.scratch import stage
from bindery.sources.warehouse import Warehouse

LOST_STATUSES = ("cancelled", "refunded")
# L2 regularisation: the objective is mean log loss + REG_PARAM * sum of squared weights.
REG_PARAM = 0.00005
# Every iteration is a Spark job, so avoid the overhead of many small tasks.
_SAMPLES_PER_TASK = 100_000
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-10
_MODEL_STATE_KEY = "order_loss_model"
_ORDER_COLUMNS = ("order_id", "country", "quantity", "price_each")


def _filter_valid_numeric_rows(orders: DataFrame) -> DataFrame:
    return orders.where(isnotnull("quantity") & is_finite("price_each"))


def scale_features(orders: DataFrame) -> DataFrame:
    """Min-max scale price, standardise quantity, and standardise revenue within each country."""
    valid_orders = _filter_valid_numeric_rows(orders).select(*_ORDER_COLUMNS)
    price_stats, quantity_stats = compute_column_stats(
        valid_orders, "price_each", "quantity"
    )
    scaled_cols = {
        "price_scaled": price_stats.unit_scaled("price_each"),
        "quantity_z": quantity_stats.standardised("quantity"),
    }
    features = with_group_z_score(
        valid_orders, "country", expr("quantity * price_each"), "revenue_z"
    )
    checked_cols = map(checked_finite, (*scaled_cols, "revenue_z"))
    return features.withColumns(scaled_cols).select(*_ORDER_COLUMNS, *checked_cols)


def encode_countries(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """One-hot encode each row's country, and save the country-to-index mapping."""
    country_indices = index_categories(orders, "country", "country_index")
    categories = warehouse.table("country_categories").overwrite(country_indices)
    vector = one_hot("country_index", categories.count).alias("one_hot")
    indexed_orders = orders.join(categories.rows, "country", "left")
    return indexed_orders.select("order_id", "country", "country_index", vector)


def label_orders(orders: DataFrame) -> DataFrame:
    """Return valid training rows, with ``is_lost`` true for cancelled and refunded orders."""
    is_lost = lower(trim("status")).isin(*LOST_STATUSES).alias("is_lost")
    return (
        _filter_valid_numeric_rows(orders)
        .where("status IS NOT NULL")
        .select(*_ORDER_COLUMNS, is_lost)
    )


@dataclass(frozen=True)
class OrderLossModel:
    """A logistic regression of ``is_lost`` on scaled price, standardised quantity and country.

    ``countries`` maps each ``country`` to its ``country_weight``. If all examples have the
    same label, the intercept is infinite so that the model always predicts that label.
    """

    price: ColumnStats
    quantity: ColumnStats
    intercept: float
    price_weight: float
    quantity_weight: float
    countries: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> OrderLossModel:
        """Fit the model on all examples.

        Duplicates are aggregated into weighted samples, so each iteration scans far fewer rows.
        """
        sample_counts = examples.groupBy(
            "country", "quantity", "price_each", "is_lost"
        ).count()
        samples = stage(sample_counts, lost=count_if("is_lost"))
        price_stats, quantity_stats = compute_column_stats(
            examples, "price_each", "quantity"
        )
        countries = stage(index_categories(samples.rows, "country", "place"))

        if 0 < samples.metrics["lost"] < samples.count:
            train_df = samples.rows.join(countries.rows, "country", "left").select(
                price_stats.unit_scaled("price_each").alias("price"),
                quantity_stats.standardised("quantity").alias("quantity"),
                "place",
                expr("double(is_lost) AS label"),
                "count",
            )
            num_partitions = math.ceil(samples.count / _SAMPLES_PER_TASK)
            intercept, weights = _fit_logistic_regression(
                train_df.coalesce(num_partitions), countries.count
            )
        else:
            intercept = math.inf if samples.metrics["lost"] else -math.inf
            weights = [0.0] * (2 + countries.count)

        country_weights = {
            "place": pa.array(range(countries.count), pa.int32()),
            "country_weight": pa.array(weights[2:], pa.float64()),
        }
        weights_df = examples.sparkSession.createDataFrame(pa.table(country_weights))
        return cls(
            price_stats,
            quantity_stats,
            intercept,
            *weights[:2],
            countries.rows.join(weights_df, "place"),
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``loss_probability``. Countries not seen in training get a weight of zero."""
        margin: Column = (
            self.price.unit_scaled("price_each") * self.price_weight
            + self.quantity.standardised("quantity") * self.quantity_weight
            + zeroifnull("country_weight")
            + self.intercept
        )
        probability = (1 / (1 + exp(-margin))).alias("loss_probability")
        return orders.join(self.countries, "country", "left").select(
            *orders.columns, probability
        )

    def save(self, warehouse: Warehouse) -> None:
        """Save the weights, scaling statistics and country table in one transaction."""
        with warehouse.transaction():
            warehouse.table("order_loss_countries").overwrite(self.countries)
            warehouse.marks[_MODEL_STATE_KEY] = {
                "scaling": [asdict(self.price), asdict(self.quantity)],
                "weights": [self.intercept, self.price_weight, self.quantity_weight],
            }

    @classmethod
    def load(cls, warehouse: Warehouse) -> OrderLossModel:
        """Load the most recently saved model from the warehouse."""
        state = warehouse.marks[_MODEL_STATE_KEY]
        stats = (ColumnStats(**values) for values in state["scaling"])
        return cls(
            *stats, *state["weights"], warehouse.table("order_loss_countries").read()
        )


def _fit_logistic_regression(
    train_df: DataFrame, num_countries: int
) -> tuple[float, list[float]]:
    """Return the fitted intercept and the weights for price, quantity and each country index."""
    feature_cols = ["price", "quantity"]
    if num_countries:
        # Null countries get an extra, final index, which dropLast encodes as all zeros.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": num_countries + 1}}
        train_df = train_df.fillna(num_countries, "place").withMetadata(
            "place", metadata
        )
        encoder = OneHotEncoder(inputCol="place", outputCol="country", dropLast=True)
        train_df = encoder.fit(train_df).transform(train_df)
        feature_cols.append("country")
    estimator = LogisticRegression(
        weightCol="count",
        regParam=2 * REG_PARAM,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ConvergenceError(
            f"the regression did not converge in {_MAX_ITERATIONS} iterations"
        )
    return model.intercept, model.coefficients.toArray().tolist()


@job
def order_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale price, quantity and revenue of every order row, failing if a result is not finite."""
    return scale_features(read_exports(spark, data_dir))


@job
def country_one_hot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """One-hot encode each order's country over the countries found in the data."""
    return encode_countries(Warehouse(spark, target), read_exports(spark, data_dir))


@job
def order_loss_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save a model of cancellation or refund probability, then score each row."""
    warehouse = Warehouse(spark, target)
    examples = label_orders(read_exports(spark, data_dir))
    OrderLossModel.fit(examples).save(warehouse)
    return OrderLossModel.load(warehouse).score(examples)
