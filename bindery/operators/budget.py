"""Sequential budget allocation: a request is granted only if the remaining balance covers it.

Every decision depends on all earlier ones, so this cannot be expressed as a window function. Short
queues are processed sequentially. A queue too long for one task is first reduced by distributed
passes. Each pass at least halves the balance, so there are at most log2(balance in cents) passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from bindery.functions.numbers import TOTAL_TYPE
from bindery.operators.merge import union_all
from bindery.operators.ordered import RunningFirst, OrderedRows, RunningSum
from bindery.sources.scratch import materialize, stage

MAX_QUEUE_ROWS_SETTING = "spark.bindery.maxQueueRows"
DEFAULT_MAX_QUEUE_ROWS = 100_000


def allocate_budget(
    requests: DataFrame, payer_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Grant or reject each payer's requests sorted by ``order_by``, which must be unique per payer.

    ``requests`` must have a positive ``amount`` and the payer's opening ``balance`` on every row.
    The result adds ``granted`` and sets ``balance`` to the remaining balance after each request.
    """
    max_queue_rows = int(
        requests.sparkSession.conf.get(
            MAX_QUEUE_ROWS_SETTING, str(DEFAULT_MAX_QUEUE_ROWS)
        )
    )
    balance = col("balance").cast(TOTAL_TYPE)
    staged = stage(requests.withColumns({"balance": balance, "_opening": balance}))
    pending_df, decided_dfs = staged.rows, []
    while (
        staged.count > max_queue_rows
        and _max_queue_length(pending_df, payer_col) > max_queue_rows
    ):
        pass_df = materialize(_allocate_queue_prefixes(pending_df, payer_col, order_by))
        decided_dfs.append(pass_df.where("granted IS NOT NULL"))
        pending_df = pass_df.where("granted IS NULL").drop("granted")

    sequential_df = _allocate_sequentially(pending_df, payer_col, order_by)
    if not decided_dfs:
        return sequential_df.drop("_opening")
    combined_df = union_all([materialize(sequential_df), *decided_dfs])
    running_spend = OrderedRows.of(
        combined_df, [payer_col], order_by, staged.count
    ).compute(_spent=RunningSum(expr("if(granted, amount, NULL)")))
    remaining = expr("_opening - _spent").cast(TOTAL_TYPE)
    return running_spend.rows.withColumn("balance", remaining).drop(
        "_opening", "_spent"
    )


def _max_queue_length(requests: DataFrame, payer_col: str) -> int:
    return requests.groupBy(payer_col).count().agg(F.max("count")).first()[0] or 0


def _allocate_queue_prefixes(
    requests: DataFrame, payer_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Allocate a prefix of each queue; ``granted`` is null for requests that are still pending.

    Assume that requests of up to half the balance are granted and larger ones are rejected, so a
    running sum gives the balance at each request. The assumption holds until the first large
    request that fits or small one that does not, after which less than half the balance remains.
    """
    is_small = expr("amount * 2 <= balance")
    amount = col("amount")
    available = col("balance") - col("_spent") + when(is_small, amount).otherwise(0)
    fits = amount <= available
    sort_key = struct(*order_by)
    remaining = (available - when(fits, amount).otherwise(0)).cast(TOTAL_TYPE)
    exception = when(
        fits != is_small, struct(sort_key.alias("place"), remaining.alias("left"))
    )

    running_df = (
        OrderedRows.of(requests, [payer_col], order_by)
        .compute(_spent=RunningSum(when(is_small, amount)))
        .compute(_stop=RunningFirst(exception))
        .rows
    )
    in_prefix = isnull("_stop") | (col("_stop.place") == sort_key)
    granted = when(in_prefix, fits).when(amount > col("_stop.left"), False)
    updates = {"granted": granted, "balance": coalesce("_stop.left", "balance")}
    return running_df.withColumns(updates).drop("_spent", "_stop")


def _allocate_sequentially(
    requests: DataFrame, payer_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Allocate each queue in full with a single fold over its sorted requests.

    An array of all decisions would be copied at every step, so the accumulator records only the
    exceptions to the assumption in :func:`_allocate_queue_prefixes`: one per balance halving.
    """

    def process_request(acc: Column, request: Column) -> Column:
        amount = request["row"]["amount"]
        position = acc["turn"]
        exceptions = acc["exceptions"]
        fits = amount <= acc["left"]
        remaining = when(fits, (acc["left"] - amount).cast(TOTAL_TYPE)).otherwise(
            acc["left"]
        )
        assumed_granted = amount * 2 <= exceptions[0]["left"]
        updated_exceptions = concat(
            build_exception_array(position, remaining), exceptions
        )
        return build_state(
            position + 1,
            remaining,
            when(fits == assumed_granted, exceptions).otherwise(updated_exceptions),
        )

    def build_exception_array(position: Column, remaining: Column) -> Column:
        return array(struct(position.alias("turn"), remaining.alias("left")))

    def build_state(position: Column, remaining: Column, exceptions: Column) -> Column:
        return struct(
            position.alias("turn"),
            remaining.alias("left"),
            exceptions.alias("exceptions"),
        )

    queue = sort_array(collect_list(struct(*order_by, struct("*").alias("row"))))
    opening_balance = col("_queue")[0]["row"]["balance"]
    final_state = aggregate(
        "_queue",
        build_state(
            lit(0), opening_balance, build_exception_array(lit(-1), opening_balance)
        ),
        process_request,
    )
    exploded_df = (
        requests.groupBy(payer_col)
        .agg(queue.alias("_queue"))
        .withColumn("_exceptions", final_state["exceptions"])
        .select(
            payer_col, "_exceptions", posexplode("_queue.row").alias("_turn", "_row")
        )
    )
    position = col("_turn")
    amount = col("_row.amount")
    assumed_granted = (
        amount * 2 <= F.filter("_exceptions", lambda x: x["turn"] < position)[0]["left"]
    )
    decided_df = exploded_df.withColumn(
        "granted", assumed_granted != array_contains("_exceptions.turn", position)
    )
    spent = F.sum(when(col("granted"), amount)).over(
        Window.partitionBy(payer_col).orderBy(position)
    )
    remaining = (col("_row.balance") - zeroifnull(spent)).cast(TOTAL_TYPE)
    result_df = decided_df.select("_row.*", "granted", remaining.alias("_left"))
    return result_df.withColumn("balance", col("_left")).drop("_left")
