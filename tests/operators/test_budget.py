from decimal import Decimal
from random import Random

import pytest

from bindery.operators.budget import MAX_QUEUE_ROWS_SETTING, allocate_budget
from bindery.operators.slicing import MIN_SLICE_ROWS_SETTING
from tests.comparison import assert_same_rows

BALANCES = {
    1: Decimal("900.00"),
    2: Decimal("0.00"),
    3: Decimal("-5.00"),
    4: Decimal("100000.00"),
}


@pytest.mark.parametrize("longest_walk", [1_000, 4], ids=["walked", "halved"])
def test_allocate_budget_matches_sequential_allocation(spark, configure, longest_walk):
    configure(MAX_QUEUE_ROWS_SETTING, longest_walk)
    configure(MIN_SLICE_ROWS_SETTING, 20)
    rng = Random(5)
    remaining = dict(BALANCES)
    requests = []
    expected = []
    for seq_num in range(400):
        payer = rng.choice([1, 1, *BALANCES])
        amount = Decimal(rng.choice([1, 100, 1_000, 10_000]) * rng.randint(1, 9)) / 100
        granted = amount <= remaining[payer]
        remaining[payer] -= amount if granted else 0
        requests.append((payer, seq_num, amount, BALANCES[payer]))
        expected.append((payer, seq_num, amount, remaining[payer], granted))

    schema = "payer int, turn int, amount decimal(12,2), balance decimal(38,2)"
    result_df = allocate_budget(
        spark.createDataFrame(requests[::-1], schema), "payer", ["turn"]
    )
    assert_same_rows(
        result_df.select("payer", "turn", "amount", "balance", "granted"), expected
    )
