import pytest

from bindery.operators.key_set import KeySet
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("threshold", "max_cells"),
    [("10MB", 500), (-1, 500), (-1, 1)],
    ids=["few", "many", "full"],
)
def test_key_set_splits_rows_exactly_despite_filter_false_positives(
    spark, configure, monkeypatch, threshold, max_cells
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr("bindery.operators.key_set._MAX_CELLS", max_cells)
    monkeypatch.setattr("bindery.operators.key_set._CELLS_PER_BLOCK", 7)
    ids = [*range(-300, 300), 3, 4, None]
    lookup_ids = range(-600, 600, 3)
    df = spark.createDataFrame([(id,) for id in ids], "id bigint")
    keys_df = spark.createDataFrame([(id,) for id in (*lookup_ids, 3, None)], "id int")
    key_set = KeySet(keys_df, len(lookup_ids) + 2)

    assert_same_rows(key_set.matching(df), [(id,) for id in ids if id in lookup_ids])
    unshuffled_df, shuffled_df = key_set.others(df)
    assert_same_rows(
        unshuffled_df.union(shuffled_df), [(id,) for id in ids if id not in lookup_ids]
    )
