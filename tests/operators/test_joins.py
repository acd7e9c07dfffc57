from random import Random

from pyspark.sql import functions as F

from bindery.operators.joins import join_as_of, with_group_aggregates
from bindery.sources.scratch import materialize
from tests.comparison import assert_same_rows


def test_as_of_join_matches_brute_force_lookup(spark, any_slicing):
    rng = Random(2)
    starts = [
        (key, valid_from)
        for key in (1, 2, None)
        for valid_from in rng.sample(range(5, 40), 6)
    ]
    versions = [(*start, rng.choice([None, f"v{n}"])) for n, start in enumerate(starts)]
    versions.append((2, None, "always"))
    times = [None, *range(45), *[20] * 30]
    events = [
        (n, rng.choice([1, 1, 2, 3, None]), rng.choice(times)) for n in range(300)
    ]

    def get_label_as_of(key, time):
        candidates = [
            v for v in versions if key and v[0] == key and (v[1] or 0) <= (time or 0)
        ]
        return (
            max(candidates, key=lambda version: version[1] or 0)[2]
            if candidates
            else None
        )

    joined_df = join_as_of(
        materialize(spark.createDataFrame(events, "id int, key int, time int")),
        materialize(
            spark.createDataFrame(versions, "key int, since int, label string")
        ),
        ["key"],
        at="time",
        since="since",
    )
    assert_same_rows(
        joined_df,
        [(n, key, time, get_label_as_of(key, time)) for n, key, time in events],
    )


def test_group_aggregates_treat_null_key_as_a_group(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 5), (None, 5)], "owner string, n int"
    )
    expected = [("a", 1, 3), ("a", 2, 3), (None, 5, 10), (None, 5, 10)]
    assert_same_rows(with_group_aggregates(df, ["owner"], total=F.sum("n")), expected)
