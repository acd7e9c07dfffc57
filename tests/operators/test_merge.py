from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from bindery.operators import merge
from bindery.operators.keys import with_surrogate_key
from tests.comparison import assert_same_rows


def make_id_value_df(spark, *rows):
    return spark.createDataFrame(rows, "id long, value long")


def test_get_latest_records_supports_descending_key_on_min_long(spark):
    df = make_id_value_df(spark, (1, 2**63 - 1), (1, -(2**63)), (1, 0), (2, 5))
    assert_same_rows(
        merge.get_latest_records(df, ["id"], ["value"]), [(1, 2**63 - 1), (2, 5)]
    )
    lowest_df = merge.get_latest_records(
        df, ["id"], [merge.descending_sort_key("value")]
    )
    assert_same_rows(lowest_df, [(1, -(2**63)), (2, 5)])


def test_filter_newer_records_excludes_older_and_equal_versions(spark):
    target_df = make_id_value_df(spark, (1, 5), (2, 5), (3, 5), (4, None))
    source_df = make_id_value_df(spark, (1, 4), (2, 5), (3, 6), (4, 0), (5, 0))
    newer_df = merge.filter_newer_records(source_df, target_df, ["id"], ["value"])
    assert_same_rows(newer_df.select("id", "_before.id"), [(3, 3), (4, 4), (5, None)])


def test_update_where_reads_pre_update_values(spark):
    df = make_id_value_df(spark, (1, 2), (3, None))
    swapped_df = merge.update_where(
        df, col("value") > 0, id=col("value"), value=col("id")
    )
    assert_same_rows(swapped_df, [(2, 1), (3, None)])


def test_delete_where_keeps_rows_when_condition_is_null(spark):
    df = make_id_value_df(spark, (1, 2), (2, 0), (3, None))
    assert_same_rows(merge.delete_where(df, col("value") > 0), [(2, 0), (3, None)])


def test_compute_changes_excludes_unchanged_rows(spark):
    target_df = make_id_value_df(spark, (1, None), (2, 5), (3, 5), (4, 5))
    source_df = make_id_value_df(spark, (1, None), (2, 5), (3, None), (5, 7))
    changes_df = merge.compute_changes(target_df, source_df, ["id"]).drop(
        merge.BEFORE_COL
    )
    assert_same_rows(changes_df, [(3, None, False), (4, 5, True), (5, 7, False)])


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(200_000)
    keyed_df = with_surrogate_key(df, "key", ["id"], above=50)
    distinct_count, min_key = keyed_df.agg(count_distinct("key"), F.min("key")).first()
    assert distinct_count == 200_000 and min_key > 50
    assert keyed_df.exceptAll(
        with_surrogate_key(df.repartition(3), "key", ["id"], 50)
    ).isEmpty()
