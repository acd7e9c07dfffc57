import pytest
from pyspark.sql.functions import lit, sequence, spark_partition_id, transform, xxhash64

from bindery.llm.joins import (
    MAX_BROADCAST_ROWS_SETTING,
    broadcast_if_small,
    lookup_join,
)
from bindery.sources.scratch import stage
from tests.comparison import assert_same_rows


@pytest.fixture(autouse=True)
def no_help_from_spark(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_spreads_skewed_key_across_partitions_without_losing_rows(
    spark, configure, how
):
    configure(MAX_BROADCAST_ROWS_SETTING, -1)
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 4 = 0, nullif(id, 8), 0) AS key", "id"
    )
    lookup_table = stage(spark.range(20_000).selectExpr("id AS key", "-id AS value"))
    joined_df = lookup_join(skewed_df, lookup_table, ["key"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_table.rows, "key", how))
    assert (
        joined_df.where("id % 4 > 0").select(spark_partition_id()).distinct().count()
        > 3
    )


def test_does_not_broadcast_table_with_few_but_wide_rows(spark, configure, capsys):
    configure(MAX_BROADCAST_ROWS_SETTING, 100)
    for array_size, expect_broadcast in ((1, True), (5_000, False)):
        noise = transform(sequence(lit(1), lit(array_size)), lambda n: xxhash64(n))
        lookup_table = stage(spark.range(1).withColumn("noise", noise))
        spark.range(9).join(broadcast_if_small(lookup_table), "id").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expect_broadcast
