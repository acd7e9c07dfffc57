from random import Random

import pytest
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StringType

from bindery.sources.partitioning import BY_LOAD_DAY, MAX_PARTITIONS, Partitioning
from bindery.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, collect_rows
from tests.events import Stopped, stop
from tests.shuffles import measure_shuffle_bytes


def make_id_value_df(warehouse, *rows):
    values = ", ".join(f"({id}L, {value})" for id, value in rows)
    return warehouse.spark.sql(f"VALUES {values} AS t(id, value)").coalesce(1)


def get_range_partitioned_table(warehouse, width):
    return warehouse.table(
        "values", ["id"], partitioning=Partitioning.by_range("id", width)
    )


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_transaction_commits_atomically(warehouse):
    warehouse.table("left", ["id"]).append(make_id_value_df(warehouse, (1, 1)))
    with warehouse.transaction():
        warehouse.table("left").upsert(make_id_value_df(warehouse, (1, 2)))
        warehouse.table("right").append(make_id_value_df(warehouse, (9, 9)))
        warehouse.marks["position"] = 7
        before_commit = reopen_warehouse(warehouse)

    assert_same_rows(before_commit.table("left").read(), [(1, 1)])
    assert not before_commit.table("right").exists() and not before_commit.marks
    after_commit = reopen_warehouse(warehouse)
    assert_same_rows(after_commit.table("left").read(), [(1, 2)])
    assert after_commit.table("right").exists() and after_commit.marks == {
        "position": 7
    }


def test_failed_load_is_rolled_back(warehouse):
    table = warehouse.table("values", ["id"])
    table.append(make_id_value_df(warehouse, (1, 1)))
    with pytest.raises(Stopped):
        warehouse.together(
            lambda: table.overwrite(make_id_value_df(warehouse, (2, 2))), stop
        )
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert_same_rows(reader.table("values").read(), [(1, 1)])


def test_conflicting_commit_is_rejected(warehouse):
    stale_writer = reopen_warehouse(warehouse)
    warehouse.table("values").append(make_id_value_df(warehouse, (1, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.table("values").append(make_id_value_df(warehouse, (2, 2)))
    assert_same_rows(reopen_warehouse(warehouse).table("values").read(), [(1, 1)])


def test_reopened_warehouse_loads_latest_version(warehouse):
    for version in range(1, 12):
        with warehouse.transaction():
            warehouse.marks["number"] = version
        assert reopen_warehouse(warehouse).marks["number"] == version


@pytest.mark.parametrize("width", [2, 1_000], ids=["partitioned", "whole"])
def test_random_writes_match_dict_reference_model(warehouse, width):
    table = get_range_partitioned_table(warehouse, width)
    rng = Random(7)
    table.append(warehouse.spark.range(10).withColumn("value", lit(0)))
    expected = dict.fromkeys(range(10), 0)
    for step in range(1, 11):
        changes = {id: step for id in rng.sample(range(-3, 5), 3)}
        if step % 4 == 0:
            deleted_count = table.delete_where(col("id").isin(*changes))
            assert deleted_count == sum(
                expected.pop(id, None) is not None for id in changes
            )
        elif step % 4 == 1:
            table.insert_missing(make_id_value_df(warehouse, *changes.items()))
            expected = changes | expected
        else:
            table.upsert(make_id_value_df(warehouse, *changes.items()))
            expected |= changes
    assert_same_rows(table.read(), expected.items())
    expected_matches = [(id, value) for id, value in expected.items() if -2 <= id < 7]
    assert_same_rows(table.matching(warehouse.spark.range(-2, 7)), expected_matches)


def test_single_key_update_reads_and_rewrites_only_its_partition(warehouse):
    table = get_range_partitioned_table(warehouse, 2)
    table.append(make_id_value_df(warehouse, (1, 5), (2, 5), (3, 5), (4, 5)))
    original_files = set(table.read().inputFiles())
    partition_files = set(table.matching(warehouse.spark.range(2, 3)).inputFiles())
    assert partition_files and all("/_part=1/" in file for file in partition_files)

    assert (
        table.advance(
            make_id_value_df(warehouse, (1, 4), (2, 6), (2, 7)), ["value"]
        ).count
        == 1
    )
    assert original_files - set(table.read().inputFiles()) == partition_files
    assert_same_rows(table.read(), [(1, 5), (2, 7), (3, 5), (4, 5)])


def test_read_after_upsert_is_a_plain_file_scan(warehouse, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table = get_range_partitioned_table(warehouse, 2)
    table.append(make_id_value_df(warehouse, (1, 5), (2, 5)))
    table.upsert(make_id_value_df(warehouse, (2, 6), (9, 6)))
    table.read().explain()
    [_, scan] = capsys.readouterr().out.strip().splitlines()[1:]
    assert "FileScan parquet" in scan


def test_partition_count_is_capped_for_sparse_ids(spark):
    ids = spark.range(50_000).select(xxhash64("id").alias("id"))
    partition_ids = ids.select(Partitioning.by_key(ids, ["id"]).number).distinct()
    assert partition_ids.count() == MAX_PARTITIONS


def test_small_appends_are_compacted(warehouse, monkeypatch):
    monkeypatch.setattr("bindery.sources.table.MAX_FOLDERS_PER_PARTITION", 2)
    table = warehouse.table("values")
    for id in range(5):
        table.append(make_id_value_df(warehouse, (id, 0)))
    assert [
        len(folders) for folders in warehouse.files["values"].partitions.values()
    ] == [1]
    assert_same_rows(table.read(), [(id, 0) for id in range(5)])


def test_upsert_requires_key_based_partitioning(warehouse):
    table = warehouse.table("values", ["id"], partitioning=BY_LOAD_DAY)
    table.append(make_id_value_df(warehouse, (1, 1)))
    with pytest.raises(ValueError, match="no key that decides"):
        table.upsert(make_id_value_df(warehouse, (1, 2)))


def test_surrogate_keys_are_stable_and_never_reused(warehouse):
    table = warehouse.table("values", ["id"], surrogate="key")
    table.sync(make_id_value_df(warehouse, (1, 1), (2, 2)))
    keys_before = dict(collect_rows(table.read().select("id", "key")))
    table.sync(make_id_value_df(warehouse, (1, 5)))
    table.sync(make_id_value_df(warehouse, (1, 5), (2, 2)))
    keys_after = dict(collect_rows(table.read().select("id", "key")))
    assert keys_after[1] == keys_before[1] and keys_after[2] > max(keys_before.values())


def test_delete_does_not_rewrite_unmatched_partitions(warehouse):
    table = get_range_partitioned_table(warehouse, 2)
    table.append(make_id_value_df(warehouse, *((id, 0) for id in range(6))))
    unmatched_files = {
        file for file in table.read().inputFiles() if "/_part=2/" in file
    }
    assert table.delete_where(col("id") < 3) == 3
    assert_same_rows(table.read().select("id"), [(3,), (4,), (5,)])
    assert unmatched_files < set(table.read().inputFiles())
    assert warehouse.files["values"].partitions.keys() == {"1", "2"}


def test_schema_evolution_must_be_explicit(warehouse):
    table = warehouse.table("values", ["id"])
    table.append(make_id_value_df(warehouse, (1, 1)))
    extra_column_df = make_id_value_df(warehouse, (2, 2)).withColumn("note", lit("new"))
    with pytest.raises(ValueError, match="table values holds"):
        table.append(extra_column_df)
    table.add_column("note", StringType())
    table.append(extra_column_df)
    assert_same_rows(table.read(), [(1, 1, None), (2, 2, "new")])


@pytest.mark.parametrize("stored", [True, False], ids=["stored", "initial"])
def test_upsert_without_broadcast_does_not_shuffle_target_table(
    warehouse, configure, stored
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    spark = warehouse.spark
    table = get_range_partitioned_table(warehouse, 50_000)
    initial_df = spark.range(100_000).selectExpr("id", "md5(string(id)) AS value")
    changes_df = spark.range(0, 110_000, 100).selectExpr("id", "'new' AS value")
    if stored:
        table.append(initial_df)
    assert (
        measure_shuffle_bytes(spark, lambda: table.upsert(changes_df, initial_df))
        < 400_000
    )
    counts = table.read().groupBy(col("value") == "new").count()
    assert_same_rows(counts, [(True, 1_100), (False, 99_000)])


def test_upsert_compacts_partitions_with_too_many_files(warehouse, monkeypatch):
    for module in ("table", "partitioning"):
        monkeypatch.setattr(f"bindery.sources.{module}.MAX_FILES_PER_PARTITION", 2)
    table = get_range_partitioned_table(warehouse, 1_000)
    initial_df = warehouse.spark.range(0, 100, numPartitions=10).withColumn(
        "value", lit(0)
    )
    for id in range(4):
        table.upsert(make_id_value_df(warehouse, (id, 1)), initial_df)
        assert len(table.read().inputFiles()) <= 3
    assert_same_rows(table.read(), [(id, int(id < 4)) for id in range(100)])
