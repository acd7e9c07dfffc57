from decimal import Decimal

from pyspark.sql.functions import spark_partition_id

from bindery.sources.csv_files import (
    publish_csv,
    get_published_csv_path,
    read_csv,
    write_csv,
)
from tests.comparison import assert_same_rows
from tests.odd_tables import TEXTS
from tests.tables import at


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        *TEXTS,
        None,
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\\N",
        "NaN",
        "﻿",
        "\0",
        "x" * 50_000,
    ]
    numbers = [0.1 + 0.2, 1e-300, float("nan"), float("inf"), float("-inf"), None]
    timestamp = at("2025-03-01 10:00:00.000001")
    amount = Decimal("-1.50")
    rows = [
        (text, numbers[i % 6], timestamp, amount, text) for i, text in enumerate(texts)
    ]
    schema = (
        "first string, number double, at timestamp, amount decimal(9,2), last string"
    )
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), schema, multi_line=True), rows
    )


def test_read_csv_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'id,name\r\n1,"a,b"\r\n2,c\r\n')
    assert_same_rows(
        read_csv(spark, str(tmp_path), "id int, name string"), [(1, "a,b"), (2, "c")]
    )


def test_large_csv_without_multiline_is_split_into_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 10_000)
    (tmp_path / "in.csv").write_text("id\n" + "".join(f"{n}\n" for n in range(9_000)))
    df = read_csv(spark, str(tmp_path), "id int")
    assert df.select(spark_partition_id()).distinct().count() > 3
    assert_same_rows(df, [(n,) for n in range(9_000)])


def test_publish_csv_replaces_previous_export(spark, warehouse):
    for row_count in (5, 2):
        publish_csv(warehouse, "report", spark.range(row_count))
    assert_same_rows(
        read_csv(spark, get_published_csv_path(warehouse, "report")), [(0,), (1,)]
    )
