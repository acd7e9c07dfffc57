from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import parse_json
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType

from bindery.functions import parsing
from tests.functions.evaluation import assert_maps
from tests.tables import at


@pytest.fixture(autouse=True, params=[True, False], ids=["ansi", "lenient"])
def any_sql_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_parse_day_requires_valid_iso_date(spark):
    invalid = [
        "2025-02-29",
        "2025-1-5",
        " 2025-01-05",
        "2025-01-05\n",
        "2025-01-05 10:00:00",
    ]
    cases = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys([*invalid, "", None])}
    assert_maps(spark, parsing.parse_day, cases)


def test_parse_instant_applies_offset_and_defaults_to_utc(spark):
    cases = {
        "2025-03-01": at("2025-03-01"),
        "2025-03-01 10:00:00": at("2025-03-01 10:00"),
        "2025-03-01T10:00:00.25Z": at("2025-03-01 10:00:00.25"),
        "2025-03-01 10:00:00+02": at("2025-03-01 08:00"),
        "2025-03-01 23:00:00.000001-03:30": at("2025-03-02 02:30:00.000001"),
        **dict.fromkeys(
            ["2025-03-01 10:00", "2025-03-01 24:00:00", "2025-03-01+02", "now"]
        ),
    }
    assert_maps(spark, parsing.parse_instant, cases)


def test_parse_amount_rounds_half_up_and_rejects_overflow_or_malformed_input(spark):
    cases = {
        " 12.5 ": Decimal("12.50"),
        "+0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "0" * 60 + "7": Decimal("7.00"),
        "9999999999.994": Decimal("9999999999.99"),
        **dict.fromkeys(
            ["9999999999.995", "9" * 60, "1e3", ".5", "5.", "\t5", "12,50", "NaN"]
        ),
    }
    assert_maps(spark, parsing.parse_amount, cases)


def test_repair_amount_accepts_decimal_comma_and_strips_currency_code(spark):
    cases = {
        "12,50": Decimal("12.50"),
        " 12.50 EUR ": Decimal("12.50"),
        "-3,5 PLN": Decimal("-3.50"),
        **dict.fromkeys(
            ["1,234.50", "1,2,3", "5 eur", "5 EURO", "5 EUR EUR", "invalid", ""]
        ),
    }
    assert_maps(spark, parsing.repair_amount, cases)


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            IntegerType(),
            {"-007": -7, "2147483648": None, "+1": None, "1.0": None, " 1": None},
        ),
        (LongType(), {str(-(2**63)): -(2**63), str(2**63): None}),
        (
            DecimalType(4, 2),
            {"99.9": Decimal("99.90"), "100": None, "1.005": None, "NaN": None},
        ),
        (StringType(), {" as it is ": " as it is "}),
    ],
    ids=str,
)
def test_parse_as_never_rounds_or_overflows(spark, data_type, cases):
    assert_maps(spark, partial(parsing.parse_as, data_type=data_type), cases)


def test_parse_json_object_requires_exactly_one_object(spark):
    cases = {
        ' {"id": 1, "name": "a\\u00e9"} ': (1, "aé"),
        '{"id": "1", "name": "kept"}': (None, "kept"),
        '{"id": {"id": 1}, "name": "kept"}': (None, "kept"),
        '{"id": 9223372036854775808}': (None, None),
        "{}": (None, None),
        **dict.fromkeys(
            ['{"id": 1', '{"id": 1} x', '{"id": 1},{"id": 2}', '[{"id": 1}]']
        ),
        **dict.fromkeys(["{'id': 1}", "null", "7", "", None]),
        # Crafted to mimic the parser's internal end-of-input sentinel.
        '{"id": 1},{"_end":true}]} junk': None,
    }
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    parsed_df = input_df.select(
        "text", parsing.parse_json_object("text", "id bigint, name string")
    )
    assert {
        text: fields and (fields.id, fields.name)
        for text, fields in parsed_df.collect()
    } == cases


def test_parse_json_object_rejects_input_with_malformed_nested_object(spark):
    def parse_id(text):
        return parsing.parse_json_object(text, "inner struct<name string>, id bigint")[
            "id"
        ]

    cases = {
        '{"inner": 5, "id": 1}': 1,
        '{"inner": {"name": "unclosed\t}, "id": 1}': None,
    }
    assert_maps(spark, parse_id, cases)


def test_parse_json_amount_requires_number_with_whole_cents(spark):
    cases = {
        "12.500": Decimal("12.50"),
        "-3": Decimal("-3.00"),
        "1.25e2": Decimal("125.00"),
        **dict.fromkeys(["1.005", '"12.50"', "10000000000", "true", "null"]),
    }
    assert_maps(spark, lambda text: parsing.parse_json_amount(parse_json(text)), cases)
