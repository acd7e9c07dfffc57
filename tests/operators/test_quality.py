import json

from bindery.operators import quality
from bindery.operators.quality import ErrorType, Rule
from tests.comparison import assert_same_rows

RULES = (
    Rule.required("kind"),
    Rule.one_of("kind", ["plain", "it's odd"]),
    Rule.positive("price", ErrorType.INVALID_PRICE),
)


def rows(spark):
    values = [(1, "it's odd", None), (2, None, 5), (3, "PLAIN", 0)]
    return spark.createDataFrame(values, "id int, kind string, price int")


def test_null_passes_all_rules_except_required(spark):
    assert_same_rows(quality.filter_valid_rows(rows(spark), RULES).select("id"), [(1,)])


def test_find_violations_returns_one_row_per_failed_rule_with_raw_payload(spark):
    violations = (
        quality.find_violations(rows(spark), RULES)
        .orderBy("id", "column_name")
        .collect()
    )
    assert [(row.id, row.column_name, row.error_type) for row in violations] == [
        (2, "kind", "MISSING_REQUIRED_FIELD"),
        (3, "kind", "INVALID_STATUS"),
        (3, "price", "INVALID_PRICE"),
    ]
    assert json.loads(violations[0].raw_payload) == {"id": 2, "kind": None, "price": 5}


def test_first_failure_follows_rule_order(spark):
    result_df = rows(spark).select(
        "id", quality.first_failure(RULES[::-1])["error_type"]
    )
    assert_same_rows(
        result_df, [(1, None), (2, "MISSING_REQUIRED_FIELD"), (3, "INVALID_PRICE")]
    )


def test_find_duplicates_ignores_null_keys(spark):
    df = spark.createDataFrame(
        enumerate(["a", "a", "b", None, None]), "id int, key string"
    )
    assert_same_rows(quality.find_duplicates(df, ["key"]), [("a", 0, 2), ("a", 1, 2)])
