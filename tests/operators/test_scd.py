import pytest

from bindery.operators.quality import DataQualityError
from bindery.operators.scd import Scd2Spec
from tests.comparison import assert_same_rows
from tests.tables import at

JAN, FEB, MAR, APR, MAY = (at(f"2025-0{month}-01") for month in range(1, 6))
KEEP_DELETED_VERSIONING = Scd2Spec("id", ("name",), ignore_case=("name",))
CLOSE_DELETED_VERSIONING = Scd2Spec("id", ("name",), close_deleted=True)


def make_dimension_df(spark, *versions):
    schema = "id int, name string, valid_from timestamp, valid_to timestamp, is_current boolean"
    return spark.createDataFrame(
        [(*version, version[-1] is None) for version in versions], schema
    )


def make_states_df(spark, *rows):
    return spark.createDataFrame(
        rows, "id int, name string, at timestamp, is_deleted boolean"
    )


def test_new_version_requires_changed_attributes_and_later_timestamp(spark):
    dim_df = make_dimension_df(
        spark, *((id, "Ada", FEB, None) for id in (1, 2, 3)), (4, None, FEB, None)
    )
    source_df = make_states_df(
        spark,
        (1, "ADA", MAR, False),
        (2, None, MAR, False),
        (3, "Eve", FEB, False),
        (4, None, MAR, False),
        (5, "New", JAN, False),
    )
    changes_df = KEEP_DELETED_VERSIONING.detect_changes(dim_df, source_df)
    assert_same_rows(
        changes_df.select("id", "change_type"),
        [(2, "CHANGED"), (3, "CHANGED"), (5, "NEW")],
    )
    expected = make_dimension_df(
        spark, (2, "Ada", FEB, MAR), (2, None, MAR, None), (5, "New", JAN, None)
    )
    assert_same_rows(
        KEEP_DELETED_VERSIONING.version_updates(changes_df, "at"), expected
    )


def test_delete_closes_version_and_reinsert_does_not_overlap_previous(spark):
    dim_df = make_dimension_df(spark, (1, "Ada", JAN, None), (2, "Eve", JAN, APR))
    source_df = make_states_df(
        spark, (1, "Ada", MAR, True), (2, "Eve", MAR, False), (3, "Gone", MAR, True)
    )
    updates_df = CLOSE_DELETED_VERSIONING.version_updates(
        CLOSE_DELETED_VERSIONING.detect_changes(dim_df, source_df), "at"
    )
    assert_same_rows(
        updates_df,
        make_dimension_df(spark, (1, "Ada", JAN, MAR), (2, "Eve", APR, None)),
    )


def test_history_skips_unchanged_rows_and_leaves_gap_after_delete(spark):
    changelog_df = make_states_df(
        spark,
        (1, None, JAN, False),
        (1, None, FEB, False),
        (1, None, MAR, True),
        (1, None, APR, False),
        (1, "Ada", MAY, False),
        (2, "Gone", JAN, True),
    )
    expected = make_dimension_df(
        spark, (1, None, JAN, MAR), (1, None, APR, MAY), (1, "Ada", MAY, None)
    )
    assert_same_rows(
        CLOSE_DELETED_VERSIONING.history(changelog_df, ["at"], "at").select(
            expected.columns
        ),
        expected,
    )


@pytest.mark.parametrize(
    "periods",
    [
        pytest.param([(JAN, None), (FEB, None)], id="two current"),
        pytest.param([(JAN, FEB)], id="none current"),
        pytest.param([(JAN, FEB), (MAR, None)], id="gap"),
        pytest.param([(JAN, MAR), (FEB, MAR), (MAR, None)], id="overlap"),
        pytest.param([(JAN, JAN), (FEB, None)], id="empty"),
    ],
)
def test_inconsistent_validity_periods_are_rejected(spark, periods):
    valid_df = make_dimension_df(spark, (2, "Eve", JAN, FEB), (2, "Ada", FEB, None))
    KEEP_DELETED_VERSIONING.require_seamless(valid_df)
    with pytest.raises(DataQualityError):
        KEEP_DELETED_VERSIONING.require_seamless(
            valid_df.union(make_dimension_df(spark, *((1, "Ada", *p) for p in periods)))
        )


def test_multiple_current_versions_are_reported_and_rejected(spark):
    invalid_df = make_dimension_df(
        spark, (1, "Ada", JAN, None), (1, "Eve", FEB, None), (2, "Ada", FEB, FEB)
    )
    assert_same_rows(
        KEEP_DELETED_VERSIONING.audit(invalid_df), [(1, 2, 2, 0), (2, 1, 0, 1)]
    )
    with pytest.raises(DataQualityError, match='1 found, such as {"id":1'):
        KEEP_DELETED_VERSIONING.require_single_current(invalid_df)
