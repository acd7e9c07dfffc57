"""Tests for WAL parsing. All log lines are synthetic, and some are deliberately malformed."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from bindery.functions import wal
from tests.functions.evaluation import assert_maps, evaluate

LINE_PREFIX = "table oltp.orders: "


def extract_fields(image):
    return array(wal.parse_field_names(image), wal.parse_field_values(image))


def test_log_position_parses_lsn_as_number(spark):
    cases = {"0/9": 9, "0/10": 16, "1/a": 2**32 + 10, "FFFFFFFF/FFFFFFFF": 2**64 - 1}
    malformed = dict.fromkeys(["", "9", "1/2/3", "123456789/0", "G/1", "1/1\n"], 0)
    assert_maps(spark, wal.log_position, cases | malformed)


def test_parse_table_name_matches_literally(spark):
    cases = {
        f"{LINE_PREFIX}TRUNCATE: (no-flags)": "orders",
        "table oltp.orders_archive: INSERT: a[int]:1": "orders_archive",
        "table oltpXorders: INSERT: a[int]:1": None,
        "BEGIN 7": None,
    }
    assert_maps(spark, lambda line: wal.parse_table_name(line, "oltp"), cases)


def test_new_image_returns_null_for_malformed_lines(spark):
    malformed = [
        "INSERT: a[int]:1 b[text]:'cut off",
        "INSERT: a[int]:1  b[int]:2",
        "INSERT: a[int]:1 ",
        "INSERT: a[text]:'x'y",
        "UPDATE: a[int]:1",
        "UPDATE: old-key: a[int]:1 new-tuple:",
        "DELETE: (no-tuple-data)",
    ]
    cases = {"DELETE: a[int]:1": "a[int]:1", **dict.fromkeys(malformed)}
    assert_maps(
        spark,
        wal.new_image,
        {LINE_PREFIX + body: image for body, image in cases.items()},
    )


def test_get_field_value_uses_first_of_duplicate_fields(spark):
    def get_id(image):
        return wal.get_field_value(
            wal.parse_field_names(image), wal.parse_field_values(image), "id"
        )

    cases = {
        "id[int]:null id[int]:2": None,
        "id[int]:1 id[int]:2": "1",
        "order_id[int]:1": None,
    }
    assert_maps(spark, get_id, cases)


def test_parses_long_values_and_many_fields(spark):
    escaped_text = "it''s " * 100_000
    line = f"{LINE_PREFIX}INSERT: note[text]:'{escaped_text}'" + " a[int]:1" * 20_000
    [(names, values)] = evaluate(
        spark, lambda text: extract_fields(wal.new_image(text)), [line]
    )
    assert (len(names), values[0]) == (20_001, "it's " * 100_000)


SYNTAX_FRAGMENTS = st.sampled_from(
    ["'", " ", "\n", "null", " new-tuple: ", "a[int]:1", "]", "é"]
)
ROW_IMAGES = st.lists(
    st.tuples(
        st.sampled_from(["a", "b_2"]),
        st.none() | st.lists(SYNTAX_FRAGMENTS, max_size=5).map("".join),
    ),
    min_size=1,
    max_size=4,
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(updates=st.lists(st.tuples(ROW_IMAGES, ROW_IMAGES), min_size=15, max_size=30))
def test_row_images_round_trip_through_wal_format(spark, updates):
    def format_value(text):
        return "null" if text is None else "'" + text.replace("'", "''") + "'"

    def format_image(image):
        return " ".join(
            f"{name}[some type]:{format_value(text)}" for name, text in image
        )

    def parse_images(line):
        return array(
            extract_fields(wal.old_image(line)), extract_fields(wal.new_image(line))
        )

    lines = [
        f"{LINE_PREFIX}UPDATE: old-key: {format_image(old)} new-tuple: {format_image(new)}"
        for old, new in updates
    ]
    parsed = evaluate(spark, parse_images, lines)
    assert [
        tuple(list(zip(*image)) for image in images) for images in parsed
    ] == updates
