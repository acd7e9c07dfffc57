import pytest

from bindery import __main__ as command_line
from bindery.jobs import get_all_jobs
from bindery.plans.analytics.hierarchies import authors_without_books
from bindery.sources.csv_files import read_csv
from tests.comparison import assert_same_rows


@pytest.fixture
def bindery(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test SparkSession and returns stdout."""
    monkeypatch.setattr(command_line, "build_session", lambda _name: spark)

    def run_cli(*args) -> str:
        command_line.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_shows_every_job_with_description(bindery):
    descriptions = dict(line.split(maxsplit=1) for line in bindery("list").splitlines())
    assert descriptions.keys() == get_all_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_output_option_writes_full_result(bindery, spark, sample_dir, tmp_path):
    run_args = ("run", "authors_without_books", sample_dir)
    bindery(*run_args, "--output", tmp_path / "parquet")
    bindery(*run_args, "--output", tmp_path / "csv", "--format", "csv")
    expected = authors_without_books(spark, sample_dir)
    assert_same_rows(spark.read.parquet(str(tmp_path / "parquet")), expected)
    assert_same_rows(read_csv(spark, str(tmp_path / "csv")), expected)


def test_status_shows_completed_load(bindery, sample_dir, tmp_path):
    with pytest.raises(SystemExit, match="has no table pipeline_runs"):
        bindery("status", tmp_path)
    preview = bindery(
        "run", "silver_authors_merge", sample_dir, "--warehouse", tmp_path
    )
    assert "author_name" in preview
    assert "silver_authors" in bindery("status", tmp_path)


def test_sql_can_query_input_and_warehouse_tables(bindery, sample_dir, tmp_path):
    bindery("run", "dim_book_load", sample_dir, "--warehouse", tmp_path)
    query = "SELECT bool_and(list_price = price) AS same FROM dim_book JOIN books USING (book_id)"
    assert "|true|" in bindery(
        "sql", query, "--data-dir", sample_dir, "--warehouse", tmp_path
    )


def test_warehouse_option_is_rejected_when_job_does_not_use_it(
    bindery, sample_dir, tmp_path
):
    with pytest.raises(SystemExit, match="keeps no tables"):
        bindery("run", "cohort_retention", sample_dir, "--warehouse", tmp_path)


def test_report_reads_star_schema_from_warehouse(bindery, sample_dir, tmp_path):
    bindery("run", "fact_order_line_load", sample_dir, "--warehouse", tmp_path)
    output = bindery(
        "run", "revenue_by_genre", tmp_path / "no_tables", "--warehouse", tmp_path
    )
    assert output == bindery("run", "revenue_by_genre", sample_dir)


def test_set_option_passes_and_validates_job_parameters(
    bindery, spark, sample_dir, tmp_path
):
    run_args = ("run", "customer_order_sequence", sample_dir)
    bindery(*run_args, "--set", "customer_id=7", "--output", tmp_path / "out")
    history_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(history_df.select("customer_id").distinct(), [(7,)])
    with pytest.raises(SystemExit, match="takes customer_id, not author_id"):
        bindery(*run_args, "--set", "author_id=7")
