"""Command-line interface: ``python -m bindery list``, ``run``, ``sql`` and ``status``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from bindery.jobs import get_all_jobs, writes_tables
from bindery.plans.metadata import pipeline_runs
from bindery.plans.operations.health import compute_pipeline_health
from bindery.session import build_session
from bindery.sources.csv_files import write_csv
from bindery.sources.inputs import create_input_views
from bindery.sources.warehouse import Warehouse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bindery", description="Run the bookstore's data jobs."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder for the whole result (default: a preview)"
    )
    output_parser.add_argument(
        "--format", choices=("parquet", "csv"), default="parquet"
    )

    run_parser = subparsers.add_parser("run", parents=[output_parser], help="run a job")
    run_parser.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="a name from the list"
    )
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--warehouse", help="where a load keeps its tables, or a report finds them"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job",
    )
    run_parser.set_defaults(command=_run)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query the tables with Spark SQL"
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument("--data-dir", help="a folder of input tables to query")
    sql_parser.add_argument("--warehouse", help="a warehouse folder to query")
    sql_parser.set_defaults(command=_sql)

    status_parser = subparsers.add_parser(
        "status", help="show how a warehouse's pipelines have been doing"
    )
    status_parser.add_argument("warehouse", help="the warehouse folder")
    status_parser.set_defaults(command=_status)
    return parser


def _list(_options: argparse.Namespace) -> None:
    for name, job in get_all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = get_all_jobs()[options.job]
    job_kwargs = dict(_parse_job_argument(job, setting) for setting in options.set)
    if options.warehouse:
        param_name = "target" if writes_tables(job) else "stored_in"
        if param_name not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{options.job} keeps no tables; use --output to save its result"
            )
        job_kwargs[param_name] = options.warehouse
    _output_result(
        job(build_session(f"bindery {options.job}"), options.data_dir, **job_kwargs),
        options,
    )


def _parse_job_argument(
    job: Callable[..., DataFrame], setting: str
) -> tuple[str, object]:
    """Parse ``NAME=VALUE`` into a keyword argument. Non-string values are parsed as JSON."""
    name, _, raw_value = setting.partition("=")
    _, _, *optional_params = inspect.signature(job).parameters.values()
    param_types = {param.name: param.annotation for param in optional_params}
    if name not in param_types:
        raise SystemExit(
            f"{job.__name__} takes {', '.join(param_types) or 'no arguments'}, not {name}"
        )
    try:
        return name, (
            raw_value if param_types[name].startswith("str") else json.loads(raw_value)
        )
    except ValueError:
        raise SystemExit(f"{name} must be of type {param_types[name]}") from None


def _sql(options: argparse.Namespace) -> None:
    spark = build_session("bindery sql")
    if options.data_dir:
        create_input_views(spark, options.data_dir)
    if options.warehouse:
        Warehouse(spark, options.warehouse).create_views()
    _output_result(spark.sql(options.query), options)


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if not options.output:
        df.show()
    elif options.format == "csv":
        write_csv(df, options.output)
    else:
        df.write.parquet(options.output)


def _status(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session("bindery status"), options.warehouse)
    try:
        health_df = compute_pipeline_health(pipeline_runs(warehouse).read())
    except LookupError as exc:
        raise SystemExit(exc) from None
    health_df.dropna(subset="pipeline_name").orderBy("layer", "pipeline_name").show(
        truncate=False
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the command-line arguments."""
    options = _build_parser().parse_args(argv)
    options.command(options)


if __name__ == "__main__":
    main()
