"""Command-line interface: run a job or a SQL query, and show or save the result."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from registrum.catalog import Job, all_jobs
from registrum.plans.reports.views import publish_views
from registrum.sources.register import Register
from registrum.workspace import clear_scratch


def main(arguments: Sequence[str] | None = None) -> None:
    """Entry point of ``python -m registrum``."""
    parser = argparse.ArgumentParser(
        "registrum", description="Jobs on a company register."
    )
    run_command(parser, {"sql": _run_sql_query, **all_jobs()}, arguments)


def run_command(
    parser: argparse.ArgumentParser,
    jobs: dict[str, Job],
    arguments: Sequence[str] | None,
) -> None:
    """Add each job as a subcommand of ``parser`` and run the one selected by ``arguments``."""
    _add_commands(parser, jobs)
    options = vars(parser.parse_args(arguments))
    name, spark_conf, rows_to_show, result_dir = map(
        options.pop, ("job", "conf", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("registrum").setLevel(logging.INFO)

    spark = (
        SparkSession.builder.appName(name).config(map=dict(spark_conf)).getOrCreate()
    )
    try:
        result_df = jobs[name](spark, **options)
        if result_dir:
            result_df.write.parquet(result_dir)
            result_df = spark.read.parquet(result_dir)
        result_df.show(rows_to_show, truncate=False)
    finally:
        clear_scratch(spark)


def _run_sql_query(
    spark: SparkSession, data_dir: str, *, query: str = "SHOW VIEWS"
) -> DataFrame:
    """Run an ad hoc SQL query on the register's views, or list them if no query is given."""
    publish_views(Register(spark, data_dir))
    return spark.sql(query)


def _add_commands(parser: argparse.ArgumentParser, jobs: dict[str, Job]) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_common_options(subparser)
        for option, default in (job.__kwdefaults__ or {}).items():
            _add_job_option(subparser, option, default)


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "data_dir", help="folder of the register's tables and deliveries"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="new folder for the result as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )


def _add_job_option(
    parser: argparse.ArgumentParser, name: str, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    if name == "output_dir":
        # Required because the job would otherwise publish to scratch space, cleared on exit.
        parser.add_argument(
            flag, required=True, metavar="FOLDER", help="where to publish"
        )
    elif isinstance(default, bool):
        parser.add_argument(
            flag, default=default, action=argparse.BooleanOptionalAction
        )
    else:
        parser.add_argument(
            flag, default=default, type=type(default), help="default: %(default)s"
        )


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
