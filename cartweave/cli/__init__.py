"""Command-line interface for running a batch job, streaming job or query by name.

python -m cartweave job ingest-bulk-orders --inputs IN --warehouse OUT --run-id 2017-01-15
python -m cartweave stream visitor-sessions --warehouse OUT --bundle-requests LANDING
python -m cartweave query trending-products --inputs IN --output REPORT
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartweave.cli import commands, options
from cartweave.session import build_session
from cartweave.sources.scratch import temporary_copies
from cartweave.sources.warehouse import Warehouse
from cartweave.streaming.sinks import await_all
from cartweave.streaming.sources import read_landing_folder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. Exits with a non-zero status on error."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartweave").setLevel(logging.INFO)
    arguments.launch(build_session(), arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build a subcommand for each job, stream and query, exposing its parameters as options."""
    parser = argparse.ArgumentParser(
        "cartweave",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="KIND")
    job_parser = subparsers.add_parser("job", help="change tables or publish a report")
    stream_parser = subparsers.add_parser("stream", help="keep a table current")
    query_parser = subparsers.add_parser(
        "query", help="answer a question without changing anything"
    )

    for job, command in _subcommands(job_parser, commands.JOBS, _run_job):
        _add_warehouse_options(command)
        command.add_argument(
            "--run-id", required=True, help="a run id is applied only once"
        )
        options.add_parameters(command, job)
    for start_stream, command in _subcommands(
        stream_parser, commands.STREAMS, _run_stream
    ):
        _add_warehouse_options(command)
        for table in _get_stream_table_names(start_stream):
            command.add_argument(
                options.to_option_flag(table), required=True, metavar="LANDING_FOLDER"
            )
        command.add_argument("--files-per-batch", type=int, metavar="N")
        options.add_parameters(command, start_stream)
    for _, command in _subcommands(query_parser, commands.QUERIES, _run_query):
        command.add_argument(
            "--inputs", required=True, help="folder of tables, or a warehouse"
        )
        command.add_argument(
            "--output", help="new folder for the result; without it, a preview"
        )
    return parser


def _subcommands(
    parser: argparse.ArgumentParser, functions: Sequence[Callable], handler: Callable
) -> Iterator[tuple[Callable, argparse.ArgumentParser]]:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for function in functions:
        name = function.__name__.removeprefix("start_").replace("_", "-")
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(function=function, launch=handler)
        yield function, command


def _add_warehouse_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", required=True, help="folder that results are published to"
    )
    command.add_argument(
        "--inputs", help="folder of base tables to start from; never changed"
    )


def _get_stream_table_names(start_stream: Callable) -> list[str]:
    parameters = inspect.signature(start_stream).parameters.values()
    return [
        parameter.name for parameter in parameters if parameter.annotation is DataFrame
    ]


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = arguments.function
    warehouse = Warehouse(spark, arguments.warehouse, arguments.inputs)
    parameters = options.read_parameters(arguments, job)
    if job in commands.STAGED_JOBS:
        job(warehouse, arguments.run_id, **parameters)
    else:
        warehouse.execute(job, arguments.run_id, **parameters)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    start_stream = arguments.function
    warehouse = Warehouse(spark, arguments.warehouse, arguments.inputs)
    files_per_batch = arguments.files_per_batch
    streams = {
        table: read_landing_folder(
            spark, table, getattr(arguments, table), files_per_batch
        )
        for table in _get_stream_table_names(start_stream)
    }
    await_all(
        start_stream(
            warehouse, **streams, **options.read_parameters(arguments, start_stream)
        )
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    with temporary_copies(spark):
        result = arguments.function(spark, arguments.inputs)
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            result.show(truncate=60)
