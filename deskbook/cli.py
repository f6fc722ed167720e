"""Command-line interface for listing and running jobs, querying models and running streams."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from deskbook.jobs import all_jobs, all_streams
from deskbook.plans.warehouse import PublishedModels, Warehouse
from deskbook.session import get_session
from deskbook.sources.catalog import ENVIRONMENT_SETTING, ENVIRONMENTS, Sources
from deskbook.streaming.runner import REFRESH_INTERVAL

_DEFAULT_SHOW_ROWS = 20

# Job-specific parameters, passed in addition to the source directory.
_JOB_OPTIONS = {
    "output_dir": {
        "help": "where the job keeps its tables; without it they vanish with the application"
    },
    "config_path": {"help": "a file of checks to run in place of the built-in ones"},
    "as_of": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "help": "the moments at which to judge freshness",
    },
    "floor": {"type": date.fromisoformat, "help": "the first date of bars to stage"},
    "batches": {"type": int, "help": "in how many batches to apply corrections"},
    "model": {"help": "the model to preview"},
    "limit": {"type": int, "help": "how many rows to preview"},
    "load_model": {
        "type": pkgutil.resolve_name,
        "help": "module:function that loads a language model",
    },
    "fall_back": {
        "action": "store_true",
        "default": None,
        "help": "let learned models answer what is left over",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for command, registry in (("run", all_jobs()), ("watch", all_streams())):
            for name, job in registry.items():
                print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "run":
        job = all_jobs()[args.job]
        options = {
            name: value
            for name in _JOB_OPTIONS
            if (value := getattr(args, name)) is not None
        }
        if unsupported := options.keys() - inspect.signature(job).parameters.keys():
            parser.error(
                f"{args.job} does not take {', '.join(map(_to_cli_flag, sorted(unsupported)))}"
            )
        _write_or_show(
            job(_create_session(args), args.source_dir, **options),
            args.save,
            options.get("limit", _DEFAULT_SHOW_ROWS),
        )
    elif args.command == "sql":
        warehouse = Warehouse(
            Sources(_create_session(args), args.source_dir), args.output_dir
        )
        _write_or_show(warehouse.sql(args.statement), args.save, _DEFAULT_SHOW_ROWS)
    elif args.command == "query":
        _write_or_show(
            PublishedModels.open(_create_session(args), args.warehouse_dir).sql(
                args.statement
            ),
            args.save,
            _DEFAULT_SHOW_ROWS,
        )
    else:
        sources = Sources(
            _create_session(args), args.source_dir, batch_bytes=args.batch_bytes
        )
        all_streams()[args.stream](
            sources, args.output_dir, None if args.once else args.interval
        ).awaitTermination()


def _create_session(args: argparse.Namespace) -> SparkSession:
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("deskbook").setLevel(logging.INFO)
    return get_session(
        settings={ENVIRONMENT_SETTING: args.environment} if args.environment else None
    )


def _write_or_show(df: DataFrame, output_path: str | None, num_rows: int) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(num_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deskbook", description="Trading P&L and trade-note analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each job and stream does")
    run_parser = subparsers.add_parser(
        "run", help="run a job, and show or save its result"
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    sql_parser = subparsers.add_parser(
        "sql", help="run Spark SQL over the models, and show or save its result"
    )
    sql_parser.add_argument("statement")
    query_parser = subparsers.add_parser(
        "query", help="run Spark SQL over the models that a build has published"
    )
    query_parser.add_argument("statement")
    query_parser.add_argument("warehouse_dir", help="the output folder of the build")
    watch_parser = subparsers.add_parser(
        "watch", help="keep tables current as files land in the source folders"
    )
    watch_parser.add_argument("stream", choices=all_streams())
    for subparser in (run_parser, sql_parser, watch_parser):
        subparser.add_argument(
            "source_dir",
            help="the folder of the source tables, or their configuration file",
        )
    for subparser in (run_parser, sql_parser, query_parser, watch_parser):
        subparser.add_argument("--environment", choices=ENVIRONMENTS)
    for subparser in (run_parser, sql_parser, query_parser):
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet to a new folder",
        )
    for name, kwargs in _JOB_OPTIONS.items():
        run_parser.add_argument(_to_cli_flag(name), **kwargs)
    sql_parser.add_argument(
        "--output-dir", help="the warehouse whose staged tables to read"
    )
    watch_parser.add_argument(
        "output_dir", help="where the stream keeps its tables and its progress"
    )
    watch_parser.add_argument(
        "--interval",
        default=REFRESH_INTERVAL,
        help="how often to refresh (default: %(default)s)",
    )
    watch_parser.add_argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog in batches of about this many bytes",
    )
    watch_parser.add_argument(
        "--once", action="store_true", help="take what has arrived so far, then stop"
    )
    return parser


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
