"""Run a job, or check stored tables, from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from gablemart.catalog import JOBS
from gablemart.errors import TableContentError, InvalidKeyError
from gablemart.plans.quality.gate import check_tables, build_gate_report
from gablemart.session import build_session

MAX_DISPLAY_ROWS = 50

_OPTION_HELP = {
    "out_dir": "where tables, rejected rows and checkpoints are stored",
    "warehouse_dir": "read the fact table from this warehouse instead of deriving it",
    "force": "rebuild a table even if a finished one exists",
    "strict": "fail on an unreadable ZIP or period",
    "enforce": "fail if a table does not pass the quality gate",
    "replace": "let the last download of a file name count, not the first",
    "legacy_labels": "label metro and county as earlier editions did",
    "closed_only": "leave the rows after the last cutoff for a later run",
    "tokenizer_dir": "where the vocabulary files are; default: $TOKENIZER_DIR",
}


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add a CLI option for a job's keyword argument, inferring its type from the default."""
    flag = "--" + name.replace("_", "-")
    if default is None:
        parser.add_argument(flag, metavar="FOLDER", help=_OPTION_HELP[name])
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true", help=_OPTION_HELP[name])
    else:
        defaults = default if isinstance(default, tuple) else (default,)
        parser.add_argument(
            flag,
            type=(
                datetime.fromisoformat
                if isinstance(defaults[0], datetime)
                else type(defaults[0])
            ),
            nargs="+" if isinstance(default, tuple) else None,
            default=default,
            help=f"default: {', '.join(map(str, defaults))}",
        )


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gablemart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    check_parser = subparsers.add_parser(
        "check", help="Put stored tables through the quality gate."
    )
    check_parser.add_argument("tables", nargs="+", metavar="FOLDER")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=doc.split("\n")[0], description=doc
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "data_dir", help="the folder with the input tables or downloads"
        )
        job_parser.add_argument(
            "--save", metavar="FOLDER", help="a new Parquet folder for the result"
        )
        for option in _get_job_options(job):
            _add_option(job_parser, option.name, option.default)
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "check":
        checks = check_tables(spark, args.tables)
        build_gate_report(spark, checks).show(len(checks), truncate=False)
        for check in checks:
            check.enforce()
        return
    job = args.job
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result = job(spark, args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the CLI. Return 1 on missing input or a failed strict load or quality check, else 0."""
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gablemart").setLevel(logging.INFO)
    try:
        _run(build_session(), args)
    except (
        AnalysisException,
        FileNotFoundError,
        TableContentError,
        InvalidKeyError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
