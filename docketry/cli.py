"""CLI for running a mode or a SQL query on a warehouse, or a single job on a data folder."""

import argparse
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from docketry.plans.analytics import run_sql
from docketry.plans.modes import MODES, load_settings, run_mode
from docketry.queries.catalog import discover_jobs, describe_job
from docketry.session import build_session
from docketry.settings import LoggingSettings
from docketry.storage.files import Folder
from docketry.storage.parquet_files import save_table
from docketry.storage.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, exiting with a short error message on invalid settings or missing data."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.list_jobs:
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:<30}{describe_job(job)}")
        return
    if args.job and not args.data:
        parser.error("--job needs --data")
    if not args.job and not args.config:
        parser.error("--mode and --sql need --config")

    try:
        _run_command(build_session(), args)
    except (OSError, ValueError, AnalysisException) as error:
        parser.exit(1, f"docketry: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    modes_help = "\n".join(
        f"  {name:<8}{describe_job(mode_fn)}" for name, mode_fn in MODES.items()
    )
    parser = argparse.ArgumentParser(
        prog="docketry",
        description="Load, check and analyse court-case metadata on Spark.",
        epilog=f"modes:\n{modes_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--mode", choices=MODES, default="test", help="what to do (default: test)"
    )
    group.add_argument(
        "--sql", help="a query over the store, which it sees as court_metadata"
    )
    group.add_argument(
        "--job",
        choices=sorted(discover_jobs()),
        metavar="NAME",
        help="a ready-made job",
    )
    group.add_argument(
        "--list-jobs", action="store_true", help="list the ready-made jobs"
    )
    parser.add_argument("--config", help="settings file: .toml, .json or .yaml")
    parser.add_argument("--data", help="the folder of input tables that --job reads")
    parser.add_argument(
        "--output", help="a new folder for the result of --job or --sql"
    )
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job:
        _configure_logging(LoggingSettings())
        _output_result(discover_jobs()[args.job](spark, args.data), args.output)
        return
    settings = load_settings(spark, _as_uri(args.config))
    _configure_logging(settings.logging)
    if args.sql:
        cases = Warehouse(spark, settings.storage).store.read()
        _output_result(run_sql(cases, args.sql), args.output)
    else:
        run_mode(spark, args.mode, settings)


def _output_result(result: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        result = save_table(result, Folder(result.sparkSession, output_dir))
    result.show(truncate=60)


def _as_uri(path: str) -> str:
    """Convert local file paths to file:// URIs to bypass the cluster's default file system."""
    return f"file://{Path(path).resolve()}" if Path(path).is_file() else path


def _configure_logging(settings: LoggingSettings) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if settings.log_file:
        Path(settings.log_file).parent.mkdir(parents=True, exist_ok=True)
        handlers.append(logging.FileHandler(settings.log_file, encoding="utf-8"))
    for handler in handlers:
        handler.setFormatter(
            logging.Formatter("%(asctime)s %(levelname)-7s %(message)s")
        )
    logger = logging.getLogger("docketry")
    logger.setLevel(settings.level.upper())
    logger.handlers = handlers
