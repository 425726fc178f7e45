"""Command-line interface to load a warehouse, run a job by name, or run a streaming query."""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart.functions.draws import DEFAULT_SEED
from starmart.plans import gold, runs, silver
from starmart.session import build_session
from starmart.sources.archive import read_landing_area
from starmart.sources.formats import READERS
from starmart.sources.raw import RawTables
from starmart.storage.scratch import scratch_scope
from starmart.storage.warehouse import Warehouse
from starmart.streaming import live, loads
from starmart.streaming.feeds import Feed

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "plans.jobs",
    "plans.steps",
    "maintenance.jobs",
    "quality.jobs",
    "reports.jobs",
    "graphs.jobs",
    "models.jobs",
    "streaming.jobs",
)

STREAMS = {
    "user_files": loads.load_user_files,
    "views": loads.land_views,
    "users": loads.update_users,
    "engagement": loads.update_engagement,
    "ad_kpis": loads.update_ad_kpis,
    "hourly_engagement": live.update_hourly_engagement,
    "trending_articles": live.update_trending_articles,
    "device_sessions": live.update_device_sessions,
}

LAYERS = ("bronze", "silver", "gold")
PARAMETER_PARSERS = {int: int, float: float, str: str, datetime: datetime.fromisoformat}


class UsageError(ValueError):
    """Raised when the arguments parse but are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except UsageError as error:
        parser.error(str(error))
    except (runs.LayerFailedError, FileNotFoundError, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    modules = [importlib.import_module(f"starmart.{name}") for name in JOB_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def _list(arguments: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _load(arguments: argparse.Namespace) -> None:
    warehouse = _open_warehouse(build_session(arguments.master), arguments)
    runs.load_warehouse(
        arguments.landing,
        warehouse,
        arguments.as_of,
        arguments.seed,
        file_format=arguments.format,
        bronze_mode=arguments.bronze_mode,
        silver_mode=arguments.silver_mode,
        facts=(
            gold.SYNTHETIC_FACTS
            if arguments.synthetic_engagement
            else [gold.AD_PERFORMANCE]
        ),
    )
    print(f"Loaded {arguments.landing} into {warehouse.root.path}.")


def _resume(arguments: argparse.Namespace) -> None:
    run = runs.resume_gold(_open_warehouse(build_session(arguments.master), arguments))
    print(
        f"Finished the run as of {run.as_of}." if run else "No run was left unfinished."
    )


def _cluster(arguments: argparse.Namespace) -> None:
    fact = next(fact for fact in gold.FACTS if fact.name == arguments.fact)
    gold.cluster(
        fact,
        _open_warehouse(build_session(arguments.master), arguments).gold,
        arguments.files,
    )


def _archive(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    archive = RawTables(spark, arguments.data).location("landing_files")
    read_landing_area(spark, arguments.deliveries).write.parquet(archive.path)


def _run(arguments: argparse.Namespace) -> None:
    job = discover_jobs().get(arguments.job)
    if job is None:
        raise UsageError(f"there is no job {arguments.job}; see 'starmart list'")
    parameters = _parse_parameters(job, arguments.set)
    if arguments.warehouse and "warehouse" not in inspect.signature(job).parameters:
        raise UsageError(f"{arguments.job} takes no warehouse")

    spark = build_session(arguments.master)
    if arguments.warehouse:
        parameters["warehouse"] = _open_warehouse(spark, arguments)
    with scratch_scope():
        result = job(spark, arguments.data, **parameters)
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            result.show(truncate=40)


def _stream(arguments: argparse.Namespace) -> None:
    warehouse = _open_warehouse(build_session(arguments.master), arguments)
    feed = Feed(arguments.feed, every=arguments.every)
    STREAMS[arguments.stream](feed, warehouse).awaitTermination()


def _parse_parameters(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    hints = typing.get_type_hints(job)
    settable = [
        name
        for name in hints
        if hints[name] in PARAMETER_PARSERS and name != "data_dir"
    ]
    parameters = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in settable:
            raise UsageError(
                f"{job.__name__} takes {settable or 'no parameters'}, not {name!r}"
            )
        try:
            parameters[name] = PARAMETER_PARSERS[hints[name]](raw_value)
        except ValueError as error:
            raise UsageError(f"{name}: {error}") from error
    return parameters


def _open_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    catalog_options = (f"{layer}_catalog" for layer in LAYERS)
    option_names = (*LAYERS, *catalog_options, "gold_path", "catalog", "take_over")
    settings = {name: getattr(arguments, name) for name in option_names}
    return Warehouse.open(spark, arguments.warehouse, **settings)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("starmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe every job").set_defaults(command=_list)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--master", help="such as local[*]; leave out under spark-submit"
        )
        return subparser

    load = add_command(
        "load", _load, "load a landing folder into bronze, silver and gold"
    )
    load.add_argument("--landing", required=True, help="the folder of delivered files")
    load.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the load time; default now"
    )
    load.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="of the synthetic measures"
    )
    load.add_argument(
        "--format", choices=READERS, help="of all files; default by extension"
    )
    load.add_argument(
        "--bronze-mode", choices=("overwrite", "append"), default="overwrite"
    )
    load.add_argument("--silver-mode", choices=silver.MODES, default="overwrite")
    load.add_argument(
        "--synthetic-engagement",
        action="store_true",
        help="also pair every user with every article and half the ads; for a small reader panel",
    )

    resume = add_command("resume", _resume, "finish a gold run that was stopped")

    cluster = add_command("cluster", _cluster, "rewrite a gold fact in Z-order")
    cluster.add_argument("fact", choices=[fact.name for fact in gold.FACTS])
    cluster.add_argument(
        "--files", type=int, help="the number of ranges; default by size"
    )

    archive = add_command(
        "archive", _archive, "gather past deliveries as the raw table landing_files"
    )
    archive.add_argument(
        "--deliveries", required=True, help="holds one folder per delivery"
    )
    archive.add_argument("--data", required=True, help="the folder of raw tables")

    run = add_command("run", _run, "run one job over a folder of raw tables")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="the folder of raw tables")
    run.add_argument(
        "--output", help="a new folder for the result; default is to show its start"
    )
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")

    stream = add_command(
        "stream", _stream, "keep a table current from files as they appear"
    )
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--feed", required=True, help="the folder in which Parquet files appear"
    )
    stream.add_argument(
        "--every", help="such as '5 minutes'; default is to stop when caught up"
    )

    for subparser in (load, resume, cluster, run, stream):
        subparser.add_argument(
            "--warehouse", required=subparser is not run, help="its root folder"
        )
        for layer in LAYERS:
            subparser.add_argument(
                f"--{layer}", default=layer, help=f"the {layer} database"
            )
            subparser.add_argument(
                f"--{layer}-catalog", help="its catalog, if not the common one"
            )
        subparser.add_argument(
            "--take-over", action="store_true", help="write to managed tables too"
        )
        subparser.add_argument(
            "--gold-path", help="a folder for gold outside the warehouse"
        )
        subparser.add_argument("--catalog", help="the catalog that holds the databases")
    return parser
