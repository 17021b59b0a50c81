"""Command-line interface: load a folder of workbooks, or run any job over a data folder."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

import salesmill
from salesmill import audits, models, plans, reports, streaming
from salesmill.plans.database import overwrite_from_workbooks, sync_from_workbooks
from salesmill.plans.extract import (
    publish_staged_workbooks,
    publish_workbooks,
    resume_extract,
)
from salesmill.plans.intake import stage_sources, write_data_folder
from salesmill.plans.parity import publish_both
from salesmill.schemas import SOURCE_COLUMNS
from salesmill.session import build_session
from salesmill.sinks.database import Database
from salesmill.sinks.published import PublishedFolder
from salesmill.sinks.store import Store
from salesmill.sources.files import list_folder, watch_folder
from salesmill.streaming.workbooks import ingest_workbooks
from salesmill.workspace import Workspace

logger = logging.getLogger(__name__)

# Maps JDBC connection properties to environment variables, keeping credentials off the command line.
CREDENTIAL_VARIABLES = {
    "user": "SALESMILL_DB_USER",
    "password": "SALESMILL_DB_PASSWORD",
}

JOB_PACKAGES = (audits, models, plans, reports, streaming)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(salesmill.__name__).setLevel(logging.INFO)
    arguments.command(arguments)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    modules = [
        info
        for pkg in JOB_PACKAGES
        for info in pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
    ]
    for module in modules:
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            required = [
                key
                for key, parameter in signature.parameters.items()
                if parameter.default is parameter.empty
            ]
            if (
                required == ["spark", "data_dir"]
                and signature.return_annotation == "DataFrame"
                and name[0] != "_"
            ):
                jobs[name] = function
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesmill", description=salesmill.__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None], is_load: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if is_load:
            subparser.add_argument(
                "--workbooks",
                required=True,
                help="folder of .xlsx files, named after their sources",
            )
            subparser.add_argument(
                "--workspace",
                required=True,
                help="shared folder for everything the load writes",
            )
        return subparser

    extract = add_command("extract", _extract)
    extract.add_argument(
        "--namespace",
        help="catalog schema in which SQL clients should find the three tables",
    )
    modes = extract.add_mutually_exclusive_group()
    modes.add_argument(
        "--direct",
        action="store_true",
        help="skip staging and read missing-value markers as null",
    )
    modes.add_argument(
        "--keep-existing",
        action="store_true",
        help="build only the tables that the extract lacks",
    )

    database = add_command("database", _database)
    database.add_argument(
        "--sync",
        action="store_true",
        help="apply only the differences instead of overwriting",
    )
    for command in (database, add_command("publish-both", _publish_both)):
        command.add_argument(
            "--url",
            required=True,
            help="JDBC URL, such as jdbc:postgresql://host/sales",
        )
        command.add_argument(
            "--driver", help="JDBC driver class, if it is not the usual one for the URL"
        )

    add_command("data-folder", _data_folder).add_argument(
        "--data", required=True, help="the new data folder"
    )
    add_command("restage", _restage)
    add_command("ingest", _ingest).add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    add_command("superseded", _superseded, is_load=False).add_argument(
        "store", help="a folder such as <workspace>/extract"
    )
    add_command("jobs", _jobs, is_load=False)

    run = add_command("run", _run, is_load=False)
    run.add_argument("job", help="a name that the jobs command lists")
    run.add_argument("--data", required=True, help="the data folder to read")
    run.add_argument("--workspace", help="shared folder for whatever the job stores")
    run.add_argument(
        "--result",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser


def _extract(arguments: argparse.Namespace) -> None:
    """Publish the typed extract from workbooks."""
    _, workbooks, workspace = _prepare_load(arguments)
    if arguments.direct:
        publish_workbooks(workbooks, workspace)
    elif arguments.keep_existing:
        resume_extract(stage_sources(workbooks, workspace), workspace).show()
    else:
        publish_staged_workbooks(workbooks, workspace)
    if arguments.namespace:
        workspace.extract.register(arguments.namespace)


def _database(arguments: argparse.Namespace) -> None:
    """Load the reporting database from workbooks."""
    spark, workbooks, workspace = _prepare_load(arguments)
    load = sync_from_workbooks if arguments.sync else overwrite_from_workbooks
    load(workbooks, _open_database(spark, arguments), workspace)


def _publish_both(arguments: argparse.Namespace) -> None:
    """Publish the extract and sync the database from one build, and show the ids of mismatched rows."""
    spark, workbooks, workspace = _prepare_load(arguments)
    publish_both(workbooks, _open_database(spark, arguments), workspace).show()


def _data_folder(arguments: argparse.Namespace) -> None:
    """Stage new workbooks and store the five sources as a data folder."""
    spark, workbooks, workspace = _prepare_load(arguments)
    write_data_folder(spark, stage_sources(workbooks, workspace), arguments.data)


def _restage(arguments: argparse.Namespace) -> None:
    """Stage the workbooks that are new or were edited since they were last staged."""
    _, workbooks, workspace = _prepare_load(arguments)
    workspace.staging.stage(workspace.staging.outdated(workbooks)).groupBy(
        "outcome"
    ).count().show()


def _ingest(arguments: argparse.Namespace) -> None:
    """Incrementally append rows from new workbooks to one table per source."""
    spark = build_session()
    _, store = Workspace(spark, arguments.workspace).stream("ingest")
    ingest_workbooks(
        watch_folder(spark, arguments.workbooks, "xlsx"), store, arguments.every
    ).awaitTermination()


def _superseded(arguments: argparse.Namespace) -> None:
    """List the folders that contain only superseded table versions."""
    for store_class in (Store, PublishedFolder):
        for path in store_class(build_session(), arguments.store).superseded():
            print(path)


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs that run over a data folder."""
    for name, job in find_jobs().items():
        print(f"{name:33}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run one job over a data folder."""
    job = find_jobs().get(arguments.job)
    if job is None:
        raise SystemExit(
            f"there is no job {arguments.job!r}; the jobs command lists them"
        )
    job_kwargs = (
        {"output_dir": arguments.workspace}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(build_session(), arguments.data, **job_kwargs)
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show()


def _open_database(spark: SparkSession, arguments: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_VARIABLES.items()
        if name in os.environ
    }
    return Database(
        spark,
        arguments.url,
        credentials | ({"driver": arguments.driver} if arguments.driver else {}),
    )


def _prepare_load(
    arguments: argparse.Namespace,
) -> tuple[SparkSession, DataFrame, Workspace]:
    spark = build_session()
    workbooks = list_folder(spark, arguments.workbooks, "xlsx")
    is_known_source = col("source_name").isin(*SOURCE_COLUMNS)
    known_count, unknown_count = workbooks.agg(
        count_if(is_known_source), count_if(~is_known_source)
    ).first()
    if unknown_count:
        logger.warning(
            "%d workbooks are not loaded: their paths name none of %s",
            unknown_count,
            ", ".join(SOURCE_COLUMNS),
        )
    if not known_count:
        raise SystemExit(
            f"{arguments.workbooks} holds no workbooks of a source; loading it would empty the tables"
        )
    return spark, workbooks, Workspace(spark, arguments.workspace)
