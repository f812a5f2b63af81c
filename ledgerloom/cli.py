"""The command line: ``python -m ledgerloom COMMAND``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import Job, all_jobs
from ledgerloom.plans.compaction import merge_duplicates
from ledgerloom.plans.loader import LoadRefused, load_files
from ledgerloom.plans.repairs import (
    clear_placeholder_amounts,
    delete_repeated_items,
    merge_small_files,
    migrate_items,
)
from ledgerloom.plans.sync import synchronize
from ledgerloom.plans.warehouse import create_tables, import_tables, table_sizes
from ledgerloom.reports.adhoc import warehouse_sql
from ledgerloom.schemas import STATEMENT_FOLDERS, WAREHOUSE_SCHEMAS
from ledgerloom.session import session_builder
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.parquet import write_parquet
from ledgerloom.sources.sqlite import read_sqlite
from ledgerloom.sources.store import MissingTable, TableStore
from ledgerloom.sources.tables import open_tables
from ledgerloom.streaming.watcher import watch_archive

Arguments = argparse.Namespace

REPAIRS: dict[str, Callable[[TableStore], object]] = {
    "placeholder-amounts": clear_placeholder_amounts,
    "repeated-items": delete_repeated_items,
    "duplicate-keys": merge_duplicates,
    "text-amounts": lambda store: migrate_items(store.snapshot(), store),
    "small-files": merge_small_files,
}

POSITIONAL_HELP = {
    "archive": "the folder that holds the statement folders",
    "warehouse": "the folder of the warehouse",
    "data_dir": "a warehouse, a folder of <table>.parquet or, for jobs on files, an archive",
    "source": "a folder of <table>.parquet, or a database file",
    "job": "a name that the jobs command lists",
    "text": "a Spark SQL query",
}


class UsageError(ValueError):
    """The command line names a job or an option that does not exist, or gives a bad value."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except UsageError as error:
        parser.error(str(error))
    except LoadRefused as refusal:
        refusal.files.filter("rejected > 0").show(truncate=False)
        print(f"load refused: {refusal}", file=sys.stderr)
        return 1
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        MissingTable,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _create(arguments: Arguments) -> None:
    """create the warehouse tables that are absent"""
    print("created:", ", ".join(create_tables(_open_store(arguments))) or "nothing")


def _import(arguments: Arguments) -> None:
    """copy an older warehouse, from Parquet exports or its SQLite file, into a new one"""
    read = read_sqlite if arguments.sqlite else open_tables
    import_tables(
        _open_store(arguments), read(_spark(), arguments.source), WAREHOUSE_SCHEMAS
    )
    _show_table_sizes(arguments)


def _load(arguments: Arguments) -> None:
    """load an archive's new files into the warehouse"""
    reset = arguments.delete_all_records
    load_files(
        _open_store(arguments),
        _open_archive(arguments),
        strict=arguments.strict,
        reset=reset,
    )
    _show_table_sizes(arguments)


def _sync(arguments: Arguments) -> None:
    """bring the warehouse in step with an archive whose files were edited, moved or withdrawn"""
    files = synchronize(
        _open_store(arguments), _open_archive(arguments), strict=arguments.strict
    )
    files.groupBy("change").sum("items_before", "items_after").orderBy("change").show()


def _watch(arguments: Arguments) -> None:
    """load files as they arrive in an archive"""
    watch_archive(
        _open_archive(arguments), _open_store(arguments), arguments.every
    ).awaitTermination()
    _show_table_sizes(arguments)


def _stage(arguments: Arguments) -> None:
    """keep an archive's raw records as the table filing_rows, for jobs to read"""
    change = _open_store(arguments).begin()
    change.replace("filing_rows", _open_archive(arguments).read())
    change.commit()


def _repair(arguments: Arguments) -> None:
    """repair the warehouse in place"""
    REPAIRS[arguments.problem](_open_store(arguments))
    _show_table_sizes(arguments)


def _unused(arguments: Arguments) -> None:
    """list the folders that no longer belong to any table and can be deleted"""
    for folder in _open_store(arguments).unused_folders():
        print(folder)


def _sql(arguments: Arguments) -> None:
    """run SQL over the tables"""
    _output_result(
        warehouse_sql(_spark(), arguments.data_dir, arguments.text), arguments
    )


def _run(arguments: Arguments) -> None:
    """run a job"""
    job = all_jobs().get(arguments.job)
    if job is None:
        raise UsageError(
            f"there is no job {arguments.job}; the jobs command lists them"
        )
    options = dict(_parse_job_option(job, setting) for setting in arguments.set)
    _output_result(job(_spark(), arguments.data_dir, **options), arguments)


def _jobs(_: Arguments) -> None:
    """list the jobs with their options"""
    for name, job in all_jobs().items():
        options = "".join(f" [{option}]" for option in _get_job_defaults(job))
        print(f"{name}{options}\n    {inspect.getdoc(job).splitlines()[0]}")


def _get_job_defaults(job: Job) -> dict[str, object]:
    parameters = list(inspect.signature(job).parameters.values())
    return {parameter.name: parameter.default for parameter in parameters[2:]}


def _parse_job_option(job: Job, setting: str) -> tuple[str, object]:
    """A job's keyword argument from ``name=value``, with the type of its default."""
    name, equals, text = setting.partition("=")
    defaults = _get_job_defaults(job)
    if not equals or name not in defaults:
        raise UsageError(f"--set takes name=value; {job.__name__} has {list(defaults)}")
    readers = {
        bool: {"true": True, "false": False}.__getitem__,
        int: int,
        float: float,
        tuple: lambda names: names.split(","),
    }
    try:
        return name, readers.get(type(defaults[name]), str)(text)
    except (KeyError, ValueError):
        raise UsageError(f"{text!r} is no valid value for {name}") from None


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _open_store(arguments: Arguments) -> TableStore:
    return TableStore(_spark(), arguments.warehouse)


def _open_archive(arguments: Arguments) -> Archive:
    return Archive(_spark(), arguments.archive, arguments.folders)


def _show_table_sizes(arguments: Arguments) -> None:
    table_sizes(stored=_open_store(arguments).snapshot()).select(
        "table_name", "rows_stored"
    ).show()


def _output_result(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        write_parquet(result, arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ledgerloom", description="A financial statement warehouse"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Arguments], None], *positional: str
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__.removeprefix("_"), help=command.__doc__
        )
        own.set_defaults(command=command)
        for name in positional:
            own.add_argument(name, help=POSITIONAL_HELP[name])
        return own

    add(_create, "warehouse")
    copy = add(_import, "source", "warehouse")
    copy.add_argument(
        "--sqlite", action="store_true", help="the source is a database file"
    )
    load = add(_load, "archive", "warehouse")
    sync = add(_sync, "archive", "warehouse")
    for loads in (load, sync):
        loads.add_argument(
            "--strict", action="store_true", help="refuse if any row is rejected"
        )
    load.add_argument(
        "--delete-all-records",
        action="store_true",
        help="replace everything that is stored",
    )
    watch = add(_watch, "archive", "warehouse")
    watch.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )
    for reads_archive in (load, sync, watch, add(_stage, "archive", "warehouse")):
        reads_archive.add_argument(
            "--folders",
            nargs="+",
            default=STATEMENT_FOLDERS,
            help="statement folders, in order",
        )
    add(_repair, "warehouse").add_argument("problem", choices=REPAIRS)
    add(_unused, "warehouse")
    add(_jobs)
    run = add(_run, "job", "data_dir")
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="an option"
    )
    for has_result in (run, add(_sql, "data_dir", "text")):
        has_result.add_argument("--output", help="write the result here as Parquet")
        has_result.add_argument(
            "--rows", type=int, default=20, help="rows to print otherwise"
        )
    return parser
