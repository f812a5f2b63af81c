"""Create, import and truncate warehouse tables."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when

from ledgerloom.jobs import job
from ledgerloom.operators.keys import with_hash_join_hint, join_on, union_all
from ledgerloom.schemas import (
    INTEGER,
    LEGACY_SCHEMAS,
    TEXT,
    WAREHOUSE_SCHEMAS,
    build_schema,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.parquet import empty_dataframe
from ledgerloom.sources.store import (
    Transaction,
    Snapshot,
    TableStore,
    create_empty_store,
)
from ledgerloom.sources.tables import Tables, open_tables

# Audit tables stored alongside the seven warehouse tables: loaded files and rejected rows.
LOAD_LOG = "load_log"
REJECTS = "rejects"

# These tables grow with every load, so a load must never scan them in full.
FACT_TABLES = ("report", "report_item")

# Broadcast up to this many loaded file names, so that filtering them out needs no shuffle.
MAX_BROADCAST_FILES = 1 << 18

_LOGGED_FILE_SCHEMA = build_schema(source_file=TEXT, file_seq=INTEGER, digest=TEXT)


def _get_partition_column(name: str, columns: Collection[str]) -> str | None:
    """Return ``year`` for fact tables that have the column. Legacy-layout items do not."""
    return "year" if name in FACT_TABLES and "year" in columns else None


def append_rows(txn: Transaction, name: str, df: DataFrame) -> None:
    """Append to a warehouse table, creating it if it does not exist."""
    txn.append(name, df, _get_partition_column(name, df.columns))


def create_tables(store: TableStore) -> list[str]:
    """Create any missing warehouse tables and return their names."""
    txn = store.begin()
    missing_tables = [name for name in WAREHOUSE_SCHEMAS if name not in txn]
    for name in missing_tables:
        schema = WAREHOUSE_SCHEMAS[name]
        txn.create(name, schema, _get_partition_column(name, schema.names))
    if missing_tables:
        txn.commit()
    return missing_tables


def import_tables(store: TableStore, tables: Tables, names: Iterable[str]) -> Snapshot:
    """Copy the named tables unchanged into a warehouse, failing if any already exist."""
    txn = store.begin()
    names = list(names)
    if existing_tables := [name for name in names if name in txn]:
        raise FileExistsError(f"{store.root} already has {', '.join(existing_tables)}")
    run_concurrently(
        store.spark, lambda name: append_rows(txn, name, tables[name]), names
    )
    return txn.commit()


def create_working_copy(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    names: Iterable[str] = WAREHOUSE_SCHEMAS,
) -> TableStore:
    """Create a warehouse at ``target`` with copies of the named tables and the load log, if any."""
    source = open_tables(spark, data_dir)
    store = create_empty_store(spark, target)
    import_tables(store, source, [*names, LOAD_LOG] if LOAD_LOG in source else names)
    return store


def exclude_loaded_files(df: DataFrame, tables: Tables) -> DataFrame:
    """Return the rows whose ``source_file`` is not in the load log."""
    if LOAD_LOG not in tables:
        return df
    loaded = tables[LOAD_LOG].select("source_file")
    count = loaded.count()
    loaded = (
        broadcast(loaded)
        if count <= MAX_BROADCAST_FILES
        else with_hash_join_hint(loaded, count)
    )
    return join_on(df, loaded, ["source_file"], "left_anti")


def get_logged_files(snapshot: Snapshot) -> DataFrame:
    """Return each loaded ``source_file`` with its ``file_seq`` and, for file loads, ``digest``."""
    if LOAD_LOG not in snapshot:
        return empty_dataframe(snapshot.store.spark, _LOGGED_FILE_SCHEMA)
    return snapshot[LOAD_LOG].to(_LOGGED_FILE_SCHEMA)


def delete_all_records(txn: Transaction) -> None:
    """Truncate the warehouse tables, the load log and the rejects, keeping their schemas."""
    for name in (*WAREHOUSE_SCHEMAS, LOAD_LOG, REJECTS):
        if name in txn:
            txn.truncate(name)


def reset(store: TableStore) -> Snapshot:
    """Delete all records from a warehouse and return the resulting snapshot."""
    txn = store.begin()
    delete_all_records(txn)
    return txn.commit()


def table_sizes(**states: Tables) -> DataFrame:
    """Return one row per warehouse table with each state's ``rows_<state>`` and ``max_id_<state>``."""
    agg_exprs = []
    for state in states:
        id_in_state = when(col("state") == state, col("id"))
        agg_exprs += [
            F.count(id_in_state).alias(f"rows_{state}"),
            F.max(id_in_state).alias(f"max_id_{state}"),
        ]

    def summarize_table(name: str) -> DataFrame:
        id_dfs = [
            states[state][name].select(lit(state).alias("state"), "id")
            for state in states
        ]
        return union_all(id_dfs).agg(lit(name).alias("table_name"), *agg_exprs)

    return union_all([summarize_table(name) for name in WAREHOUSE_SCHEMAS])


@job
def create_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create a warehouse seeded with the stored markets, sectors and statement types.

    The other tables are created empty. Table creation is then rerun, as it would be on every
    deployment, and each table is read back and described.
    """
    store = create_working_copy(
        spark, data_dir, target, ["market", "sector", "report_type"]
    )
    created = create_tables(store)
    create_tables(store)
    tables = store.snapshot()

    def describe_table(name: str) -> DataFrame:
        table = tables[name]
        legacy_cols = [
            column for column in table.columns if column in LEGACY_SCHEMAS[name].names
        ]
        return table.agg(
            lit(name).alias("table_name"),
            lit(",".join(legacy_cols)).alias("column_names"),
            F.count("*").alias("row_count"),
            lit(name in created).alias("created"),
        )

    return union_all([describe_table(name) for name in WAREHOUSE_SCHEMAS])


@job
def truncate_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Truncate a copy of the warehouse and return each table's row count before and after."""
    store = create_working_copy(spark, data_dir, target)
    return table_sizes(before=store.snapshot(), after=reset(store)).select(
        "table_name", "rows_before", "rows_after"
    )
