"""Normalize a batch of filings into new rows for each of the seven warehouse tables.

Existing rows are never updated. Each new key gets one row, with the values of its first filing row
in load order. Ids are assigned in the same order, continuing from the table's max id.

Companies are matched in two ways. A ticker is matched on company name *and* sector. A report is
matched on company name alone and takes the lowest matching id, regardless of sector.
"""

from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    raise_error,
    row_number,
    when,
)

from ledgerloom.feed.cleaning import (
    HEADER_HASH,
    get_accepted_headers,
    clean_lines,
    with_head_hash,
)
from ledgerloom.operators.dealing import (
    PARTITION_ID_COL,
    repartition_by_key,
    join_copartitioned,
    choose_num_partitions,
)
from ledgerloom.operators.keys import (
    anti_join,
    first_per_key,
    join_on,
    with_min_matching_id,
)
from ledgerloom.operators.numbering import (
    block_of,
    with_global_row_number,
    with_global_exclusive_cumsum,
)
from ledgerloom.schemas import LINE_CELLS, LOAD_ORDER, STATEMENT_KEY, WAREHOUSE_SCHEMAS
from ledgerloom.session import run_concurrently
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.tables import Tables, collect_years


@dataclass
class Batch:
    """Raw filing rows and their accepted headers.

    ``head_count`` is an upper bound on the rows added to each dimension table and to ``report``.
    The batch's ``years``, its accepted ``row_count`` and the ``highest_ids`` of stored tables are
    computed if not provided.
    """

    rows: DataFrame
    heads: DataFrame
    head_count: int | None = None
    years: list[str] | None = None
    highest_ids: dict[str, int] = field(default_factory=dict)
    row_count: int | None = None
    _statements: DataFrame | None = field(default=None, init=False)
    _resolving: Lock = field(default_factory=Lock, init=False)

    def highest_id(self, table_name: str, stored: Tables) -> Column:
        if table_name in self.highest_ids:
            return lit(self.highest_ids[table_name]).cast("bigint")
        return stored[table_name].agg(coalesce(F.max("id"), lit(0))).scalar()

    def statements(self, stored: Tables) -> DataFrame:
        """Return each statement with its ``report`` id and ``is_new`` flag. The result is memoized.

        Only reports for the batch's years are read. Companies and types must already be stored.
        """
        with self._resolving:
            if self._statements is None:
                self._statements = materialize(self._resolve_statements(stored))
        return self._statements

    def _resolve_statements(self, stored: Tables) -> DataFrame:
        years = collect_years(self.heads) if self.years is None else self.years
        reports = {"report": stored["report"].filter(col("year").isin(years))}
        headers = first_per_key(
            self.heads.select(*STATEMENT_KEY, *LOAD_ORDER), STATEMENT_KEY, LOAD_ORDER
        )
        resolved = with_report_ids(headers, ChainMap(reports, stored))
        resolved = _require_references(
            resolved, "corp_name", "corporation", "report_type"
        )
        # Nulls sort first, so statements without a report are numbered from 1.
        numbered = with_global_row_number(
            resolved, "number", ["report", *LOAD_ORDER], self.head_count
        )
        report_id = coalesce(
            "report", col("number") + self.highest_id("report", stored)
        )
        return numbered.withColumns({"is_new": isnull("report"), "report": report_id})


def with_report_ids(statements: DataFrame, stored: Tables) -> DataFrame:
    """Add each statement's ``corporation``, ``report_type`` and ``report`` ids (null if unmatched)."""
    resolved = with_min_matching_id(
        statements, "corporation", stored["corporation"], name="corp_name"
    )
    resolved = with_min_matching_id(
        resolved, "report_type", stored["report_type"], name="statement_type"
    )
    return with_min_matching_id(
        resolved,
        "report",
        stored["report"].dropna(subset=["corporation", "report_type"]),
        quarter="report_kind",
        year="year",
        corporation="corporation",
        report_type="report_type",
        date="period_end",
    )


def new_markets(batch: Batch, stored: Tables) -> DataFrame:
    """Return one row per new market name."""
    names = batch.heads.select(col("market").alias("name"), *LOAD_ORDER)
    return _assign_ids(
        "market", _find_new_key_rows(names, stored["market"], ["name"]), batch, stored
    )


def new_sectors(batch: Batch, stored: Tables) -> DataFrame:
    """Return one row per new industry code, using the first name filed for it."""
    codes = batch.heads.select(
        col("sector_code").alias("code"), col("sector_name").alias("name"), *LOAD_ORDER
    )
    return _assign_ids(
        "sector", _find_new_key_rows(codes, stored["sector"], ["code"]), batch, stored
    )


def new_report_types(batch: Batch, stored: Tables) -> DataFrame:
    """Return one row per new statement type."""
    names = batch.heads.select(col("statement_type").alias("name"), *LOAD_ORDER)
    new_rows = _find_new_key_rows(names, stored["report_type"], ["name"])
    return _assign_ids("report_type", new_rows, batch, stored)


def new_corporations(batch: Batch, stored: Tables) -> DataFrame:
    """Return one row per new (company name, sector) pair. Sectors must already be stored."""
    companies = batch.heads.select(
        col("corp_name").alias("name"), "sector_code", *LOAD_ORDER
    )
    resolved = with_min_matching_id(
        companies, "sector", stored["sector"], code="sector_code"
    )
    new_rows = _find_new_key_rows(resolved, stored["corporation"], ["name", "sector"])
    return _assign_ids(
        "corporation", _require_references(new_rows, "name", "sector"), batch, stored
    )


def new_stock_codes(batch: Batch, stored: Tables) -> DataFrame:
    """Return one row per new ticker, with the market and company from its first filing.

    The market and company must already be stored.
    """
    listings = batch.heads.select(
        col("stock_code").alias("code"),
        "market",
        "corp_name",
        "sector_code",
        *LOAD_ORDER,
    )
    new_rows = _find_new_key_rows(listings, stored["stock_code"], ["code"])
    new_rows = with_min_matching_id(new_rows, "market", stored["market"], name="market")
    new_rows = with_min_matching_id(
        new_rows, "sector", stored["sector"], code="sector_code"
    )
    new_rows = with_min_matching_id(
        new_rows,
        "corporation",
        stored["corporation"],
        name="corp_name",
        sector="sector",
    )
    return _assign_ids(
        "stock_code",
        _require_references(new_rows, "code", "market", "corporation"),
        batch,
        stored,
    )


def new_reports(batch: Batch, stored: Tables) -> DataFrame:
    """Return one row per statement without a report. Companies and types must already be stored."""
    new_rows = (
        batch.statements(stored).filter("is_new").withColumn("description", lit(""))
    )
    renames = {"report": "id", "report_kind": "quarter", "period_end": "date"}
    return new_rows.withColumnsRenamed(renames).select(
        *WAREHOUSE_SCHEMAS["report"].names
    )


def new_report_items(batch: Batch, stored: Tables) -> DataFrame:
    """Return one row per accepted filing row, including duplicates.

    Companies and types must already be stored.

    For each block of a file, the headers determine the accepted rows, their reports and their id
    offset. Only the line columns therefore need to be shuffled, once and by block, into partitions
    of bounded size that end up in id order for writing. They are cleaned first, because parsed
    numbers and trimmed labels produce less shuffle data than the raw text.
    """
    block_key = ["file_seq", "block"]
    count_col = col("row_count")
    block_sizes = batch.heads.groupBy(*block_key).agg(
        F.sum(count_col).alias("row_count")
    )
    offsets = with_global_exclusive_cumsum(
        block_sizes, "offset", count_col, block_key, batch.head_count
    ).dropna()
    statements = batch.statements(stored).select(*STATEMENT_KEY, "report")
    headers = join_on(batch.heads, statements, STATEMENT_KEY, "left")
    headers = headers.select(*block_key, HEADER_HASH, "source_file", "year", "report")
    lines = with_head_hash(batch.rows).withColumn("block", block_of("row_no"))
    lines = clean_lines(lines.select(*block_key, HEADER_HASH, "row_no", *LINE_CELLS))

    row_count = batch.row_count or block_sizes.agg(F.sum(count_col)).first()[0] or 0
    num_partitions = choose_num_partitions(lines.sparkSession, row_count)
    lines, headers, offsets = (
        repartition_by_key(df, block_key, num_partitions)
        for df in (lines, headers, offsets)
    )
    items = join_copartitioned(
        join_copartitioned(lines, headers.distinct(), [*block_key, HEADER_HASH]),
        offsets,
        block_key,
    )
    block_row_number = row_number().over(
        Window.partitionBy(*block_key, PARTITION_ID_COL).orderBy("row_no")
    )
    ranked = _require_references(items, "source_file", "report").withColumn(
        "id", block_row_number
    )
    # A header hash collision would give a block more items than it has accepted rows.
    collision_error = raise_error(
        format_string("cannot tell the heads of %s apart", "source_file")
    )
    item_id = when(col("id") <= count_col, col("offset") + col("id")).otherwise(
        collision_error
    )
    numbered = ranked.withColumn("id", item_id)
    return _offset_ids("report_item", numbered, batch, stored)


# Tables in each stage depend only on tables from earlier stages.
STAGES = (
    {"market": new_markets, "sector": new_sectors, "report_type": new_report_types},
    {"corporation": new_corporations},
    {
        "stock_code": new_stock_codes,
        "report": new_reports,
        "report_item": new_report_items,
    },
)


def normalize(raw_df: DataFrame, stored: Tables) -> dict[str, DataFrame]:
    """Return the rows that raw filings would add to each table, without changing the warehouse."""
    headers = materialize(get_accepted_headers(raw_df))
    batch = Batch(raw_df, headers, headers.count())
    tables = {name: stored[name] for name in WAREHOUSE_SCHEMAS}
    new_rows = {}

    def extend_table(
        name: str, build_rows: Callable[[Batch, Tables], DataFrame]
    ) -> None:
        new_rows[name] = materialize(build_rows(batch, tables))
        tables[name] = tables[name].unionByName(new_rows[name])

    for stage in STAGES[:-1]:
        run_concurrently(
            raw_df.sparkSession, lambda entry: extend_table(*entry), stage.items()
        )
    return new_rows | {
        name: build_rows(batch, tables) for name, build_rows in STAGES[-1].items()
    }


def _find_new_key_rows(
    candidates: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    return anti_join(first_per_key(candidates, key, LOAD_ORDER), existing, key)


def _assign_ids(
    table_name: str, df: DataFrame, batch: Batch, stored: Tables
) -> DataFrame:
    numbered = with_global_row_number(df, "id", LOAD_ORDER, batch.head_count)
    return _offset_ids(table_name, numbered, batch, stored)


def _offset_ids(
    table_name: str, numbered: DataFrame, batch: Batch, stored: Tables
) -> DataFrame:
    max_id = batch.highest_id(table_name, stored)
    df = numbered.withColumns({"id": col("id") + max_id, "description": lit("")})
    return df.select(*WAREHOUSE_SCHEMAS[table_name].names)


def _require_references(
    df: DataFrame, label_column: str, *foreign_keys: str
) -> DataFrame:
    """Add lazy not-null checks on ``foreign_keys``. Errors identify the row by ``label_column``."""
    for column in foreign_keys:
        error = raise_error(
            format_string(f"cannot resolve the {column} of %s", label_column)
        )
        df = df.withColumn(column, coalesce(column, error))
    return df
