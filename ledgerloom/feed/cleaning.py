"""Clean, cast and validate raw filing rows.

A row is *accepted* if it has a business year, statement type, ticker, company, market and sector,
and contains no unclosed quote. All downstream processing uses the cleaned values of accepted
rows.

Column expressions are cached per process because building them takes hundreds of JVM calls and
most jobs need them.
"""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    forall,
    lit,
    when,
    xxhash64,
)

from ledgerloom.functions.numbers import is_integer_code, to_amount, to_integer_code
from ledgerloom.functions.periods import file_name_prefix, is_year, year_of_file
from ledgerloom.functions.text import clean_text, has_text, strip, unwrap
from ledgerloom.jobs import job
from ledgerloom.operators.numbering import block_of
from ledgerloom.operators.presence import split_by_bloom_filter
from ledgerloom.schemas import (
    CELL_COLUMNS,
    HEAD_CELLS,
    INTEGER,
    LINE_CELLS,
    LOAD_ORDER,
    UNCLOSED_QUOTE,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.store import create_empty_store
from ledgerloom.sources.tables import read_filing_rows

REQUIRED_COLUMNS = (
    "year",
    "statement_type",
    "stock_code",
    "corp_name",
    "market",
    "sector_code",
    "sector_name",
)

HEADER_HASH = "_head_hash"


@cache
def _cleaning_exprs() -> dict[str, Column]:
    exprs = {name: clean_text(col(name)) for name in CELL_COLUMNS}
    return exprs | {
        "stock_code": unwrap(exprs["stock_code"]),
        "sector_code": to_integer_code(strip(col("sector_code"))),
        "year": year_of_file(col("source_file")),
    }


@cache
def _valid_row_cleaning_exprs() -> dict[str, Column]:
    """Return cheaper, equivalent cleaning expressions for rows that have all required values."""
    exprs = _cleaning_exprs() | {name: strip(col(name)) for name in REQUIRED_COLUMNS}
    return exprs | {
        "stock_code": unwrap(exprs["stock_code"]),
        "sector_code": exprs["sector_code"].try_cast(INTEGER),
        "year": file_name_prefix(col("source_file")),
    }


@cache
def _missing_value_conditions() -> dict[str, Column]:
    sector_code = col("sector_code")
    return {name: ~has_text(col(name)) for name in REQUIRED_COLUMNS} | {
        "sector_code": sector_code.isNull() | ~is_integer_code(strip(sector_code)),
        "year": ~is_year(file_name_prefix(col("source_file"))),
    }


def _rejection_conditions(raw: DataFrame) -> dict[str, Column]:
    """Map rejection reasons to conditions. This is the single source of truth for validation."""
    if UNCLOSED_QUOTE not in raw.columns:
        return _missing_value_conditions()
    return _missing_value_conditions() | {
        UNCLOSED_QUOTE: col(UNCLOSED_QUOTE).eqNullSafe(True)
    }


def _is_accepted(raw: DataFrame) -> Column:
    return ~reduce(or_, _rejection_conditions(raw).values())


def _to_typed_rows(raw: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    output_cols = [*raw.columns, "year"]
    df = raw.withColumns(
        {name: expr for name, expr in exprs.items() if name in output_cols}
    )
    if "amount" not in output_cols or "amount" not in exprs:
        return df
    df = df.withColumns(
        {"amount": to_amount(col("amount")), "amount_raw": col("amount")}
    )
    return df.withColumn("amount_raw", when(col("amount").isNull(), col("amount_raw")))


def clean_rows(raw: DataFrame) -> DataFrame:
    """Clean every raw row and add ``year``, ``amount_raw`` and ``is_accepted``.

    ``amount_raw`` preserves non-numeric amounts. Columns outside ``CELL_COLUMNS`` pass through.
    """
    # Whole-stage codegen would produce a method too large for the JVM to compile. A higher-order
    # function disables it for this projection, so Spark splits the code into smaller methods.
    is_accepted = forall(array(_is_accepted(raw)), lambda x: x)
    return _to_typed_rows(raw.withColumn("is_accepted", is_accepted), _cleaning_exprs())


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Return the cleaned rows that pass validation. Also supports streaming DataFrames."""
    return _to_typed_rows(raw.filter(_is_accepted(raw)), _valid_row_cleaning_exprs())


def accepted_with_raw_lines(raw: DataFrame) -> DataFrame:
    """Like :func:`accepted_rows`, but defer cleaning line-item columns to :func:`clean_lines`."""
    header_exprs = {
        name: expr
        for name, expr in _valid_row_cleaning_exprs().items()
        if name not in LINE_CELLS
    }
    return _to_typed_rows(raw.filter(_is_accepted(raw)), header_exprs)


def clean_lines(df: DataFrame) -> DataFrame:
    """Clean the raw currency, account and amount columns."""
    return _to_typed_rows(df, {name: _cleaning_exprs()[name] for name in LINE_CELLS})


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with the failed checks listed in ``reasons``."""
    return _with_rejection_reasons(raw.filter(~_is_accepted(raw)))


def rejected_rows_from_headers(raw: DataFrame, headers: DataFrame) -> DataFrame:
    """Return :func:`rejected_rows`, using :func:`get_all_headers` output to skip most checks."""
    rejected_headers = headers.filter(~col("is_accepted"))
    _, candidates = split_by_bloom_filter(
        with_head_hash(raw), rejected_headers, [HEADER_HASH]
    )
    # The explode stops Spark from pushing the validation predicate below the Bloom filter.
    validated = candidates.withColumn("_accepted", explode(array(_is_accepted(raw))))
    return _with_rejection_reasons(
        validated.filter(~col("_accepted")).drop("_accepted", HEADER_HASH)
    )


def _with_rejection_reasons(raw: DataFrame) -> DataFrame:
    reasons = [
        when(condition, name) for name, condition in _rejection_conditions(raw).items()
    ]
    return raw.withColumn("reasons", concat_ws(",", *reasons))


def with_head_hash(raw: DataFrame) -> DataFrame:
    """Add ``HEADER_HASH``, a row-to-header join key that requires no validation or cleaning."""
    # xxhash64 skips nulls. Use empty strings, which are equivalent here, to keep column positions.
    hash_cols = (coalesce(name, lit("")) for name in ("source_file", *HEAD_CELLS))
    flag_cols = [name for name in raw.columns if name == UNCLOSED_QUOTE]
    return raw.withColumn(HEADER_HASH, xxhash64(*hash_cols, *flag_cols))


def get_all_headers(raw: DataFrame) -> DataFrame:
    """Return the cleaned statement headers, deduplicated across the lines that repeat them.

    A *header* represents ``row_count`` rows in one ``block`` of a file, the first at ``row_no``.
    Company, ticker and statement processing starts from headers because they are far fewer than
    rows and are aggregated before any cleaning or shuffle.
    """
    headers = _get_raw_headers(raw)
    return _to_typed_rows(
        headers.withColumn("is_accepted", _is_accepted(headers)), _cleaning_exprs()
    )


def get_accepted_headers(raw: DataFrame, *extra_keys: str) -> DataFrame:
    """Return accepted headers (see :func:`get_all_headers`), also grouped by ``extra_keys``."""
    # Spark would push a plain filter below the aggregate and validate rows instead of headers.
    accepted_count = col("row_count") * _is_accepted(raw).cast("int")
    return _to_typed_rows(
        _get_raw_headers(raw, *extra_keys).filter(accepted_count > 0),
        _valid_row_cleaning_exprs(),
    )


def _get_raw_headers(raw: DataFrame, *extra_keys: str) -> DataFrame:
    block = block_of("row_no").alias("block")
    flag_cols = [name for name in raw.columns if name == UNCLOSED_QUOTE]
    headers = raw.groupBy(
        "file_seq", block, "source_file", *HEAD_CELLS, *flag_cols, *extra_keys
    ).agg(F.min("row_no").alias("row_no"), count("*").alias("row_count"))
    return with_head_hash(headers)


@job
def clean_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show every filing row with typed values and whether it passes validation."""
    cleaned = clean_rows(read_filing_rows(spark, data_dir))
    return cleaned.select(
        *LOAD_ORDER, "year", *CELL_COLUMNS, "amount_raw", "is_accepted"
    )


@job
def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split filing rows into the tables ``accepted`` and ``rejects``, and list the rejects.

    Rejected rows keep their raw values so they can be corrected and resubmitted.
    """
    raw = read_filing_rows(spark, data_dir)
    outputs = {"accepted": accepted_rows(raw), "rejects": rejected_rows(raw)}
    transaction = create_empty_store(spark, target).begin()
    run_concurrently(
        spark, lambda name: transaction.replace(name, outputs[name]), outputs
    )
    return transaction.commit()["rejects"].select(
        *LOAD_ORDER, "source_file", "corp_name", "reasons"
    )
