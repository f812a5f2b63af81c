"""Helpers for building small inputs and for comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.schemas import CELL_COLUMNS, HEADER_NAMES, INPUT_SCHEMAS, LEGACY_SCHEMAS

SCHEMAS = INPUT_SCHEMAS | LEGACY_SCHEMAS
HEADER = "\t".join(HEADER_NAMES.values())

# All companies, tickers and amounts in these tests are synthetic.
DEFAULT_ROW = {
    "file_seq": 1,
    "source_file": "재무상태표/2021_a.txt",
    "received_at": datetime(2022, 3, 1, 9),
    "statement_type": "재무상태표",
    "stock_code": "[000100]",
    "corp_name": "Alpha",
    "market": "MAIN",
    "sector_code": "212",
    "sector_name": "Pharma",
    "fiscal_month": "12",
    "period_end": "2021-12-31",
    "report_kind": "사업보고서",
    "currency": "KRW",
    "account_code": "std_Assets",
    "account_name": "Assets",
    "amount": "1,000",
}


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def filings(*overrides: dict) -> list[dict]:
    """Build filing rows from ``DEFAULT_ROW`` and overrides, numbered from 1 unless overridden."""
    return [
        DEFAULT_ROW | {"row_no": row_no} | row
        for row_no, row in enumerate(overrides, start=1)
    ]


def make_record(**overrides: str) -> str:
    """Build a tab-separated filing record from ``DEFAULT_ROW`` and the given overrides."""
    return "\t".join((DEFAULT_ROW | overrides)[name] for name in CELL_COLUMNS)


def write_files(root: Path, files: dict[str, str | list[str]]) -> str:
    """Write archive files. Strings are written as is; lists of records get the default header."""
    for name, content in files.items():
        text = (
            content if isinstance(content, str) else "\n".join([HEADER, *content, ""])
        )
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def packed(files: dict[str, list[str]]) -> list[dict]:
    """Convert file lines to packed archive rows, reversed and with non-contiguous line numbers."""
    rows = [
        {"source_file": name, "line_no": index * 3000, "line_text": text}
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]
    return rows[::-1]


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(to_arrow_table(name, rows), SCHEMAS[name])


def make_raw_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    return make_df(spark, "filing_rows", filings(*overrides))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def rows_of(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = table.select(*columns) if columns else table
    return sorted(map(tuple, selected_df.collect()), key=_nulls_first_key)


def get_physical_plan(table: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        table.explain()
    return output.getvalue()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB over a directory of input tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def diff_tables(actual: pa.Table, expected: pa.Table) -> str:
    """Describe differences in columns, types or rows; return an empty string if the tables match.

    Row order is ignored, and floats are compared with a tolerance for rounding error.
    """
    schemas = [
        [f"{field.name} {field.type}" for field in t.schema] for t in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        return f"columns {schemas[0]} instead of {schemas[1]}"
    actual_counts, expected_counts = (
        Counter(zip(*t.to_pydict().values())) for t in (actual, expected)
    )
    extra = sorted(
        (actual_counts - expected_counts).elements(), key=_exact_values_first_key
    )
    missing = sorted(
        (expected_counts - actual_counts).elements(), key=_exact_values_first_key
    )
    if len(extra) == len(missing) and all(map(_rows_approx_equal, extra, missing)):
        return ""
    return f"{len(extra)} surplus rows {extra[:3]}; {len(missing)} missing rows {missing[:3]}"


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _exact_values_first_key(row: tuple) -> list:
    return _nulls_first_key(
        [0 if isinstance(value, float) else value for value in row] + list(row)
    )


def _rows_approx_equal(one: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(one, other)
    )
