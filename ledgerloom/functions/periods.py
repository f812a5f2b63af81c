"""Expressions for fiscal years, closing dates, report kinds and statement types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    lit,
    nullif,
    regexp_extract,
    substring,
    substring_index,
    when,
)

# Report kinds in fiscal order: first quarter, half year, third quarter, annual.
REPORT_KINDS = ("1분기보고서", "반기보고서", "3분기보고서", "사업보고서")
HALF_YEAR = 2
ANNUAL = 4

# A filing is late if it arrives more than this many days after its closing date.
LATE_AFTER_DAYS = 120

# Keywords in a statement type that identify its kind and scope.
BALANCE_SHEET = "재무상태표"
INCOME_STATEMENT = "손익계산서"
CASH_FLOW_STATEMENT = "현금흐름표"
CONSOLIDATED = "연결"

_YEAR_PATTERN = r"\A[0-9]{4}\z"


def is_year(text: Column) -> Column:
    """Return whether the text is exactly four digits."""
    return text.rlike(_YEAR_PATTERN)


def file_name_prefix(path: Column) -> Column:
    """Return the first four characters of the file name, which should be the fiscal year."""
    return substring(substring_index(path, "/", -1), 1, 4)


def year_of_file(path: Column) -> Column:
    """Return a file's fiscal year, or null if its name does not start with four digits."""
    return nullif(regexp_extract(file_name_prefix(path), _YEAR_PATTERN, 0), lit(""))


def to_closing_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date, returning null for any other text."""
    return when(text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text).try_cast(
        "date"
    )


def quarter_no(report_kind: Column) -> Column:
    """Map a report kind to its fiscal quarter (1 to 4), or null if the kind is unknown."""
    position = array_position(lit(list(REPORT_KINDS)), report_kind)
    return nullif(position.cast("int"), lit(0))


def statement_scope(statement_type: Column) -> Column:
    """Classify a statement as ``consolidated`` (group) or ``separate`` (standalone company)."""
    return when(statement_type.contains(CONSOLIDATED), "consolidated").otherwise(
        "separate"
    )


def statement_kind(statement_type: Column) -> Column:
    """Return the first matching kind of ``balance``, ``income`` or ``cash_flow``, else null."""
    return (
        when(statement_type.contains(BALANCE_SHEET), "balance")
        .when(statement_type.contains(INCOME_STATEMENT), "income")
        .when(statement_type.contains(CASH_FLOW_STATEMENT), "cash_flow")
    )


def period_index(year: Column, quarter: Column) -> Column:
    """Return a sequential quarter index, or null if the year is not four digits."""
    return when(is_year(year), year).try_cast("int") * 4 + quarter - 1
