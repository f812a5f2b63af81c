"""Schemas and key columns for filing files and warehouse tables."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
AMOUNT_TYPE = DecimalType(38, 6)

# The 13 columns of a filing row in positional order, mapped to their usual header names.
HEADER_NAMES = {
    "statement_type": "재무제표종류",
    "stock_code": "종목코드",
    "corp_name": "회사명",
    "market": "시장구분",
    "sector_code": "업종",
    "sector_name": "업종명",
    "fiscal_month": "결산월",
    "period_end": "결산기준일",
    "report_kind": "보고서종류",
    "currency": "통화",
    "account_code": "항목코드",
    "account_name": "항목명",
    "amount": "당기",
}
CELL_COLUMNS = tuple(HEADER_NAMES)

# The first nine columns describe the statement and repeat on each of its line items.
HEAD_CELLS = CELL_COLUMNS[:9]
LINE_CELLS = CELL_COLUMNS[9:]

# The archive folders loaded by default, in load order: comprehensive income, cash flow, income and
# balance sheet, each followed by its consolidated version.
STATEMENT_FOLDERS = (
    "포괄손익계산서",
    "포괄손익계산서-연결",
    "현금흐름표",
    "현금흐름표-연결",
    "손익계산서",
    "손익계산서-연결",
    "재무상태표",
    "재무상태표-연결",
)

# Most statements are in Korean won. Amounts in other currencies are stored, but never converted.
HOME_CURRENCY = "KRW"

# Extra boolean column on filing rows read from files, true if the record is malformed.
UNCLOSED_QUOTE = "unclosed_quote"

LOAD_ORDER = ("file_seq", "row_no")
ARRIVAL_ORDER = ("received_at", *LOAD_ORDER)

# Natural keys of a statement in the cleaned data and of its report in the warehouse.
STATEMENT_KEY = ("corp_name", "statement_type", "year", "report_kind", "period_end")
REPORT_KEY = ("quarter", "year", "corporation", "report_type", "date")

# A statement can be filed more than once. These columns identify and order its versions.
VERSION_ORDER = ("received_at", "file_seq")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INPUT_SCHEMAS = {
    "archive_lines": build_schema(source_file=TEXT, line_no=INTEGER, line_text=TEXT),
    "filing_rows": build_schema(
        file_seq=INTEGER,
        row_no=INTEGER,
        source_file=TEXT,
        received_at=TimestampNTZType(),
        **dict.fromkeys(CELL_COLUMNS, TEXT),
    ),
}

WAREHOUSE_SCHEMAS = {
    "market": build_schema(id=INTEGER, name=TEXT, description=TEXT),
    "sector": build_schema(id=INTEGER, code=INTEGER, name=TEXT),
    "report_type": build_schema(id=INTEGER, name=TEXT, description=TEXT),
    "corporation": build_schema(
        id=INTEGER, name=TEXT, sector=INTEGER, description=TEXT
    ),
    "stock_code": build_schema(
        id=INTEGER, market=INTEGER, code=TEXT, corporation=INTEGER, description=TEXT
    ),
    "report": build_schema(
        id=INTEGER,
        quarter=TEXT,
        year=TEXT,
        description=TEXT,
        corporation=INTEGER,
        report_type=INTEGER,
        date=TEXT,
    ),
    "report_item": build_schema(
        id=INTEGER,
        currency=TEXT,
        account_code=TEXT,
        account_name=TEXT,
        amount=AMOUNT_TYPE,
        description=TEXT,
        report=INTEGER,
        amount_raw=TEXT,
        source_file=TEXT,
        file_seq=INTEGER,
        row_no=INTEGER,
        year=TEXT,
    ),
}

# Warehouses written by the legacy row-by-row loader store amounts as strings and have no lineage.
LEGACY_SCHEMAS = WAREHOUSE_SCHEMAS | {
    "report_item": build_schema(
        id=INTEGER,
        currency=TEXT,
        account_code=TEXT,
        account_name=TEXT,
        amount=TEXT,
        description=TEXT,
        report=INTEGER,
    ),
}

# Each (table, column) references the id of the table with the same name as the column.
FOREIGN_KEYS = (
    ("corporation", "sector"),
    ("stock_code", "market"),
    ("stock_code", "corporation"),
    ("report", "corporation"),
    ("report", "report_type"),
    ("report_item", "report"),
)
