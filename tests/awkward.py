"""Small synthetic input tables with a high proportion of dirty and malformed values.

Values are drawn from short lists, so colliding, duplicate, orphaned and null keys are common.
"""

import random
from datetime import datetime, timedelta

from ledgerloom.functions.periods import REPORT_KINDS
from ledgerloom.schemas import CELL_COLUMNS
from tests.support import HEADER, filings

# Decomposed Hangul, full-width letters and a non-BMP character exercise string sort order.
COMPANIES = [
    "솔뫼별찬지주",
    "Alpha",
    "alpha",
    "Alp ha",
    "Alphas",
    "한",
    "\u1112\u1161\u11ab",
    "Ａ",
    "😀",
]
TYPES = [
    "재무상태표",
    "연결 재무상태표",
    "포괄손익계산서 - 연결",
    "손익계산서",
    "현금흐름표",
    "자본변동표",
]
KINDS = [*REPORT_KINDS, "사업보고서", "사업보고서", "정정", "nan", None]
DATES = [
    *["2019-12-31"] * 2,
    "2020-06-30",
    "2020-02-30",
    "2021-03-15",
    "2021-3-31",
    "nan",
    None,
]
CODES = [
    *(
        f"std_{name}"
        for name in "Assets Assets Liabilities Equity Revenue Revenue Cash".split()
    ),
    *(
        f"std_{name}"
        for name in "OperatingIncome NetIncome CashAtEnd OperatingCashFlow".split()
    ),
    *(
        "std_CurrentAssets",
        "std_CurrentLiabilities",
        "STD-CASH\nFLOW",
        "own_1",
        "",
        "nan",
        None,
    ),
]
LABELS = [
    *("이익(손실)", "이 익 ( 손 실 )", "Other", "OTHER", 'a "b"'),
    *("x", "ab", "abab", "abcdef", "abcdefg", "nan"),
]
AMOUNTS = [
    *(
        "1",
        "100",
        "100.0",
        "1e2",
        "-100",
        "0",
        "250",
        "1,000",
        "12,34",
        "100000",
        "0.0000005",
    )
    * 2,
    *(
        "9007199254740993",
        "1e40",
        "(12)",
        "1d",
        "１２",
        " 7 ",
        "5\n",
        "",
        "nan",
        "NaN",
        None,
        None,
    ),
]
BLANKS = [None, "", " ", "\u3000", "N/A", "null", " N/A "]
WIDE_BLANKS = ["\u3000\u3000", "\u3000 ", "\u00a0\u3000"]
PADDING = ["", "", "", "", " ", "\u00a0", "\x1f\u3000"]
INDENTS = ["", " ", " ", "  ", "\u3000\u3000", "\t  ", "     "]

FILE_NAMES = [
    "재무상태표/2024_a.txt",
    "재무상태표/2024 [b]+{c} 100%.txt",
    "재무상태표/_old/.2023/2023_%5F:x.txt",
    "재무상태표/../2024_up.txt",
    "재무상태표/copy_2024.txt",
    "재무상태표/2024_d.TXT",
    "재무상태표-연결/x.txt/2024_e.txt",
    "포괄손익계산서/deep/er/2019_😀.txt",
    "포괄손익계산서/deep/er/2019_Ａ.txt",
    "자본변동표/2024_f.txt",
    "자본변동표-연결/2024_g.txt",
    "보관/재무상태표/2024_h.txt",
    "2024_root.txt",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all nine input tables, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "filing_rows": _generate_filing_rows(rng),
        "archive_lines": _generate_archive_lines(rng),
    } | _generate_warehouse_tables(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    tables["filing_rows"] += filings(
        *({column: blank} for column in CELL_COLUMNS for blank in WIDE_BLANKS)
    )
    return tables


def _generate_statement(rng: random.Random) -> list[dict]:
    statement_fields = {
        "statement_type": rng.choice(TYPES[:1] * 4 + TYPES),
        "stock_code": rng.choice([f"[00{rng.randrange(14)}]"] * 5 + ["0010", "x"]),
        "corp_name": rng.choice(COMPANIES[:2] * 6 + COMPANIES),
        "market": rng.choice(["MAIN", "GROWTH", "NEW"]),
        "sector_code": rng.choice(
            ["11", "011", "212", "300", "999"] * 3 + ["-1", "1" * 19]
        ),
        "sector_name": rng.choice(["Pharma", "Steel"]),
        "fiscal_month": rng.choice(["12", "12", "03", "6", "13", "012", None]),
        "period_end": rng.choice(DATES[:1] * 4 + DATES),
        "report_kind": rng.choice(["사업보고서"] * 4 + KINDS),
    }
    rows = []
    for _ in range(rng.randint(1, 14)):
        row = statement_fields | {
            "currency": rng.choice(["KRW", "KRW", "KRW", "USD"]),
            "account_code": rng.choice(CODES),
            "account_name": rng.choice(INDENTS) + rng.choice(LABELS),
            "amount": rng.choice(AMOUNTS),
        }
        dirty_column = rng.choice(CELL_COLUMNS)
        padded = rng.choice(PADDING) + (row[dirty_column] or "") + rng.choice(PADDING)
        rows.append(
            row | {dirty_column: rng.choice(BLANKS) if rng.random() < 0.2 else padded}
        )
    return rows


def _generate_filing_rows(rng: random.Random) -> list[dict]:
    files = [
        [row for _ in range(8) for row in _generate_statement(rng)] for _ in range(14)
    ]
    rng.shuffle(files[1])
    files += [files[0], files[0][::-1], files[0] + files[0][:1], files[0]]
    rng.shuffle(files)
    rows = []
    for file_index, file_rows in enumerate(files):
        year_prefix = rng.choice(
            ["2019", "2019", "2019", "2021", "2022", "0099", "20x1"]
        )
        received_at = datetime(2019, 12, 29, 23, 59) + timedelta(
            days=rng.randrange(26) * 92
        )
        # Row numbers have gaps, some of them wide enough to spread a file over many blocks.
        row_no = rng.choice([0, -40, 65_500])
        max_gap = rng.choice([1, 3, 40_000])
        for row in file_rows:
            row_no += rng.randint(1, max_gap)
            lineage = {
                "file_seq": file_index * 10**9 - 5,
                "row_no": row_no,
                "source_file": f"2000/{year_prefix}_{file_index}.txt",
                "received_at": received_at + timedelta(minutes=rng.random() < 0.05),
            }
            rows.append(row | lineage)
    return rows


def _generate_archive_lines(rng: random.Random) -> list[dict]:
    def format_tsv_field(value: str | None) -> str:
        text = value or ""
        needs_quotes = "\t" in text or "\n" in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    rows = [
        {"source_file": "손익계산서/2024_empty.txt", "line_no": 1, "line_text": HEADER}
    ]
    for file_name in FILE_NAMES:
        records = [
            rng.choice(["", "\ufeff"])
            + rng.choice([HEADER, HEADER + "\t전기", "a\t종목코드"])
        ]
        for row in _generate_statement(rng) + _generate_statement(rng):
            fields = [format_tsv_field(row[column]) for column in CELL_COLUMNS] + [
                "more",
                '"and\nmore"',
            ]
            records.append("\t".join(fields[: rng.choice([13, 13, 13, 10, 14, 15])]))
            if rng.random() < 0.1:
                records.append(
                    rng.choice(["", "  ", "\t\t", "\t" * 13 + "only beyond"])
                )
        content = "".join(record + rng.choice(["\n", "\r\n"]) for record in records)
        for line_index, line in enumerate(content.split("\n")[:-1]):
            rows.append(
                {
                    "source_file": file_name,
                    "line_no": line_index * 1000 - 7,
                    "line_text": line,
                }
            )
    return rows


def _generate_warehouse_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_table(num_rows: int, **choices: list) -> list[dict]:
        return [
            {"id": 3 * row_no}
            | {column: rng.choice(values) for column, values in choices.items()}
            for row_no in range(1, num_rows + 1)
        ]

    def make_foreign_keys(num_rows: int) -> list[int]:
        return [*range(3, 3 * num_rows + 1, 3)] * 3 + [5_000_000_001]

    years = ["2017", "2018", "2019", "2019"] * 4 + [
        "0099",
        "19",
        "",
        "a/b",
        "nan",
        None,
    ]
    return {
        "market": generate_table(4, name=["MAIN", "GROWTH"], description=["", None]),
        "sector": generate_table(4, code=[11, 212], name=["Pharma", "가", "😀", "Ａ"]),
        "report_type": generate_table(14, name=[*TYPES[:5], "재무상태표", None]),
        "corporation": generate_table(
            16,
            name=[*COMPANIES[:2] * 3, "alpha", None],
            sector=[*make_foreign_keys(4), None],
        ),
        "stock_code": generate_table(
            12,
            market=make_foreign_keys(4),
            code=["001", "002", "003", ""],
            corporation=make_foreign_keys(8),
        ),
        "report": generate_table(
            400,
            quarter=KINDS,
            year=years,
            corporation=[*make_foreign_keys(10), None],
            report_type=[*make_foreign_keys(14), None],
            date=DATES,
        ),
        "report_item": generate_table(
            4000,
            currency=["KRW"] * 6 + ["USD", "nan", None],
            account_code=CODES,
            account_name=[*LABELS[:3], "nan", None],
            amount=AMOUNTS,
            report=[*make_foreign_keys(400), None],
        ),
    }
