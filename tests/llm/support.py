"""Helpers for building small test corpora. All texts are synthetic, and many are edge cases."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.llm.tasks import arrow_schema
from tests.support import sample_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "two words",
    "  padded  on\tall\r\nsides \n",
    "İ ǅ É é ß \u00a0 \u3000 \u2028 \x85 \x1c no\u00a0break",
    "nul\x00byte 😀 𠜎 한글 e\u0301 ▁ <s> </s> <|endoftext|> it's 1,234.50",
    "a " * 300,
    "x" * 5000,
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    row salt key score count word label kept counts carried cohort n_lines n_dropped dropped
    text_hash lot rank position epoch place leader tie host path column ids component_id symbols
""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghij"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_corpus(spark: SparkSession, rows: list, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from texts or dicts of column overrides. Default IDs start at 0."""
    overrides = [row if isinstance(row, dict) else {"text": row} for row in rows]
    records = [
        {"doc_id": doc_id, "lang": "en", "source": "web"} | row
        for doc_id, row in enumerate(overrides)
    ]
    table = pa.Table.from_pylist(records, arrow_schema(DOCUMENT_SCHEMA))
    return spark.createDataFrame(table, DOCUMENT_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def read_sample_rows(table_name: str, scale_factor: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale_factor)}/{table_name}.parquet").to_pylist()


def run_sql(query: str, data_dir: str, table_name: str = "documents") -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        return pa.table(connection.sql(query))
