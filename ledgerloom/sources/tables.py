"""Open a job's input tables, regardless of their location or storage layout."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from ledgerloom.functions.numbers import format_amount, to_amount
from ledgerloom.functions.text import nullify_placeholder
from ledgerloom.schemas import INPUT_SCHEMAS, LEGACY_SCHEMAS, TEXT
from ledgerloom.sources.parquet import read_parquet
from ledgerloom.sources.paths import SharedPath
from ledgerloom.sources.store import TableStore

Tables = Mapping[str, DataFrame]


class TableFolder(Mapping[str, DataFrame]):
    """A folder of ``<table>.parquet`` datasets: raw inputs or a legacy warehouse export."""

    _SCHEMAS = INPUT_SCHEMAS | LEGACY_SCHEMAS

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def __getitem__(self, name: str) -> DataFrame:
        return read_parquet(self._spark, self._path(name), self._SCHEMAS[name])

    def __contains__(self, name: object) -> bool:
        return (
            name in self._SCHEMAS and SharedPath(self._spark, self._path(name)).exists()
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in self._SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _path(self, name: object) -> str:
        return f"{self._location}/{name}.parquet"


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open a warehouse or a folder of ``<table>.parquet`` as a mapping from name to DataFrame."""
    snapshot = TableStore(spark, location).snapshot()
    return snapshot if snapshot.version else TableFolder(spark, location)


def read_filing_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw filing rows stored at ``location``."""
    return open_tables(spark, location)["filing_rows"]


def collect_years(df: DataFrame) -> list[str]:
    """Collect the distinct business years. Years have four digits, which bounds the result size."""
    return [row.year for row in df.select("year").dropna().distinct().collect()]


def has_text_amounts(items_df: DataFrame) -> bool:
    """Return whether the line items use the legacy schema, where ``amount`` is a string."""
    return items_df.schema["amount"].dataType == TEXT


def with_typed_amounts(items_df: DataFrame) -> DataFrame:
    """Convert either line item schema to a decimal ``amount``, with ``amount_raw`` if unparseable."""
    if not has_text_amounts(items_df):
        return items_df
    amount_text = col("amount")
    raw_amount = nullify_placeholder(amount_text)
    if "source_file" in items_df.columns:
        # Rows with lineage were appended by this package, which never writes the placeholder.
        raw_amount = when(col("source_file").isNull(), raw_amount).otherwise(
            amount_text
        )
    parsed_df = items_df.withColumns(
        {"amount": to_amount(amount_text), "amount_raw": raw_amount}
    )
    return parsed_df.withColumn(
        "amount_raw", when(col("amount").isNull(), col("amount_raw"))
    )


def with_text_amounts(items_df: DataFrame) -> DataFrame:
    """Convert either line item schema to a single string ``amount``, whether numeric or not."""
    if has_text_amounts(items_df):
        return items_df
    amount_text = coalesce(format_amount(col("amount")), "amount_raw")
    return items_df.withColumn("amount", amount_text).drop("amount_raw")
