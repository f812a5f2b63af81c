from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ledgerloom.plans.dimensions import fact_report_item
from tests.support import configured, filings, rows_of, write_tables


def test_lines_are_cleaned_before_shuffle(spark, tmp_path, written_plans):
    # The unparseable amounts are synthetic. The second row is rejected.
    rows = filings(
        {"account_name": "　  Cash ", "amount": " -1,234.5"},
        {"market": None, "amount": "1e-999999999"},
        {"account_name": "#N/A", "amount": "(12)"},
        {"account_name": " nan ", "amount": None},
    )
    appended_df = fact_report_item(spark, write_tables(tmp_path, filing_rows=rows))
    assert rows_of(
        appended_df, "id", "row_no", "account_name", "amount", "amount_raw"
    ) == [
        (1, 1, "Cash", Decimal("-1234.5"), None),
        (2, 3, None, None, "(12)"),
        (3, 4, "nan", None, None),
    ]
    plan_after_scan = written_plans["report_item"].partition("FileScan")[0]
    after_shuffle, _, before_shuffle = plan_after_scan.partition("- Exchange")
    assert "RLIKE" in before_shuffle and "RLIKE" not in after_shuffle


@pytest.mark.parametrize("partition_by", [None, "year"])
@pytest.mark.parametrize(
    ("settings", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "snappy"}, "SNAPPY")],
)
def test_compression_defaults_to_zstd_unless_overridden(
    spark, store, tmp_path, partition_by, settings, codec
):
    transaction = store.begin()
    df = spark.range(0, 3, 1, 1).withColumn("year", lit("2021"))
    with configured(spark, settings):
        transaction.append("items", df, partition_by)
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec
    assert rows_of(transaction.commit()["items"]) == [
        (0, "2021"),
        (1, "2021"),
        (2, "2021"),
    ]
