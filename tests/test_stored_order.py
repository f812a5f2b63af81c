from pyspark.sql.functions import desc, lit

from ledgerloom.operators.numbering import with_storage_row_index
from ledgerloom.sources.parquet import materialize
from tests.support import rows_of


def test_row_index_preserves_sort_order_across_files(spark):
    df = spark.range(500).withColumns(
        {"row": lit("mine"), "_metadata": lit("mine too")}
    )
    id_desc = desc("id")
    materialized_df = materialize(
        df.repartitionByRange(7, id_desc).sortWithinPartitions(id_desc)
    )
    expected = [(n, "mine", "mine too", 499 - n) for n in range(500)]
    assert rows_of(with_storage_row_index(materialized_df, "place")) == expected


def test_row_index_is_unique_after_filtering(spark):
    filtered_df = materialize(spark.range(0, 100, 1, 4)).filter(
        "id % 25 >= 20 OR id >= 75"
    )
    indices = [
        index for _, index in rows_of(with_storage_row_index(filtered_df, "place"))
    ]
    assert indices == sorted(set(indices)) and len(indices) == 40


def test_row_index_materializes_dataframe_without_input_files(spark):
    assert rows_of(with_storage_row_index(spark.range(5, 8), "place")) == [
        (5, 0),
        (6, 1),
        (7, 2),
    ]
    assert with_storage_row_index(spark.range(0), "place").isEmpty()
