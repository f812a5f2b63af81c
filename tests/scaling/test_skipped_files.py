from ledgerloom.plans.warehouse import LOAD_LOG, exclude_loaded_files
from tests.support import get_physical_plan, make_raw_df, rows_of


def test_skips_loaded_files_without_shuffle(spark):
    raw_df = make_raw_df(
        spark, {"source_file": "2020.txt"}, {"source_file": "2021.txt"}
    )
    load_log_df = spark.createDataFrame([("2020.txt",)], "source_file string")
    new_rows_df = exclude_loaded_files(raw_df, {LOAD_LOG: load_log_df})
    assert "- Exchange" not in get_physical_plan(new_rows_df)
    assert rows_of(new_rows_df, "source_file") == [("2021.txt",)]
