from ledgerloom.sources.archive import Archive
from tests.support import make_record, write_files


def test_large_file_is_read_in_bounded_chunks(spark, tmp_path):
    lines = [make_record(account_name="x" * 1000)] * 9000
    reader = Archive(
        spark, write_files(tmp_path, {"재무상태표/2021.txt": lines})
    ).reader()
    chunks_df = reader._chunks(reader._chunk_bytes)
    assert chunks_df.selectExpr("max(end - start)").first()[0] <= 4 << 20
    row_stats_df = reader.records("source_file").selectExpr(
        "count(DISTINCT row_no)", "max(row_no)"
    )
    assert tuple(row_stats_df.first()) == (9000, 9000)
