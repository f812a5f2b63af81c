"""Test the data persisted by streaming queries between deliveries and after a batch replay."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from ledgerloom.feed.cleaning import accepted_rows
from ledgerloom.plans.warehouse import LOAD_LOG, REJECTS
from ledgerloom.schemas import INPUT_SCHEMAS
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.store import Transaction
from ledgerloom.streaming import registers
from ledgerloom.streaming.keyed_table import KeyedTable
from ledgerloom.streaming.lines import (
    DISTINCT_LINES,
    select_coded_lines,
    latest_amounts,
    find_candidate_duplicates,
    start_line_deduplication,
)
from ledgerloom.streaming.runner import read_parquet_stream, start_foreach_batch
from ledgerloom.streaming.watcher import watch_archive
from tests.support import make_raw_df, make_record, rows_of, write_files


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends filing rows to a source directory and returns its stream."""
    input_dir = str(tmp_path / "inbox")

    def append_rows(*overrides: dict):
        make_raw_df(spark, *overrides).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        return read_parquet_stream(spark, input_dir, INPUT_SCHEMAS["filing_rows"])

    return append_rows


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Fail a query after it commits a batch but before it checkpoints progress, then restart it."""
    original_commit = Transaction.commit

    def commit_then_fail(txn):
        original_commit(txn)
        raise OSError("power cut")

    def run(start_query) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(Transaction, "commit", commit_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_ticker_register_applies_late_arriving_row(store, deliver, crash_and_restart):
    table = KeyedTable(store, "tickers", ["stock_code"])
    table.follow(registers.ticker_register(deliver({}))).awaitTermination()
    assert rows_of(table.read(), "corp_name", "row_count") == [("Alpha", 1)]

    stream_df = deliver(
        {"file_seq": 2, "corp_name": "Older", "received_at": datetime(2015, 1, 2)}
    )
    crash_and_restart(lambda: table.follow(registers.ticker_register(stream_df)))
    assert rows_of(
        table.read(), "corp_name", "first_seen_on", "last_seen_on", "row_count"
    ) == [("Older", date(2015, 1, 2), date(2022, 3, 1), 2)]


def test_incomplete_filing_state_persists_across_restart(store, deliver):
    table = KeyedTable(store, "filings", registers.FILING_KEY)
    stream_df = deliver({}, {"statement_type": "포괄손익계산서"})
    table.follow(registers.filing_arrivals(stream_df)).awaitTermination()
    assert rows_of(table.read(), "complete_on") == [(None,)]

    stream_df = deliver(
        {"statement_type": "현금흐름표", "received_at": datetime(2030, 5, 6)}
    )
    table.follow(registers.filing_arrivals(stream_df)).awaitTermination()
    assert rows_of(table.read(), "complete_on") == [(date(2030, 5, 6),)]


def test_weekly_intake_updates_previously_reported_week(store, deliver):
    table = KeyedTable(store, "intake", ["week_start", "file_seq"])
    end_of_week_row = {
        "file_seq": 2,
        "received_at": datetime(2022, 3, 6, 23, 59),
        "market": None,
    }
    for rows, expected in [
        ([{}], (1, 1, 0)),
        ([{"row_no": 9}, end_of_week_row], (3, 2, 1)),
    ]:
        table.follow(registers.intake_by_file(deliver(*rows))).awaitTermination()
        weekly_df = registers.intake_by_week(table.read())
        assert rows_of(
            weekly_df, "week_start", "row_count", "files", "rejected_rows"
        ) == [(date(2022, 2, 28), *expected)]


def test_older_amount_does_not_overwrite_newer_amount(
    store, deliver, crash_and_restart
):
    table = latest_amounts(store)
    table.follow(select_coded_lines(deliver({"amount": None}))).awaitTermination()
    stream_df = deliver({"file_seq": 2, "received_at": datetime(2020, 1, 1)})
    crash_and_restart(lambda: table.follow(select_coded_lines(stream_df)))
    assert rows_of(table.read(), "file_seq", "amount") == [(1, None)]


def test_compaction_removes_superseded_rows(spark, store):
    table = KeyedTable(store, "counters", ["id"], max_writes=2)
    for value in range(3):
        table.upsert(spark.range(3 - value).selectExpr("id", f"{value} AS value"))
    assert rows_of(table.read()) == [(0, 2), (1, 1), (2, 0)]
    assert store.snapshot()["counters"].count() == 3


def test_lines_are_deduplicated_across_batches_and_replays(
    store, deliver, crash_and_restart
):
    start_line_deduplication(
        deliver({}, {"amount": "1000.0"}, {"amount": None}), store
    ).awaitTermination()
    stream_df = deliver(
        {"account_name": "  Assets"}, {"amount": "N/A"}, {"amount": "2"}
    )
    crash_and_restart(lambda: start_line_deduplication(stream_df, store))
    assert rows_of(store.snapshot()[DISTINCT_LINES], "amount") == [
        (None,),
        (2,),
        (1000,),
    ]


def test_watcher_loads_files_exactly_once(spark, store, tmp_path, crash_and_restart):
    root = tmp_path / "in [coming]"

    def start_watcher():
        return watch_archive(Archive(spark, str(root), chunk_bytes=600), store)

    write_files(
        root,
        {
            "재무상태표/2021_a.txt": [make_record(amount="1")],
            "주석/2021.txt": [make_record()],
        },
    )
    start_watcher().awaitTermination()
    multiline_records = [
        make_record(amount=str(n), account_name='"two\nlines"') for n in range(2, 12)
    ]
    write_files(
        root,
        {"손익계산서/new/2021_b.txt": [*multiline_records, make_record(market="")]},
    )
    crash_and_restart(start_watcher)

    snapshot = store.snapshot()
    assert rows_of(snapshot["report_item"], "id", "amount") == [
        (n, n) for n in range(1, 12)
    ]
    assert snapshot["report"].count() == 1
    assert rows_of(snapshot[REJECTS], "row_no", "reasons") == [(11, "market")]


def test_watcher_loads_old_and_hidden_files_in_bounded_batches(spark, store, tmp_path):
    root = tmp_path / "archive"
    write_files(root, {"재무상태표/2021.txt": []})
    watch_archive(Archive(spark, str(root)), store).awaitTermination()
    paths = ["재무상태표/2019.txt", "재무상태표/_old/2021_x.txt"]
    write_files(root, dict.fromkeys(paths, [make_record()]))
    os.utime(root / paths[0], (0, 0))
    watch_archive(Archive(spark, str(root)), store, max_files=1).awaitTermination()
    assert rows_of(store.snapshot()["report_item"], "source_file") == [
        (path,) for path in paths
    ]
    assert len(set(rows_of(store.snapshot()[LOAD_LOG], "load_id"))) == 3


def test_stream_reads_files_regardless_of_modification_time(store, deliver, tmp_path):
    start_line_deduplication(deliver({}), store).awaitTermination()
    existing_files = set(tmp_path.glob("inbox/*"))
    stream_df = deliver({"amount": "2"})
    for file in set(tmp_path.glob("inbox/*")) - existing_files:
        os.utime(file, (0, 0))
    start_line_deduplication(stream_df, store).awaitTermination()
    assert store.snapshot()[DISTINCT_LINES].count() == 2


def test_upsert_does_not_rewrite_unaffected_partitions(spark, store):
    table = KeyedTable(
        store, "counters", ["id"], max_writes=1, part=col("id").cast("string")
    )
    table.upsert(spark.range(2).selectExpr("id", "0 AS value"))
    untouched_folder = store.snapshot().folders("counters")[1]
    table.upsert(spark.range(1).selectExpr("id", "1 AS value"))
    assert rows_of(store.snapshot()["counters"], "id", "value") == [(0, 1), (1, 0)]
    assert untouched_folder in store.snapshot().folders("counters")


def test_candidate_duplicates_are_limited_to_same_period_and_type(
    spark, store, deliver
):
    unrelated_rows = [
        {"source_file": "2020.txt"},
        {"period_end": "2021-06-30"},
        {"statement_type": "x"},
    ]
    start_line_deduplication(deliver({}, *unrelated_rows), store).awaitTermination()
    assert (
        find_candidate_duplicates(
            store.snapshot(), accepted_rows(make_raw_df(spark, {}))
        ).count()
        == 1
    )


def test_foreach_batch_enables_aqe_for_skew_handling(store, deliver):
    aqe_settings = []

    def record_aqe_setting(batch_df) -> None:
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    start_foreach_batch(
        deliver({}), store, "probe", record_aqe_setting
    ).awaitTermination()
    assert aqe_settings == ["true"]


def test_replay_into_existing_store_fails(spark, store, awkward_dir):
    store.begin().commit()
    with pytest.raises(FileExistsError):
        registers.stream_new_listings(spark, awkward_dir, str(store.root))
