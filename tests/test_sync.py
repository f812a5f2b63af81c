"""Test syncing archive file changes to the warehouse and the current lines table."""

import os

import pytest

from ledgerloom.plans.current_lines import CURRENT_LINES, merge_delivery
from ledgerloom.plans.loader import LoadRefused, load_files, load_rows
from ledgerloom.plans.sync import synchronize
from ledgerloom.plans.warehouse import LOAD_LOG, REJECTS
from ledgerloom.quality.constraints import find_dangling_references
from ledgerloom.sources.archive import Archive
from tests.support import make_raw_df, make_record, rows_of, write_files

KEPT, EDITED, MOVED, WITHDRAWN = (
    f"재무상태표/{name}.txt"
    for name in ("2020_kept", "2021_edited", "2021_moved", "2022_withdrawn")
)
MOVED_FILE_OLD_PATH = "재무상태표/_old/2021_moved.txt"


def test_sync_handles_modified_moved_and_deleted_files(spark, store, tmp_path):
    initial_files = {
        KEPT: [make_record(amount="1")],
        EDITED: [make_record(amount="2"), make_record(corp_name="Beta", market="")],
        WITHDRAWN: [make_record(amount="3")],
        MOVED_FILE_OLD_PATH: [make_record(amount="4", period_end="2021-06-30")],
    }
    before = load_files(
        store, Archive(spark, write_files(tmp_path / "earlier", initial_files))
    )
    current_files = {
        KEPT: initial_files[KEPT],
        EDITED: [make_record(amount="5")] * 2,
        MOVED: initial_files[MOVED_FILE_OLD_PATH],
    }
    root = write_files(tmp_path / "now", current_files)
    os.utime(f"{root}/{KEPT}", (0, 0))

    assert rows_of(synchronize(store, Archive(spark, root))) == [
        (KEPT, "unchanged", 1, 1, 1, 1),
        (EDITED, "changed", 1, 2, 1, 10),
        (MOVED, "added", 0, 1, 1, 4),
        (WITHDRAWN, "removed", 1, 0, 0, None),
        (MOVED_FILE_OLD_PATH, "removed", 1, 0, 0, None),
    ]
    after = store.snapshot()
    items = rows_of(after["report_item"], "id", "report", "amount")
    assert items == [(1, 1, 1), (2, 2, 5), (3, 2, 5), (4, 4, 4)]
    assert rows_of(after["report"], "id") == [(1,), (2,), (4,)]
    assert rows_of(after[LOAD_LOG], "source_file") == [
        (path,) for path in current_files
    ]
    assert after[REJECTS].isEmpty() and find_dangling_references(after).isEmpty()
    assert before.folders("report_item")[0] in after.folders("report_item")

    assert set(rows_of(synchronize(store, Archive(spark, root)), "change")) == {
        ("unchanged",)
    }
    assert store.snapshot().version == after.version


def test_sync_preserves_other_feeds_and_deletes_nothing_when_rejected(
    spark, store, tmp_path
):
    load_rows(store, make_raw_df(spark, {"source_file": "mail/2021.txt"}))
    root = write_files(tmp_path / "archive", {EDITED: [make_record()]})
    assert rows_of(synchronize(store, Archive(spark, root)), "change") == [("added",)]
    write_files(tmp_path / "archive", {EDITED: [make_record(market="")]})
    with pytest.raises(LoadRefused):
        synchronize(store, Archive(spark, root), strict=True)
    assert store.snapshot()["report_item"].count() == 2


def test_merge_keeps_file_seq_stable_across_archive_deliveries(spark, store, tmp_path):
    def write_and_merge(folder: str, corp_name: str) -> list[tuple]:
        root = write_files(
            tmp_path / folder,
            {f"재무상태표/2021_{corp_name}.txt": [make_record(corp_name=corp_name)]},
        )
        snapshot = merge_delivery(store, Archive(spark, root).read())
        return rows_of(
            snapshot[CURRENT_LINES], "file_seq", "row_no", "corp_name", "versions"
        )

    write_and_merge("first", "C")
    assert write_and_merge("second", "B") == [(1, 1, "C", 1), (2, 1, "B", 1)]
    assert write_and_merge("first", "A") == [
        (1, 1, "C", 1),
        (2, 1, "B", 1),
        (3, 1, "A", 1),
    ]
