"""Tests for loader invariants and for a small archive with hand-computed expected results."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, count_if, isnull

from ledgerloom.analytics.figures import key_figures
from ledgerloom.feed.cleaning import (
    get_accepted_headers,
    accepted_with_raw_lines,
    clean_rows,
)
from ledgerloom.functions.text import WHITE_SPACE
from ledgerloom.operators import numbering
from ledgerloom.plans.loader import LoadRefused, load_files, load_rows
from ledgerloom.plans.normalize import Batch, new_stock_codes
from ledgerloom.plans.repairs import merge_small_files
from ledgerloom.plans.warehouse import (
    LOAD_LOG,
    REJECTS,
    create_tables,
    import_tables,
    reset,
)
from ledgerloom.quality.constraints import (
    find_dangling_references,
    count_constraint_violations,
)
from ledgerloom.reports.amounts import missing_amounts
from ledgerloom.reports.companies import sector_listing
from ledgerloom.reports.statements import items_by_account, statement_history
from ledgerloom.schemas import CELL_COLUMNS, WAREHOUSE_SCHEMAS
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.parquet import application_folder
from ledgerloom.sources.paths import escape_glob
from ledgerloom.sources.store import Transaction, TableStore
from ledgerloom.sources.tables import read_filing_rows
from tests.support import (
    HEADER,
    configured,
    make_raw_df,
    make_record,
    rows_of,
    write_files,
)


def _build_records(statement: tuple[str, str, str], *lines: tuple) -> list[str]:
    statement_fields = dict(
        zip(["statement_type", "period_end", "report_kind"], statement)
    )
    columns = [
        "stock_code",
        "corp_name",
        "market",
        "sector_code",
        "sector_name",
        "amount",
    ]
    return [
        make_record(**statement_fields, **dict(zip(columns, line))) for line in lines
    ]


ANNUAL_INCOME = _build_records(
    ("포괄손익계산서 - 연결", "2016-12-31", "사업보고서"),
    ("[005930]", "가람전자", "MAIN", "264", "Electronics", "1,000"),
    ("[005930]", " 가람전자", "MAIN", "264", "Electronics", "-400"),
    ("[005930]", "가람전자", "MAIN", "0264", "Electronics", ""),
    ("[000100]", "Alpha", "MAIN", "212", "Pharma", "50"),
    ("[000200]", "Beta", "GROWTH", "582", "Software", "70"),
)
HALF_YEAR_INCOME = _build_records(
    ("포괄손익계산서 - 연결", "2017-06-30", "반기보고서"),
    ("[005930]", "가람전자", "MAIN", "264", "Electronics v2", "600"),
    ("[000100]", "Alpha Holdings", "MAIN", "212", "Pharma", "30"),
    ("[000200]", "Beta", "MAIN", "620", "IT services", "40"),
)
BALANCE = _build_records(
    ("재무상태표", "2017-06-30", "반기보고서"),
    ("[005930]", "가람전자", "MAIN", "264", "Electronics", "9,000,000,000,000"),
    ("[000300]", "Beta", "MAIN", "582", "Software", "0"),
)
FILES = {
    "포괄손익계산서-연결/2016_a.txt": ANNUAL_INCOME,
    "포괄손익계산서-연결/sub dir/2017_b.txt": "".join(
        f"{line}\tx\ty\tz\r\n" for line in ["other\tnames", *HALF_YEAR_INCOME]
    ),
    "재무상태표/2017_c.txt": "\n".join(["\ufeff" + HEADER, *BALANCE]),
    "재무상태표/2017_nothing.txt": [],
    "재무상태표/2017_e.csv": BALANCE,
    "자본변동표-연결/2017_d.txt": BALANCE,
}


@pytest.fixture(scope="module")
def archive_root(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("archive"), FILES)


@pytest.fixture(scope="module")
def loaded(spark, archive_root):
    return load_files(TableStore(spark), Archive(spark, archive_root), strict=True)


def _collect_warehouse_rows(tables) -> dict[str, list[tuple]]:
    return {name: rows_of(tables[name]) for name in WAREHOUSE_SCHEMAS}


def test_keeps_first_seen_values_and_assigns_ids_in_load_order(loaded):
    assert rows_of(loaded["market"]) == [(1, "MAIN", ""), (2, "GROWTH", "")]
    assert rows_of(loaded["sector"]) == [
        (1, 264, "Electronics"),
        (2, 212, "Pharma"),
        (3, 582, "Software"),
        (4, 620, "IT services"),
    ]
    assert rows_of(loaded["corporation"], "id", "name", "sector") == [
        (1, "가람전자", 1),
        (2, "Alpha", 2),
        (3, "Beta", 3),
        (4, "Alpha Holdings", 2),
        (5, "Beta", 4),
    ]
    assert rows_of(loaded["stock_code"], "id", "code", "market", "corporation") == [
        (1, "005930", 1, 1),
        (2, "000100", 1, 2),
        (3, "000200", 2, 3),
        (4, "000300", 1, 3),
    ]
    corporation_ids = [1, 2, 3, 1, 4, 3, 1, 3]
    assert rows_of(loaded["report"], "id", "corporation") == list(
        enumerate(corporation_ids, start=1)
    )
    amounts = [1000, -400, None, 50, 70, 600, 30, 40, 9 * 10**12, 0]
    assert rows_of(loaded["report_item"], "id", "amount") == list(
        enumerate(amounts, start=1)
    )


def test_every_selected_file_is_logged(loaded):
    assert rows_of(loaded[LOAD_LOG], "records", "year") == [
        (0, "2017"),
        (2, "2017"),
        (3, "2017"),
        (5, "2016"),
    ]


@pytest.mark.parametrize(
    ("company", "amounts"),
    [
        ("가람전자", ["1000", "-400", None, "600"]),
        ("Alpha", ["50"]),
        ("Alpha Holdings", []),
        ("Beta", ["70", "70", "40", "40"]),
    ],
)
def test_history_returns_each_line_once_per_ticker(loaded, company, amounts):
    history_df = statement_history(loaded, company, "%포괄손익%연결%")
    assert [row.amount for row in history_df.collect()] == amounts


def test_jobs_read_a_loaded_warehouse(spark, loaded):
    warehouse_dir = str(loaded.store.root)
    assert rows_of(missing_amounts(spark, warehouse_dir), "id") == [(3,)]
    assert (9 * 10**12,) in rows_of(key_figures(spark, warehouse_dir), "assets")
    assert statement_history(loaded).count() == 12
    assert sector_listing(loaded).count() == 5


def test_load_is_idempotent(spark, archive_root, loaded):
    assert (
        load_files(loaded.store, Archive(spark, archive_root)).version == loaded.version
    )


def test_incremental_multi_task_load_matches_full_load(
    spark, awkward_dir, store, monkeypatch
):
    raw_df = read_filing_rows(spark, awkward_dir)
    full_load_rows = _collect_warehouse_rows(load_rows(TableStore(spark), raw_df))
    monkeypatch.setattr(numbering, "ONE_TASK_ROWS", 0)
    cluster_like_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, cluster_like_conf):
        load_rows(store, raw_df.filter(col("file_seq") < 7 * 10**9))
        incremental_snapshot = load_rows(store, raw_df)
    assert _collect_warehouse_rows(incremental_snapshot) == full_load_rows
    assert (
        count_constraint_violations(incremental_snapshot)
        .filter("violations > 0")
        .isEmpty()
    )
    assert find_dangling_references(incremental_snapshot).isEmpty()


def test_small_files_from_frequent_loads_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr("ledgerloom.plans.loader.MAX_KEY_TABLE_WRITES", 1)
    for name in ("Alpha", "Beta"):
        raw_df = make_raw_df(
            spark, {"corp_name": name, "source_file": f"2021_{name}.txt"}
        )
        fragmented = load_rows(store, raw_df)
    assert rows_of(fragmented["corporation"], "id", "name") == [
        (1, "Alpha"),
        (2, "Beta"),
    ]
    assert [len(fragmented.folders(name)) for name in ("report", "report_item")] == [
        1,
        2,
    ]

    compacted = merge_small_files(store)
    assert len(compacted.folders("report_item")) == 1
    assert _collect_warehouse_rows(compacted) == _collect_warehouse_rows(fragmented)


def test_rejected_rows_keep_raw_values_and_all_reasons(spark, store):
    raw_df = make_raw_df(
        spark, {}, {"corp_name": " ", "sector_code": "x"}, {"source_file": "notes.txt"}
    )
    snapshot = load_rows(store, raw_df)
    assert rows_of(snapshot[REJECTS], "row_no", "corp_name", "reasons") == [
        (2, " ", "corp_name,sector_code"),
        (3, "Alpha", "year"),
    ]
    assert snapshot["report_item"].count() == 1


def test_rejected_load_writes_nothing(spark, store):
    with pytest.raises(LoadRefused) as exc_info:
        load_rows(store, make_raw_df(spark, {}, {"market": "N/A"}), strict=True)
    assert rows_of(exc_info.value.files, "accepted", "first_rejected_row") == [(1, 2)]
    assert not Path(store.root.bare).exists()


@pytest.mark.parametrize("failing_table", ["corporation", "report_item", LOAD_LOG])
def test_failed_load_is_not_committed_and_retry_succeeds(
    spark, store, monkeypatch, failing_table
):
    raw_df = make_raw_df(spark, {}, {"corp_name": "Beta"})
    create_tables(store)
    original_append = Transaction.append

    def append_then_fail(transaction, name, *args):
        original_append(transaction, name, *args)
        if name == failing_table:
            raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Transaction, "append", append_then_fail)
        load_rows(store, raw_df)
    assert not any(_collect_warehouse_rows(store.snapshot()).values())
    snapshot = load_rows(store, raw_df)
    assert rows_of(snapshot["report_item"], "id", "report") == [(1, 1), (2, 2)]
    assert snapshot["corporation"].count() == 2


def test_records_are_deleted_only_by_successful_reset(spark, store):
    load_rows(store, make_raw_df(spark, {}))
    with pytest.raises(LoadRefused):
        load_rows(store, make_raw_df(spark, {"market": None}), strict=True, reset=True)
    assert rows_of(store.snapshot()["corporation"], "id", "name") == [(1, "Alpha")]

    overwritten = load_rows(
        store, make_raw_df(spark, {"corp_name": "Beta"}), reset=True
    )
    assert rows_of(overwritten["corporation"], "id", "name") == [(1, "Beta")]
    truncated = reset(store)
    assert all(truncated[name].isEmpty() for name in overwritten)
    assert all(
        truncated[name].schema == overwritten[name].schema for name in overwritten
    )


def test_unresolved_foreign_key_raises_instead_of_storing_null(spark, store):
    create_tables(store)
    raw_df = make_raw_df(spark, {})
    batch = Batch(accepted_with_raw_lines(raw_df), get_accepted_headers(raw_df), 1)
    stock_codes_df = new_stock_codes(batch, store.snapshot())
    with pytest.raises(
        SparkRuntimeException, match="cannot resolve the market of 000100"
    ):
        stock_codes_df.collect()


def test_create_and_import_never_overwrite_existing_tables(store, loaded):
    import_tables(store, loaded, ["market"])
    assert create_tables(store) == list(WAREHOUSE_SCHEMAS)[1:]
    assert create_tables(store) == []
    with pytest.raises(FileExistsError):
        import_tables(store, loaded, ["market"])
    assert store.snapshot()["market"].count() == 2


def test_all_whitespace_pairs_become_null_in_every_column(spark, store):
    blanks = list(map("".join, product(WHITE_SPACE, repeat=2)))
    raw_df = make_raw_df(
        spark, *({column: blank} for column in CELL_COLUMNS for blank in blanks)
    )
    null_counts = (
        clean_rows(raw_df)
        .agg(*(count_if(isnull(column)) for column in CELL_COLUMNS))
        .first()
    )
    assert set(null_counts) == {len(blanks)}

    snapshot = load_rows(store, raw_df)
    accepted_count = clean_rows(raw_df).filter("is_accepted").count()
    assert (accepted_count, snapshot[REJECTS].count()) == (
        7 * len(blanks),
        6 * len(blanks),
    )
    assert rows_of(snapshot["report_item"], "id") == [
        (n,) for n in range(1, accepted_count + 1)
    ]


def test_reports_show_raw_text_for_unparseable_amounts(spark, store):
    expected = {
        "(12)": "(12)",
        "1,200.50": "1200.5",
        "1e2147483647": "1e2147483647",
        "-0.0": "0",
    }
    snapshot = load_rows(
        store, make_raw_df(spark, *({"amount": text} for text in expected))
    )
    for report_df in (
        statement_history(snapshot),
        items_by_account(snapshot, "std%").orderBy("item_id"),
    ):
        assert [row.amount for row in report_df.collect()] == list(expected.values())


def test_file_seq_is_stable_when_new_file_sorts_earlier(spark, store, tmp_path):
    for name in ("2021_b", "2021_a"):
        root = write_files(
            tmp_path / "archive", {f"재무상태표/{name}.txt": [make_record()]}
        )
        snapshot = load_files(store, Archive(spark, root))
    expected = [(1, "재무상태표/2021_b.txt"), (2, "재무상태표/2021_a.txt")]
    assert rows_of(snapshot["report_item"], "file_seq", "source_file") == expected
    assert rows_of(snapshot[LOAD_LOG], "file_seq", "source_file") == expected


def test_load_does_not_scan_stored_items_and_prunes_reports_by_year(spark, store):
    rows = [{"source_file": f"{year}.txt", "file_seq": year} for year in (2020, 2021)]
    snapshot = load_rows(store, make_raw_df(spark, *rows))
    # Corrupt these files so the next load fails if it reads any of them.
    for folder in [*snapshot.folders("report_item"), snapshot.folders("report")[0]]:
        for file in Path(folder.removeprefix("file:")).glob("*.parquet"):
            file.write_bytes(b"not Parquet")
    raw_df = make_raw_df(spark, {}, {"corp_name": "Beta"})
    new_folder = load_rows(store, raw_df).folders("report_item")[-1]
    assert rows_of(spark.read.parquet(escape_glob(new_folder)), "id", "report") == [
        (3, 2),
        (4, 3),
    ]


def test_load_cleans_up_temporary_files(spark, store):
    before = set(map(str, application_folder(spark).children()))
    load_rows(store, make_raw_df(spark, {}))
    assert set(map(str, application_folder(spark).children())) == before
