import sqlite3
from contextlib import closing

from ledgerloom.cli import main
from ledgerloom.schemas import LEGACY_SCHEMAS
from ledgerloom.sources import sqlite
from tests.awkward import generate_edge_case_tables
from tests.support import to_arrow_table, diff_tables, rows_of


def _create_database(path, tables: dict[str, list[dict]]) -> str:
    with closing(sqlite3.connect(path)) as connection, connection:
        for name, schema in LEGACY_SCHEMAS.items():
            sqlite_table, columns = name.title().replace("_", ""), schema.names
            connection.execute(f"CREATE TABLE {sqlite_table} ({', '.join(columns)})")
            rows = [
                [row.get(column) for column in columns] for row in tables.get(name, [])
            ]
            placeholders = ", ".join("?" * len(columns))
            connection.executemany(
                f"INSERT INTO {sqlite_table} VALUES ({placeholders})", rows
            )
    return str(path)


def test_read_partitioned_by_id_range_returns_all_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sqlite, "IDS_PER_TASK", 3_000)
    source_tables = generate_edge_case_tables(seed=2)
    loaded_tables = sqlite.read_sqlite(
        spark, _create_database(tmp_path / "old ?.db", source_tables)
    )
    assert loaded_tables["report_item"].rdd.getNumPartitions() == 4
    for name, df in loaded_tables.items():
        assert (
            diff_tables(df.toArrow(), to_arrow_table(name, source_tables[name])) == ""
        )


def test_amounts_of_any_storage_class_are_imported_as_text(store, tmp_path):
    amounts = [2**53 + 1, 0.1 + 0.2, "nan", None]
    items = [
        {"id": item_id, "amount": amount} for item_id, amount in enumerate(amounts)
    ]
    path = _create_database(tmp_path / "old.db", {"report_item": items})
    assert main(["import", path, str(store.root), "--sqlite"]) == 0
    expected = ["9007199254740993", "0.30000000000000004", "nan", None]
    assert rows_of(store.snapshot()["report_item"], "id", "amount") == list(
        enumerate(expected)
    )
