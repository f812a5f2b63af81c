from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from ledgerloom.session import run_concurrently
from ledgerloom.sources.parquet import (
    materialize,
    scratch_path,
    short_lived_scratch,
    write_parquet,
)
from ledgerloom.sources.paths import SharedPath
from ledgerloom.sources.store import MissingManifestError
from tests.support import rows_of


def _create_year_df(spark, *rows):
    return spark.createDataFrame(list(rows), "year string, n int")


def test_transaction_writes_are_invisible_until_commit(spark, store):
    txn = store.begin()
    txn.append("numbers", spark.range(3))
    assert txn["numbers"].count() == 3
    assert "numbers" not in store.snapshot()
    txn.commit()
    assert store.snapshot()["numbers"].count() == 3


def test_replacing_table_from_itself_preserves_older_snapshots(spark, store):
    txn = store.begin()
    txn.append("numbers", spark.range(3))
    old_snapshot = txn.commit()
    txn = store.begin()
    txn.replace("numbers", txn["numbers"].filter("id > 1"))
    assert rows_of(txn.commit()["numbers"]) == [(2,)]
    assert old_snapshot["numbers"].count() == 3


def test_second_concurrent_commit_fails(spark, store):
    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.append("numbers", spark.range(1))
    second_txn.append("numbers", spark.range(5))
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()
    assert store.snapshot()["numbers"].count() == 1


def test_partition_values_round_trip(spark, store):
    df = _create_year_df(spark, (None, 1), ("", 2), ("0099", 3), ("a/b} [c]", 4))
    txn = store.begin()
    txn.append("lines", df, "year")
    assert rows_of(txn.commit()["lines"]) == rows_of(df)


def test_replace_partitions_preserves_other_partitions(spark, store):
    txn = store.begin()
    txn.append("lines", _create_year_df(spark, ("2020", 1), ("2021", 2)), "year")
    untouched_folder = txn.folders("lines")[0]
    txn.replace_partitions(
        "lines", _create_year_df(spark, ("2021", 3), ("2022", 4)), "year"
    )
    assert rows_of(txn["lines"]) == [("2020", 1), ("2021", 3), ("2022", 4)]
    assert untouched_folder in txn.folders("lines")


def test_append_allows_new_columns_but_rejects_type_changes(spark, store):
    txn = store.begin()
    txn.append("numbers", spark.range(1))
    txn.append("numbers", spark.range(1, 2).selectExpr("id", "'x' AS note"))
    assert rows_of(txn["numbers"]) == [(0, None), (1, "x")]
    with pytest.raises(TypeError, match="stored as bigint"):
        txn.append("numbers", spark.range(1).selectExpr("'1' AS id"))


def test_snapshot_resolves_latest_version(store):
    for version in range(1, 19):
        assert store.begin().commit().version == store.snapshot().version == version


def test_old_manifests_can_be_pruned_but_losing_all_is_an_error(spark, store):
    for _ in range(2):
        txn = store.begin()
        txn.append("numbers", spark.range(1))
        txn.commit()
    *old_manifests, latest_manifest = sorted(
        Path(store.root.bare).glob("_manifests/*.json")
    )
    for manifest in old_manifests:
        manifest.unlink()
    assert (store.snapshot()["numbers"].count(), store.unused_folders()) == (2, [])
    latest_manifest.unlink()
    with pytest.raises(MissingManifestError):
        store.unused_folders()


def test_highest_id_reflects_appends_and_replacements(spark, store):
    txn = store.begin()
    assert txn.highest_id("numbers") == 0
    writes = [(txn.append, 9, 8), (txn.append, 3, 8), (txn.replace, 5, 4)]
    for write, num_rows, expected_max_id in writes:
        write("numbers", spark.range(num_rows))
        assert txn.highest_id("numbers") == expected_max_id


def test_unused_folders_lists_replaced_and_uncommitted_folders(spark, store):
    txn = store.begin()
    txn.append("lines", _create_year_df(spark, ("2020", 1), ("2021", 2)), "year")
    txn.append("numbers", spark.range(1))
    replaced_folder = txn.folders("lines")[1]
    txn.replace_partitions("lines", _create_year_df(spark, ("2021", 3)), "year")
    txn.commit()
    uncommitted_txn = store.begin()
    uncommitted_txn.append("other", spark.range(1))
    assert store.unused_folders() == [
        replaced_folder,
        *uncommitted_txn.folders("other"),
    ]


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    retained_df = materialize(spark.range(1))
    scoped_files = []
    with short_lived_scratch(spark):
        run_concurrently(
            spark,
            lambda n: scoped_files.extend(materialize(spark.range(n)).inputFiles()),
            [2],
        )
    assert scoped_files and not any(
        SharedPath(spark, file).exists() for file in scoped_files
    )
    assert retained_df.count() == 1


def test_write_parquet_does_not_overwrite_existing_table(spark, tmp_path):
    written_df = write_parquet(spark.range(2), str(tmp_path / "table"))
    with pytest.raises(AnalysisException):
        write_parquet(spark.range(5), str(tmp_path / "table"))
    assert written_df.count() == 2


def test_scratch_path_is_under_checkpoint_dir(spark):
    scratch_dir = Path(SharedPath(spark, scratch_path(spark)).bare).parent
    assert scratch_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        scratch_dir.name in file for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))
