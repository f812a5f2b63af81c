from pathlib import Path

import pytest

from ledgerloom.cli import main
from ledgerloom.jobs import all_jobs
from ledgerloom.plans.preview import preview_load
from tests.support import make_record, rows_of, write_files


@pytest.fixture
def archive(spark, tmp_path):
    records = [make_record(), make_record(), make_record(corp_name="")]
    return write_files(tmp_path / "archive", {"재무상태표/2021.txt": records})


def test_load_repair_and_query(spark, archive, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "output")
    assert main(["load", archive, warehouse_dir]) == 0
    assert main(["repair", warehouse_dir, "repeated-items"]) == 0
    assert (
        main(
            [
                "sql",
                warehouse_dir,
                "SELECT id, amount FROM ReportItem",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(output_dir)) == [(1, 1000)]

    assert main(["stage", archive, warehouse_dir]) == 0
    assert rows_of(preview_load(spark, warehouse_dir), "rows_inserted") == [(0,)] * 7


def test_strict_load_fails_and_reports_rejected_file(archive, tmp_path, capsys):
    assert main(["load", archive, str(tmp_path / "warehouse"), "--strict"]) == 1
    assert "재무상태표/2021.txt" in capsys.readouterr().out
    assert not (tmp_path / "warehouse").exists()


def test_job_runs_with_options_on_staged_archive(archive, tmp_path, capsys):
    data_dir = str(tmp_path / "staged")
    assert main(["stage", archive, data_dir]) == 0
    year_options = ["--set", "first_year=2999", "--set", "last_year=2999"]
    assert main(["run", "point_in_time_assets", data_dir, *year_options]) == 0
    assert capsys.readouterr().out.count("|2999-") == 4


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job", "."],
        ["sector_leaders", ".", "--set", "top=x"],
        ["filing_gaps", ".", "--set", "a=1"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(["run", *arguments])
    assert exc_info.value.code == 2


def test_every_job_is_listed(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(all_jobs())


def test_missing_input_is_reported_without_a_traceback(store, tmp_path, capsys):
    assert main(["create", str(store.root)]) == 0
    assert main(["run", "clean_filings", str(store.root)]) == 1
    assert "has no table filing_rows" in capsys.readouterr().err
    assert main(["run", "missing_amounts", str(tmp_path / "mistyped")]) == 1
    assert "mistyped" in capsys.readouterr().err


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"| `{name}` |" not in readme] == []
