import csv
import io
import random
from pathlib import Path

import pytest

from ledgerloom.feed.prior_periods import prior_period_amounts
from ledgerloom.plans.loader import LoadRefused, load_files
from ledgerloom.plans.warehouse import LOAD_LOG, REJECTS
from ledgerloom.quality.files import (
    bad_line_report,
    check_archive_folder,
    header_layouts,
)
from ledgerloom.schemas import CELL_COLUMNS
from ledgerloom.sources.archive import Archive, discover_filing_files
from ledgerloom.sources.records import CHUNK_BYTES
from ledgerloom.sources.unpack import stream_archive_to, unpack_archive
from tests.support import (
    HEADER,
    make_df,
    packed,
    get_physical_plan,
    make_record,
    rows_of,
    write_files,
    write_tables,
)

# Chunk sizes covering a whole file, a few lines, and a fraction of a line.
parametrize_chunk_sizes = pytest.mark.parametrize("chunk_bytes", [CHUNK_BYTES, 700, 23])


def _generate_heavily_quoted_file(rng: random.Random) -> str:
    """Generate validly quoted TSV content consisting mostly of quotes, tabs and line feeds."""

    def random_field() -> str:
        text = "".join(
            rng.choices(
                ['"', "\t", "\n", "가", "x", " ", "\\", ","], k=rng.randrange(6)
            )
        )
        if rng.random() < 0.01:
            text += "\nlong" * 400
        quotes_optional = (
            "\t" not in text and "\n" not in text and not text.startswith('"')
        )
        return (
            text
            if quotes_optional and rng.random() < 0.8
            else '"' + text.replace('"', '""') + '"'
        )

    records = [
        "\t".join(random_field() for _ in range(rng.randrange(17))) for _ in range(120)
    ]
    return "".join(
        text + rng.choice(["\n", "\r\n"]) for text in ["\ufeff" + HEADER, *records]
    )


def _reference_parse(content: str) -> list[tuple]:
    _, *records = csv.reader(io.StringIO(content, newline=""), delimiter="\t")
    padded_rows = [(fields + [""] * 13)[:13] for fields in records]
    non_blank_rows = [fields for fields in padded_rows if "".join(fields).strip()]
    return [
        (n, *(cell or None for cell in fields))
        for n, fields in enumerate(non_blank_rows, start=1)
    ]


@parametrize_chunk_sizes
def test_records_match_reference_csv_parser(spark, tmp_path, chunk_bytes):
    files = {
        f"재무상태표/2024_{n}.txt": _generate_heavily_quoted_file(random.Random(n))
        for n in range(3)
    }
    archive = Archive(spark, write_files(tmp_path, files), chunk_bytes=chunk_bytes)
    actual = rows_of(archive.read(), "source_file", "row_no", *CELL_COLUMNS)
    assert actual == [
        (name, *row) for name in files for row in _reference_parse(files[name])
    ]
    assert rows_of(archive.reader().lines()) == [
        (name, *line)
        for name in files
        for line in enumerate(files[name].split("\n")[:-1], 1)
    ]


@parametrize_chunk_sizes
def test_unclosed_quote_rejects_one_record_and_is_reported(
    spark, store, tmp_path, chunk_bytes
):
    names = ['"two\nlines"', '"never closed', "x", '""', "y"]
    records = [
        make_record(account_name=name, amount=str(n))
        for n, name in enumerate(names, start=1)
    ]
    root = write_files(tmp_path / "archive", {"재무상태표/2024.txt": records})
    archive = Archive(spark, root, chunk_bytes=chunk_bytes)
    with pytest.raises(LoadRefused):
        load_files(store, archive, strict=True)
    snapshot = load_files(store, archive)
    assert rows_of(snapshot["report_item"], "row_no", "amount") == [
        (1, 1),
        (3, 3),
        (4, 4),
        (5, 5),
    ]
    assert rows_of(snapshot[REJECTS], "row_no", "reasons") == [(2, "unclosed_quote")]
    assert rows_of(snapshot[LOAD_LOG], "records", "rejected") == [(5, 1)]


def test_records_are_numbered_without_a_shuffle(spark, tmp_path):
    root = write_files(tmp_path, {"재무상태표/2024.txt": [make_record()]})
    downstream_plan = get_physical_plan(Archive(spark, root).read()).partition(
        "MapInArrow"
    )[0]
    assert "Exchange" not in downstream_plan


def test_files_are_ordered_by_folder_then_path(spark, tmp_path):
    ordered_paths = [
        "현금흐름표/2021.txt",
        "손익계산서/2020 b.txt",
        "손익계산서/2020+a.txt",
        "손익계산서/a/2019.txt",
    ]
    ignored_paths = ["손익계산서/2020.csv", "자본변동표/2020.txt", "2020.txt"]
    root = write_files(
        tmp_path / "my [archive]",
        dict.fromkeys(ordered_paths + ignored_paths, [make_record()]),
    )
    raw_df = Archive(spark, root).read()
    assert rows_of(raw_df, "file_seq", "source_file") == list(
        enumerate(ordered_paths, start=1)
    )


def test_already_loaded_files_are_not_opened(spark, store, tmp_path):
    old_file = "재무상태표/2020.txt"
    new_file = "재무상태표/2021 [a]+%.txt"
    root = write_files(tmp_path / "archive", {old_file: [make_record()]})
    load_files(store, Archive(spark, root))
    archive = Archive(spark, write_files(Path(root), {new_file: [make_record()]}))
    assert archive.files.count() == 2
    # Delete the old file after it is listed, so any attempt to open it fails the load.
    Path(root, old_file).unlink()
    snapshot = load_files(store, archive)
    assert rows_of(snapshot["report_item"], "file_seq", "source_file") == [
        (1, old_file),
        (2, new_file),
    ]


def test_missing_folders_read_as_empty_but_missing_root_raises(spark, tmp_path):
    assert Archive(spark, str(tmp_path)).read().count() == 0
    with pytest.raises(FileNotFoundError):
        Archive(spark, str(tmp_path / "mistyped"))


def _make_archive_lines_df(spark, files: dict[str, list[str]]):
    return make_df(spark, "archive_lines", packed(files))


def _read_file_contents(root: Path) -> dict[str, str]:
    files = [path for path in root.rglob("*") if path.is_file()]
    return {str(path.relative_to(root)): path.read_bytes().decode() for path in files}


@pytest.mark.parametrize("write", [unpack_archive, stream_archive_to])
def test_unpacking_is_byte_exact_and_idempotent(spark, tmp_path, write):
    files = {"가/a b+.txt": ["\ufeffh\r", "", *map(str, range(40)), "끝"], "b.gz": [""]}
    for _ in range(2):
        write(_make_archive_lines_df(spark, files), tmp_path.as_uri())
    assert _read_file_contents(tmp_path) == {
        name: "\n".join([*lines, ""]) for name, lines in files.items()
    }


def test_unpacking_prevents_path_traversal_and_preserves_names(spark, tmp_path):
    safe_names = ["_hidden/.x.txt", "a:b.txt", "c%5F%25.txt"]
    names = ["../escape.txt", "..~/escape.txt", "/./x//y", *safe_names]
    root = tmp_path / "root"
    unpack_archive(
        _make_archive_lines_df(spark, dict.fromkeys(names, ["x"])), str(root)
    )
    assert list(tmp_path.iterdir()) == [root]
    assert all((root / name).exists() for name in safe_names)
    inventory_df = Archive(spark, str(root), unpacked=True).inventory()
    assert rows_of(inventory_df, "source_file") == [(n,) for n in names]


def test_reads_files_with_special_characters_in_names(spark, tmp_path):
    tokens = [*"_.:#?*;'\"\\{}=&%~^`|\t\n\u3000", "\u1112\u1161"]
    tokens += ["%20", "%25", "%zz", "._COPYING_", " "]
    names = sorted(
        f"재무상태표/{token}x{token}/{token}2024{token}.txt" for token in tokens
    )
    raw_df = Archive(
        spark, write_files(tmp_path, dict.fromkeys(names, [make_record()]))
    ).read()
    assert rows_of(raw_df, "file_seq", "source_file") == list(enumerate(names, start=1))


MALFORMED_FILES = {
    "재무상태표/_old/2024_fine.txt": ["\ufeff" + HEADER + "\r", make_record()],
    "재무상태표/2024_wide.txt": [
        HEADER + "\t전기\t N/A\tN/A",
        make_record() + '\t"1,5"\t(2)\t3\t4',
    ],
    "재무상태표/.hidden%25.txt": ["other\tnames", make_record(amount='"open')],
    "손익계산서/2024_blank.txt": [HEADER, " \t"],
    "notes.md": ["a", "b"],
}


@pytest.mark.parametrize(
    "job", [bad_line_report, header_layouts, discover_filing_files]
)
def test_file_checks_match_for_folder_and_packed_archive(spark, tmp_path, job):
    lines = [
        {"source_file": name, "line_no": line_no, "line_text": text}
        for name, file_lines in MALFORMED_FILES.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    packed_result = rows_of(
        job(spark, write_tables(tmp_path / "packed", archive_lines=lines))
    )
    contents = {
        name: "\n".join([*file_lines, ""])
        for name, file_lines in MALFORMED_FILES.items()
    }
    assert (
        rows_of(job(spark, write_files(tmp_path / "real", contents)))
        == packed_result
        != []
    )


def test_validates_archive_folder_and_reads_extra_columns(spark, tmp_path):
    contents = {
        name: "\n".join(file_lines) for name, file_lines in MALFORMED_FILES.items()
    }
    root = write_files(tmp_path, contents | {"현금흐름표/2024_void.txt": ""})
    before = _read_file_contents(tmp_path)
    assert rows_of(check_archive_folder(spark, root)) == [
        ("notes.md", 2, None, "not_selected"),
        ("손익계산서/2024_blank.txt", 2, 0, "no_data"),
        (
            "재무상태표/.hidden%25.txt",
            2,
            1,
            "no_year,odd_header,wide_lines,unclosed_quote",
        ),
        ("재무상태표/2024_wide.txt", 2, 1, "wide_lines"),
        ("재무상태표/_old/2024_fine.txt", 2, 0, None),
        ("현금흐름표/2024_void.txt", 0, 0, "odd_header,no_data"),
    ]
    prior_periods_df = prior_period_amounts(spark, root)
    assert rows_of(
        prior_periods_df,
        "field_no",
        "heading",
        "current_amount",
        "amount",
        "amount_raw",
    ) == [
        (14, "전기", 1000, 15, None),
        (15, "N/A", 1000, None, "(2)"),
    ]
    assert _read_file_contents(tmp_path) == before
