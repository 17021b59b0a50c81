from collections import Counter
from pathlib import Path

import pytest

from salesmill.filesystem import Folder
from salesmill.sources.tables import FILE_SCHEMA
from tests.builders import RawCellXml, build_file_row, workbook
from tests.support import create_df, collect_row_counts


@pytest.fixture
def staging(workspace):
    return workspace.staging


def files(spark, *rows):
    return create_df(spark, FILE_SCHEMA, rows)


def read_staged_files(staging):
    root = Path(staging.folder.mount_point)
    paths = [
        path for path in root.rglob("*") if path.is_file() and "_log" not in path.parts
    ]
    return {str(path.relative_to(root)): path.read_bytes().decode() for path in paths}


def test_stage_writes_one_csv_per_stem_and_overwrites_previous_version(spark, staging):
    stem = (
        "orders/old town/week 1"
        if staging.folder.needs_ascii_names
        else "orders/gare-été/week 1"
    )
    staging.stage(files(spark, build_file_row(stem, workbook([["id"], ["old"]]))))
    staging.stage(
        files(
            spark,
            build_file_row(
                stem, workbook([["ID ", "Note"], [" é", 'a "b",\nc'], [], [None, 1]])
            ),
        )
    )
    assert read_staged_files(staging) == {
        f"{stem}.csv": 'ID ,Note\r\n é,"a ""b"",\nc"\r\n,1\r\n'
    }


def test_mid_file_corruption_keeps_previous_csv_and_leaves_no_partial_file(
    spark, staging
):
    staging.stage(files(spark, build_file_row("orders/a", workbook([["id"], ["old"]]))))
    # The last cell deliberately references a shared string that does not exist.
    corrupt_file = build_file_row(
        "orders/a", workbook([["id"], ["new"], [RawCellXml('t="s"><v>9</v>')]]), hours=1
    )
    (entry,) = staging.stage(files(spark, corrupt_file)).collect()
    assert entry.outcome == "unreadable" and "IndexError" in entry.error
    assert read_staged_files(staging) == {"orders/a.csv": "id\r\nold\r\n"}
    assert staging.outdated(files(spark, corrupt_file)).count() == 1


def test_temp_file_from_interrupted_run_is_not_listed_as_staged(spark, staging):
    Path(staging.folder.mount_point, ".0123.draft").write_text("id\n1")
    assert staging.files().isEmpty()


def test_arbitrary_stems_and_sources_round_trip_without_path_traversal(spark, staging):
    stems = [
        "Orders",
        "orders/_hidden/.x",
        "../up",
        "/root",
        "a//b/",
        "a:b",
        "100%",
        "%41",
        "a+b",
        "[x]*?",
    ]
    stems += ["source=a/b", "_log/x", "a.csv.gz", "line\nbreak", "Ä/x"]
    cases = [(stem, "orders") for stem in stems] + [
        ("odd source", "a/b:%41"),
        ("no source", ""),
    ]
    staging.stage(
        files(
            spark,
            *[
                (stem, source, *build_file_row(stem, workbook([["id"]]))[2:])
                for stem, source in cases
            ],
        )
    )
    assert collect_row_counts(
        staging.files().select("file_stem", "source_name")
    ) == Counter(cases)
    assert [
        text
        for name, text in read_staged_files(staging).items()
        if name.endswith(".csv")
    ] == ["id\r\n"] * len(cases)


def test_columns_without_headers_are_staged(spark, staging):
    sheet = [
        ["id", None, "currency"],
        ["o1", "note", "USD"],
        [None, "no data row"],
        ["o2", None, None, "beyond"],
    ]
    (entry,) = staging.stage(
        files(spark, build_file_row("orders/a", workbook(sheet)))
    ).collect()
    assert read_staged_files(staging) == {
        "orders/a.csv": "id,,currency,\r\no1,note,USD,\r\no2,,,beyond\r\n"
    }
    assert (entry.column_count, entry.data_rows, entry.filled_cells) == (4, 2, 5)


def test_staging_tracks_workbook_mtime_instead_of_run_time(spark, staging):
    content = workbook([["id"]])
    staging.stage(
        files(
            spark,
            build_file_row("orders/a", content),
            build_file_row("orders/b", content),
        )
    )
    current_files = files(
        spark,
        build_file_row("orders/a", content),
        build_file_row("orders/b", content, 1),
        build_file_row("orders/c", content),
    )
    assert {row.file_stem for row in staging.outdated(current_files).collect()} == {
        "orders/b",
        "orders/c",
    }
    assert {row.file_stem for row in staging.missing(current_files).collect()} == {
        "orders/c"
    }


def test_ascii_only_jvm_does_not_silently_skip_non_ascii_filenames(
    spark, staging, monkeypatch
):
    monkeypatch.setattr(Folder, "needs_ascii_names", True)
    staging.stage(
        files(spark, build_file_row("orders/gare-été/😀", workbook([["id"]])))
    )
    assert all(name.isascii() for name in read_staged_files(staging))
    assert staging.files().first().file_stem == "orders/gare-été/😀"

    Path(staging.folder.mount_point, "orders", "déposé.csv").write_text("id")
    with pytest.raises(OSError, match="LC_ALL"):
        staging.files()
