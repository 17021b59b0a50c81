import csv
import io
import itertools

import pytest
from hypothesis import settings

from salesmill.filesystem import Folder
from salesmill.sinks import csv_export
from salesmill.sinks.csv_export import export_csv_file, export_csv_folder
from tests.support import create_df, nulls_first

EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    " a ",
    "NULL",
    "\\N",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    ",",
    "#x",
    "\n",
    "a\r\nb",
    "\r",
    "\x00",
]
EDGE_CASE_VALUES += ["\N{BYTE ORDER MARK}a", '"\x00"', "é😀", "x" * 40_000]


def test_export_rejects_row_that_serializes_to_blank_line(spark, tmp_path):
    with pytest.raises(ValueError, match="blank line"):
        export_csv_folder(
            create_df(spark, "only string", [["a"], [None]]), str(tmp_path)
        )


def test_export_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        export_csv_folder(spark.range(1), str(tmp_path))


def test_executor_concatenates_part_files_into_single_file(spark, tmp_path):
    part_sizes = {name: (tmp_path / name).write_text(name * 3) for name in "ba"}
    csv_export._concat_parts_by_upload(
        Folder(spark, str(tmp_path)), part_sizes, "joined"
    )
    assert (tmp_path / "joined").read_text() == "bbbaaa"


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("parallel_above", [0, 2**30])
def test_single_file_export_is_sorted_and_overwrites_existing_file(
    spark, tmp_path, monkeypatch, parallel_above
):
    monkeypatch.setattr(
        "salesmill.sinks.csv_export.PARALLEL_JOIN_BYTES", parallel_above
    )
    rows = [(key, 'say "a,b"\n') for key in [None, *map(str, range(200))]]
    folder = tmp_path / "old-town exports"
    export_csv_file(spark.range(9_000), str(folder), "orders.csv")
    export_csv_file(
        create_df(spark, "id string, note string", rows),
        str(folder),
        "orders.csv",
        sort_by=["id"],
    )

    assert [path.name for path in folder.iterdir()] == ["orders.csv"]
    lines = [
        f'{key or ""},"say ""a,b""\n"\n' for key, _ in sorted(rows, key=nulls_first)
    ]
    assert (folder / "orders.csv").read_text() == "id,note\n" + "".join(lines)


def test_export_fails_if_target_path_is_directory(spark, tmp_path):
    (tmp_path / "orders.csv").mkdir()
    with pytest.raises(OSError):
        export_csv_file(spark.range(1), str(tmp_path), "orders.csv")


def test_single_file_export_overwrites_on_non_local_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./exports", tmp_path.as_uri()
    )
    for num_rows in (3, 2):
        export_csv_file(
            spark.range(num_rows),
            "viewfs://remote/exports",
            "numbers.csv",
            sort_by=["id"],
        )
    assert (tmp_path / "numbers.csv").read_text() == "id\n0\n1\n"
