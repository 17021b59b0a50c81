from collections import Counter
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from salesmill import scratch
from salesmill.filesystem import Folder
from tests.support import get_final_plan, create_df, collect_row_counts


@pytest.fixture
def store(workspace):
    return workspace.tables


def test_multi_table_replace_is_atomic(spark, store):
    store.update(replace={"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception, match="stopped"):
        store.update(
            replace={
                "a": spark.range(5),
                "b": spark.range(1).selectExpr("bigint(raise_error('stopped')) id"),
            }
        )
    assert (store.read("a").count(), store.read("b").count()) == (1, 2)


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, store):
    snapshot = store.save("numbers", spark.range(3))
    store.save("numbers", snapshot.filter("id > 0"))
    store.update(append={"numbers": spark.range(7, 8)})
    assert sorted(row.id for row in store.read("numbers").collect()) == [1, 2, 7]
    assert snapshot.count() == 3
    (superseded_path,) = store.superseded()
    assert collect_row_counts(
        spark.read.parquet(superseded_path)
    ) == collect_row_counts(snapshot)


def test_partitions_from_separate_writes_form_one_table_with_partition_pruning(
    spark, store
):
    def build_monthly_df(label):
        return create_df(
            spark,
            "month date, label string",
            [(date(2023, 1, 1), label), (None, label)],
        )

    store.save("sales", build_monthly_df("old"), partition_by="month")
    store.commit(
        store.tables()["sales"].partitions(bool)
        + store.write("sales", build_monthly_df("new"), "month")
    )
    assert collect_row_counts(store.read("sales")) == Counter(
        [(date(2023, 1, 1), "old"), (date(2023, 1, 1), "new"), (None, "new")]
    )
    assert "PartitionFilters: [isnull(month" in get_final_plan(
        store.read("sales").filter("month IS NULL")
    )
    assert collect_row_counts(spark.read.parquet(*store.superseded())) == Counter(
        [("old",)]
    )


def test_small_appends_are_compacted_without_rewriting_large_ones(spark, store):
    for start, end in [(0, 1), (1, 50_000), (50_000, 50_001), (50_001, 50_002)]:
        store.update(append={"numbers": spark.range(start, end)})
    large_folder = store.tables()["numbers"].folders[1]
    store.merge_small_folders(small_bytes=20_000)
    assert store.tables()["numbers"].folders[:-1] == [large_folder]
    assert sorted(row.id for row in store.read("numbers").collect()) == list(
        range(50_002)
    )


def test_scratch_path_does_not_fall_back_to_local_disk_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", {}.get)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(spark, "work")

    monkeypatch.setattr(
        spark.conf, "get", {scratch.CHECKPOINT_SETTING: "hdfs://localhost/shared/"}.get
    )
    assert scratch.new_scratch_path(spark, "work").startswith(
        "hdfs://localhost/shared/work-"
    )


def test_require_shared_rejects_executor_local_folder_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    Folder(spark, str(tmp_path)).require_shared()
    assert not list(tmp_path.iterdir())

    monkeypatch.setattr(
        type(spark.range(0).write), "csv", lambda *_: "written elsewhere"
    )
    with pytest.raises(OSError, match="not shared"):
        Folder(spark, str(tmp_path)).require_shared()


def test_discarding_scratch_partition_leaves_other_partitions_readable(spark):
    table = scratch.ScratchTable(
        create_df(spark, "kind string, n int", [("a", 1), ("b", 2)]), split_by="kind"
    )
    files = [Path(urlparse(uri).path) for uri in sorted(table.rows.inputFiles())]
    table.discard("a")
    assert [path.exists() for path in files] == [False, True]
    assert table.part("b").first().n == 2
