from collections import Counter

import pytest
from pyspark.sql.functions import lit

from salesmill.operators import merge
from tests.support import create_df, collect_row_counts

SCHEMA = "shop string, id int, name string, price int"
KEY = ["shop", "id"]


@pytest.fixture
def stored(spark):
    return create_df(
        spark,
        SCHEMA,
        [
            ("a", 1, "same", None),
            ("a", 2, "old", 5),
            ("b", 1, "gone", 1),
            ("b", 3, None, None),
        ],
    )


@pytest.fixture
def fresh(spark):
    return create_df(
        spark, SCHEMA, [("a", 1, "same", None), ("a", 2, None, 5), ("b", 2, None, None)]
    )


def test_change_set_distinguishes_all_null_row_from_missing_row(stored, fresh):
    assert collect_row_counts(merge.compute_change_set(stored, fresh, KEY)) == Counter(
        [
            ("a", 1, "same", None, "unchanged", ()),
            ("a", 2, None, 5, "update", ("name",)),
            ("b", 1, "gone", 1, "delete", ()),
            ("b", 2, None, None, "insert", ()),
            ("b", 3, None, None, "delete", ()),
        ]
    )


def test_change_set_handles_table_with_only_key_columns(stored, fresh):
    changes = merge.compute_change_set(stored.select(*KEY), fresh.select(*KEY), KEY)
    assert Counter(row.action for row in changes.collect()) == {
        "unchanged": 2,
        "delete": 2,
        "insert": 1,
    }


def test_upsert_overwrites_existing_value_with_null(stored, fresh):
    merged = {
        (row.shop, row.id): (row.name, row.action)
        for row in merge.upsert(stored, fresh, KEY).collect()
    }
    assert merged["a", 2] == (None, "overwritten")
    assert merged["b", 1] == ("gone", "kept")
    assert merged["b", 2] == (None, "inserted")


def test_composite_key_columns_must_match_in_same_row(stored, fresh):
    assert collect_row_counts(
        merge.stale_keys(stored, fresh.union(fresh), KEY)
    ) == Counter([("b", 1), ("b", 3)])
    assert collect_row_counts(
        merge.delete_missing(stored, fresh.union(fresh), KEY).select(*KEY)
    ) == Counter([("a", 1), ("a", 2)])


def test_empty_source_makes_all_keys_stale(stored):
    assert merge.stale_keys(stored, stored.limit(0), KEY).count() == 4
    assert merge.delete_missing(stored, stored.limit(0), KEY).isEmpty()


def test_last_per_key_keeps_entire_last_row(spark):
    df = create_df(
        spark, SCHEMA, [("a", 1, "z", None), ("a", 1, None, 9), ("a", 1, "y", 3)]
    )
    assert collect_row_counts(merge.last_per_key(df, KEY)) == Counter(
        [("a", 1, "z", None)]
    )
    assert collect_row_counts(merge.last_per_key(df, KEY, ["price"])) == Counter(
        [("a", 1, None, 9)]
    )


def test_history_opens_new_version_for_reinserted_key(stored, fresh):
    after_load_2 = merge.merge_history(merge.init_history(stored, 1), fresh, KEY, 2)
    assert collect_row_counts(
        merge.merge_history(after_load_2, fresh, KEY, 2)
    ) == collect_row_counts(after_load_2)

    after_load_3 = merge.merge_history(after_load_2, stored, KEY, 3)
    versions = after_load_3.filter("shop = 'b' AND id = 1").select(
        "from_load", "closed_by_load"
    )
    assert collect_row_counts(versions) == Counter([(1, 2), (3, None)])
    assert collect_row_counts(
        after_load_3.filter("closed_by_load IS NULL").select(*stored.columns)
    ) == collect_row_counts(stored)


def test_corrected_load_keeps_one_version_per_key_and_load(stored, fresh):
    corrected = fresh.withColumn("price", lit(99))
    history = merge.merge_history(
        merge.merge_history(merge.init_history(stored, 1), fresh, KEY, 2),
        corrected,
        KEY,
        2,
    )
    assert collect_row_counts(
        history.filter("from_load = 2").select(*fresh.columns)
    ) == collect_row_counts(corrected)
