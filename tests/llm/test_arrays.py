import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmill.llm.arrays import TokenizedBatch, bounded_slices
from salesmill.llm.bundles import RecordType
from salesmill.llm.corpus import labelled_sample
from tests.llm.corpora import documents, tokenize_lowercase, tokenize
from tests.support import create_df


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text("aAé\x00 \n", max_size=30), min_size=1, max_size=6))
def test_tokenized_batch_splits_words_and_hashes_lowercase_bytes(texts):
    batch = TokenizedBatch(pa.array(["skipped", *texts])[1:])
    assert batch.strings().to_pylist() == [
        word for text in texts for word in tokenize(text)
    ]
    assert batch.counts.tolist() == [len(tokenize(text)) for text in texts]
    lowercase_words = [word for text in texts for word in tokenize_lowercase(text)]
    assert (
        len(set(zip(lowercase_words, batch.hashes())))
        == len(set(lowercase_words))
        == len(set(batch.hashes()))
    )


def test_slices_respect_size_limit_unless_single_text_exceeds_it():
    texts = pa.array(["aa", "", "bb", "c" * 9, "d"])
    assert list(bounded_slices(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_small_and_large_bundles_round_trip_in_sender_order():
    record_type = RecordType("points", {"key": "u8", "value": "f4"})
    records = record_type.records(100, key=np.arange(100), value=0.5)
    table = pa.Table.from_batches(
        [
            record_type.bundle(records[3:], 7, sender=2),
            record_type.bundle(records[:3], 7, sender=1),
        ]
    )
    assert record_type.read(table).tolist() == records.tolist()
    assert record_type.senders(table).tolist() == [1] * 3 + [2] * 97


def test_labelled_sample_caps_rows_per_class_and_ignores_nulls_and_duplicates(spark):
    docs = documents(spark, map(str, range(500)))
    labels_df = create_df(
        spark,
        "doc_id long, label int",
        [(n, int(n < 5)) for n in range(405)] + [(None, 1), (499, None)],
    )
    sample_df = labelled_sample(docs.union(docs), labels_df, rows_per_class=20)
    assert sorted(sample_df.groupBy("label", "weight").count().collect()) == [
        (0, 20.0, 20),
        (1, 1.0, 5),
    ]
