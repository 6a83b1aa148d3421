from __future__ import annotations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, repeat

from epiledger.llm.batches import MAX_SLICE_BYTES, slice_by_bytes, rebatch_by_group
from epiledger.llm.corpus import limit_batch_bytes


def test_slices_cover_all_rows_and_oversized_text_starts_new_slice():
    texts = pa.array([None, "a", "b" * 3 * MAX_SLICE_BYTES, "", "c" * MAX_SLICE_BYTES])
    assert list(slice_by_bytes(texts)) == [slice(0, 2), slice(2, 4), slice(4, 5)]
    assert list(slice_by_bytes(texts[:0])) == []


@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 7))
def test_rebatch_by_group_never_splits_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    keys_per_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert [key for batch_keys in keys_per_batch for key in batch_keys] == keys
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))


def test_limit_batch_bytes_caps_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    limit_batch_bytes(session)
    texts_df = session.range(300, numPartitions=1).select(repeat(lit("x"), 100_000))
    assert (
        max(
            size
            for (size,) in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
        )
        < 10**7
    )
