"""Test that replaying a stored feed in batches avoids sorts, whose memory grows with file size."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from epiledger.schemas import WEEKLY
from epiledger.streaming.job import StreamJob
from epiledger.streaming.replay import by_arrival, by_snapshot, replay
from tests.builders import DAY_1, DAY_3, feed, make_feed_row, collect_sorted_rows


@pytest.mark.parametrize("order", ["arrival", "snapshot"])
def test_replay_delivers_complete_batches_in_order_without_sorting(
    spark, warehouse, monkeypatch, order
):
    sort_flags = []
    batches = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        # A partitioned write implicitly sorts each task's rows by the partition columns.
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        sort_flags.append(
            "partitionBy" in options or "Sort" in plan or "Exchange" in plan
        )
        original_write(writer, path, **options)

    def make_job(stream):
        def process_batch(batch_df, _):
            batches.append(collect_sorted_rows(batch_df, "record_id"))

        return StreamJob(
            stream,
            process_batch,
            warehouse.progress_folder("ids"),
            warehouse.table(WEEKLY),
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    records = [(1, DAY_3), (2, DAY_1), (3, DAY_3), (2, DAY_1)]
    feed_df = feed(spark, *[make_feed_row(n, day, "Arvo", 1) for n, day in records])
    replay(
        feed_df, by_arrival(feed_df) if order == "arrival" else by_snapshot(), make_job
    )

    assert batches == [[(2,), (2,)], [(1,), (3,)]]
    assert sort_flags and not any(sort_flags)
