"""Tests for full and daily loads: stored rows, quarantined rows and resuming a load.

All records, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import json
from datetime import date

import pytest
from hypothesis import strategies as st

from epiledger.operators.constraints import ConstraintError
from epiledger.plans.loads import history
from epiledger.schemas import WEEKLY
from tests.builders import (
    COUNTRY_HEADER,
    DAY_1,
    DAY_2,
    DAY_3,
    NAN,
    feed,
    make_feed_row,
    store,
    collect_sorted_rows,
)

RUN_DATE = date(2020, 9, 7)


def make_feed_json(*records: tuple) -> str:
    key = {"year_week": "2020-31", "indicator": "cases"}
    return json.dumps(
        [{"country": name, **key, "cumulative_count": n} for name, n in records]
    )


def make_country_csv(*records: tuple) -> str:
    lines = [
        f'{name},NORTH ,1000,5,"{density}"' + "," * 15 for name, density in records
    ]
    return "\n".join([COUNTRY_HEADER, *lines])


def weekly_rows(warehouse) -> list[tuple]:
    return collect_sorted_rows(
        warehouse.table(WEEKLY).read(), "country", "cumulative_count", "updated_at"
    )


RECORD_STRATEGY = st.tuples(
    st.sampled_from([DAY_1, DAY_2, DAY_3]),
    st.sampled_from(["Arvo", " Arvo", "Borda", "Corin", "", None]),
    st.sampled_from([1.0, 2.0, None, NAN]),
)


def test_archive_matches_feed_after_repeated_builds(spark, warehouse):
    rows = [
        make_feed_row(1, DAY_1, None, 1),
        make_feed_row(2, DAY_2, " Arvo", 2),
        make_feed_row(3, DAY_3, "", 3),
    ]
    snapshots_df = feed(spark, *rows, *rows)
    history.rebuild_archive(snapshots_df, warehouse)
    history.rebuild_archive(snapshots_df, warehouse)
    archive = history.create_archive_if_missing(
        feed(spark, make_feed_row(9, DAY_1, "Other", 9)), warehouse
    )
    assert collect_sorted_rows(archive.read()) == collect_sorted_rows(snapshots_df)
