"""Test the DataFrame operators, mostly against brute-force Python implementations."""

from __future__ import annotations

import itertools
import math
import statistics
import time
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    desc,
    floor,
    randn,
    sin,
    spark_partition_id,
    when,
)

from epiledger.operators import (
    changes,
    cleaning,
    constraints,
    latest,
    ranking,
    regression,
)
from epiledger.operators.components import connected_components, group_by_shared_link
from epiledger.operators.fixed_effects import fit_two_way_fixed_effects
from epiledger.operators.near_matches import join_within_one_edit
from epiledger.operators.neighbours import find_nearest_neighbours
from epiledger.operators.skew import salted_join
from tests.builders import create_df, collect_sorted_rows


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_column_names_with_dots_are_standardized(spark):
    df = spark.range(1).toDF("Area (sq. mi.)")
    assert cleaning.standardize_names(df).columns == ["area_sq_mi"]


@pytest.mark.parametrize("headers", [("Other", "Other (%)"), ("Country", "(%)")])
def test_colliding_or_empty_column_names_are_rejected(spark, headers):
    with pytest.raises(ValueError, match="empty or colliding"):
        cleaning.standardize_names(create_df(spark, "a int, b int", []).toDF(*headers))


def test_with_updated_at_overwrites_and_defaults_to_today(spark):
    df = create_df(spark, "updated_at date", [(date(2020, 1, 1),)])
    assert cleaning.with_updated_at(df, date(2023, 1, 2)).collect() == [
        (date(2023, 1, 2),)
    ]
    assert abs((cleaning.with_updated_at(df).first()[0] - date.today()).days) <= 1


def test_key_violations_are_reported_and_fail_validation(spark):
    df = create_df(
        spark, "a string, b int", [("x", 1), ("x", 1), ("x", 2), ("", 1), (None, 1)]
    )
    assert collect_sorted_rows(constraints.find_key_violations(df, ["a", "b"])) == [
        (None, 1, 1, "not_null"),
        ("", 1, 1, "not_null"),
        ("x", 1, 2, "unique"),
    ]
    with pytest.raises(
        constraints.ConstraintError, match="2 incomplete and 1 repeated"
    ):
        constraints.require_valid_key(df, ["a", "b"])
    constraints.require_valid_key(df.filter("b = 2"), ["a", "b"])


def test_find_changes_detects_value_moved_between_columns(spark):
    schema = "k int, a string, b string"
    stored = create_df(
        spark, schema, [(1, "x", None), (2, None, None), (3, None, None)]
    )
    incoming = create_df(
        spark, schema, [(1, None, "x"), (2, None, None), (3, "", None), (4,)]
    )
    result = changes.find_changes(incoming, stored, ["k"], ["a", "b"])
    assert collect_sorted_rows(result, "k", "change_type", "changed_columns") == [
        (1, "update", "a,b"),
        (3, "update", "a"),
        (4, "insert", None),
    ]


def test_asof_join_matches_latest_row_at_or_before_timestamp(spark):
    rng = Random(0)
    left = [(rng.choice(["a", "b", "c", None]), rng.randrange(30)) for _ in range(80)]
    left.append(("a", None))
    right = {(rng.choice(["a", "b", None]), rng.randrange(30)): n for n in range(20)}

    def find_match(key, as_of):
        times = [
            t for k, t in right if key and k == key and as_of is not None and t <= as_of
        ]
        return (max(times), right[key, max(times)]) if times else (None, None)

    joined = latest.asof_join(
        create_df(spark, "k string, t int", left),
        create_df(
            spark, "k string, since int, v int", [(*key, v) for key, v in right.items()]
        ),
        "k",
        col("t"),
        "since",
    )
    expected = create_df(
        spark, joined.schema, [(*row, *find_match(*row)) for row in left]
    )
    assert collect_sorted_rows(joined) == collect_sorted_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_distributes_duplicate_rows_and_matches_unsalted_join(
    spark, many_partitions, how
):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    left = spark.range(30_000, numPartitions=16).select(key.alias("k"))
    right = create_df(
        spark, "k bigint, v int", [(7, 1), (7, 2), (4, 3), (None, 4)]
    ).hint("merge")

    joined = salted_join(left, right, ["k"], how)

    assert collect_sorted_rows(joined) == collect_sorted_rows(
        left.join(right, "k", how)
    )
    hot_key_partitions = (
        joined.select("k", spark_partition_id()).distinct().filter("k = 7")
    )
    assert hot_key_partitions.count() >= 4


def test_top_k_ranks_all_rows_when_k_exceeds_row_count(spark, many_partitions):
    df = spark.range(6, numPartitions=3)
    assert collect_sorted_rows(ranking.top_k_rows(df, [desc("id")], 10)) == [
        (n + 1, 5 - n) for n in range(6)
    ]


def test_running_totals_across_partitions_with_skewed_sort_key(spark, many_partitions):
    rng = Random(1)
    rows = sorted((rng.choice([5, 5, rng.randrange(10)]), n, n % 7) for n in range(900))
    df = create_df(spark, "value int, id int, amount int", rng.sample(rows, len(rows)))
    totals = ranking.with_running_totals(df, ["value", "id"], {"total": col("amount")})
    expected = itertools.accumulate(amount for _, _, amount in rows)
    assert collect_sorted_rows(totals) == [
        (*row, total) for row, total in zip(rows, expected)
    ]


def test_medians_are_exact(spark, many_partitions):
    rng = Random(2)
    sizes = {"one": 1, "two": 2, "odd": 301, "even": 600, None: 4}
    values = {
        group: [float(rng.randrange(99)) for _ in range(n)]
        for group, n in sizes.items()
    }
    rows = [
        (group, value, n)
        for group in sizes
        for n, value in enumerate([*values[group], None])
    ]
    medians = ranking.exact_medians(
        create_df(spark, "g string, v double, n int", rows), "g", "v", "n"
    )
    assert dict(medians.collect()) == {
        group: statistics.median(values[group]) for group in sizes
    }


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, leaf) for leaf in range(1000, 1300)],
        (7000, 7000),
    ]
    roots = dict(
        connected_components(create_df(spark, "a int, b int", edges)).collect()
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1300), 5000], 1000
    )


def test_member_and_link_with_same_value_are_distinct_nodes(spark):
    links = [
        ("A", "x"),
        ("B", "x"),
        ("B", "y"),
        ("C", "y"),
        ("x", None),
        ("D", None),
        ("E", "A"),
    ]
    groups = group_by_shared_link(
        create_df(spark, "member string, link string", links * 2)
    )
    assert collect_sorted_rows(groups) == [
        ("A", "A", 3, 2),
        ("B", "A", 3, 2),
        ("C", "A", 3, 2),
        ("D", "D", 1, 0),
        ("E", "E", 1, 1),
        ("x", "x", 1, 0),
    ]


def edit_distance(first: str, second: str) -> int:
    if not first or not second:
        return len(first) + len(second)
    return min(
        edit_distance(first[1:], second) + 1,
        edit_distance(first, second[1:]) + 1,
        edit_distance(first[1:], second[1:]) + (first[0] != second[0]),
    )


def test_fuzzy_join_matches_brute_force(spark):
    words = [
        "".join(word) for n in range(4) for word in itertools.product("aø報", repeat=n)
    ]
    left = create_df(spark, "l string, text string", zip(words, words))
    right = create_df(spark, "r string, text string", zip(words, words))
    pairs = [(a, b, edit_distance(a, b)) for a in words for b in words]
    assert collect_sorted_rows(join_within_one_edit(left, right, "text")) == sorted(
        p for p in pairs if p[2] <= 1
    )


def test_fuzzy_join_matches_long_strings_without_truncation_in_linear_time(spark):
    text = "".join(Random(7).choices("aø報", k=200_000))
    edits = {"same": text, "last": text[:-1] + "x", "gap": text[1:], "two": f"x{text}x"}
    left = create_df(spark, "text string", [(text,)])
    right = create_df(spark, "edit string, text string", edits.items())
    start_time = time.monotonic()
    assert collect_sorted_rows(join_within_one_edit(left, right, "text")) == [
        ("gap", 1),
        ("last", 1),
        ("same", 0),
    ]
    assert time.monotonic() - start_time < 60


def generate_point_cloud(kind: str) -> np.ndarray:
    rng = np.random.default_rng(4)
    points = rng.normal(size=(600, 3))
    if kind == "copies":
        points[:200] = points[0]
    elif kind == "clumped":
        points[:200] *= 1e-7
        points[200] = 1e4
    elif kind == "lattice":
        points = points.round()
    return points[: {"three": 3, "one": 1}.get(kind)]


@pytest.mark.parametrize(
    "kind", ["spread", "copies", "clumped", "lattice", "three", "one"]
)
def test_nearest_neighbours_match_brute_force(spark, many_partitions, kind):
    points = dict(enumerate(generate_point_cloud(kind).tolist()))

    def distance(a, b):
        return math.sqrt(sum((x - y) * (x - y) for x, y in zip(points[a], points[b])))

    expected = [
        (point_id, rank, other_id)
        for point_id in points
        for rank, (_, other_id) in enumerate(
            sorted(
                (distance(point_id, other_id), other_id)
                for other_id in points
                if other_id != point_id
            )[:4],
            start=1,
        )
    ]
    rows = [(name, *point) for name, point in points.items()]
    result = find_nearest_neighbours(
        create_df(spark, "name int, x double, y double, z double", rows),
        "name",
        ["x", "y", "z"],
        4,
    )
    assert collect_sorted_rows(result, "name", "position", "neighbour") == expected


def test_outlier_does_not_skew_nearest_neighbour_join_keys(spark, monkeypatch):
    df_class = type(spark.range(1))
    max_key_counts = []
    original_join = df_class.join

    def spy_join(left, right, on, how):
        if "level" in on:
            max_key_counts.append(
                left.groupBy(*on).count().agg(F.max("count")).first()[0]
            )
        return original_join(left, right, on, how)

    monkeypatch.setattr(df_class, "join", spy_join)
    x = when(col("id") == 0, 1e9).otherwise(randn(1))
    points = spark.range(20_000).withColumns({"x": x, "y": randn(2), "z": randn(3)})
    assert find_nearest_neighbours(points, "id", ["x", "y", "z"], 5).count() == 100_000
    assert 0 < max(max_key_counts) <= 0.04 * 20_000


def test_least_squares_with_collinear_and_constant_predictors(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(1000, 1, 200)
    b = rng.normal(size=200)
    predictors = np.column_stack([a, b, a - 2 * b, np.full(200, 0.1)])
    y = 3 * a - b + rng.normal(size=200)
    df = create_df(
        spark, "a double, b double, c double, d double, y double", zip(*predictors.T, y)
    )

    fit = regression.fit_least_squares(df, ["a", "b", "c", "d"], "y")

    design = np.column_stack([np.ones(200), a, b])
    expected = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert fit.intercept + predictors @ fit.weights == pytest.approx(expected, abs=1e-7)
    assert fit.r_squared == pytest.approx(1 - np.var(y - expected) / np.var(y))


PANEL_SCHEMA = "unit int, period int, x double, y double"


def test_fixed_effects_match_dummy_variable_regression(spark, many_partitions):
    rng = np.random.default_rng(6)
    # Unbalanced panel: two groups of units with disjoint periods, plus a singleton unit.
    cells = [
        (u, p + 20 * (u % 2))
        for u in range(30)
        for p in range(12)
        if rng.random() < 0.6
    ]
    unit, period = np.array([*cells, (99, 77)]).T
    x = rng.normal(size=len(unit)) + unit / 9 + period / 5
    y = -1.5 * x + np.sin(unit) + np.cos(period) + rng.normal(size=len(unit))

    df = create_df(spark, PANEL_SCHEMA, zip(unit.tolist(), period.tolist(), x, y))
    fit = fit_two_way_fixed_effects(df, "unit", "period", "x", "y")

    dummies = np.hstack(
        [unit[:, None] == np.unique(unit), period[:, None] == np.unique(period)]
    )
    design = np.column_stack([x, dummies])
    estimator = np.linalg.pinv(design)
    scores = np.bincount(unit, estimator[0] * (y - design @ estimator @ y))
    assert (fit.observations, fit.units, fit.periods) == (len(unit), 31, 25)
    assert fit.slope == pytest.approx(estimator[0] @ y, rel=1e-9)
    assert fit.standard_error == pytest.approx(
        math.sqrt(scores @ scores * 31 / 30), rel=1e-7
    )


def test_slope_is_none_when_fixed_effects_absorb_x(spark):
    rows = [
        (u, p, u / 7 + p / 3, float(u * p))
        for u in range(6)
        for p in range(5)
        if u != p
    ]
    assert (
        fit_two_way_fixed_effects(
            create_df(spark, PANEL_SCHEMA, rows), "unit", "period", "x", "y"
        ).slope
        is None
    )


def test_long_series_of_singleton_periods_does_not_change_slope(spark):
    balanced_rows = [
        (u, p, u * p, 2 * u * p + u - p) for u in range(3) for p in range(3)
    ]
    singleton_rows = [(0, p, p % 7, p % 5) for p in range(3, 20_000)]
    fit = fit_two_way_fixed_effects(
        create_df(spark, PANEL_SCHEMA, balanced_rows + singleton_rows),
        "unit",
        "period",
        "x",
        "y",
    )
    assert (fit.observations, fit.periods, fit.slope) == (
        20_006,
        20_000,
        pytest.approx(2),
    )
    fit = fit_two_way_fixed_effects(
        create_df(spark, PANEL_SCHEMA, singleton_rows), "unit", "period", "x", "y"
    )
    assert (fit.units, fit.slope) == (1, None)


def test_fixed_effects_recover_known_slope_with_many_shared_periods(spark):
    unit = (col("id") % 4).alias("unit")
    period = floor(col("id") / 4).alias("period")
    df = (
        spark.range(24_000)
        .filter("id % 11 != 0")
        .select(unit, period, sin("id").alias("x"))
    )
    panel_df = df.withColumn("y", -0.7 * col("x") + col("unit") + cos("period"))
    fit = fit_two_way_fixed_effects(panel_df, "unit", "period", "x", "y")
    assert (fit.periods, fit.slope) == (6000, pytest.approx(-0.7, rel=1e-9))
