"""Tests for column expressions, against Python's calendar and Unicode data where available."""

from __future__ import annotations

import itertools
import math
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from epiledger.functions import arrays, measures, parsing, text, weeks
from epiledger.operators.cleaning import standard_column_name
from tests.builders import NAN, NBSP, create_df


def apply_to_values(spark, function, inputs, sql_type="string") -> dict:
    df = create_df(spark, f"value {sql_type}", [(value,) for value in inputs])
    return dict(df.select("value", function("value")).collect())


def test_trim_strips_only_surrounding_unicode_whitespace(spark):
    zero_width_prefixed = "\N{ZERO WIDTH SPACE}Arvo"
    expected = {
        "\tNew Arvo  ": "New Arvo",
        f"{NBSP}Arvo\N{IDEOGRAPHIC SPACE}\r\n": "Arvo",
        zero_width_prefixed: zero_width_prefixed,
        " \t": "",
        None: None,
    }
    assert apply_to_values(spark, text.trim, expected) == expected


def test_whitespace_constant_matches_unicode_property(spark):
    characters = [chr(code) for code in range(0xD800)]
    df = create_df(spark, "value string", [(character,) for character in characters])
    matching_rows = df.filter(col("value").rlike(r"\p{IsWhite_Space}")).collect()
    assert sorted(row.value for row in matching_rows) == sorted(text.WHITE_SPACE)


def test_name_normalization_is_stable_and_consistent_for_values_and_headers(spark):
    expected = {
        "GDP ($ per capita)": "gdp__per_capita",
        "Pop. Density (per sq. mi.)": "pop_density_per_sq_mi",
        "Coastline (coast/area ratio)": "coastline_coastarea_ratio",
        " Literacy (%)* ": "literacy",
        "Área  Total": "área__total",
        "Area (km²)": "area_km²",
        "a\tb": "a\tb",
        "(%)": "",
    }
    expected |= {name: name for name in expected.values()}
    expected |= {"İl": "i\N{COMBINING DOT ABOVE}l", "i\N{COMBINING DOT ABOVE}l": "il"}
    assert apply_to_values(spark, text.standard_name, expected) == expected
    assert {header: standard_column_name(header) for header in expected} == expected


def test_fold_keeps_only_base_letters_and_digits(spark):
    expected = {
        "São Tiro & Pel": "saotiroandpel",
        "Sa\N{COMBINING TILDE}o": "sao",
        "St. Ørn-2": "størn2",
        "\N{LATIN SMALL LIGATURE FI}²": "\N{LATIN SMALL LIGATURE FI}",
        "(-)": "",
        None: "",
    }
    assert apply_to_values(spark, text.fold, expected) == expected


def test_parse_decimal_comma(spark):
    expected = {
        "48,0": 48.0,
        "-0,39": -0.39,
        "7": 7.0,
        " 48,5 ": 48.5,
        "1,234": 1.234,
        ",5": 0.5,
    }
    expected |= dict.fromkeys(
        ["1.234,5", "12 500,0", "unknown", "-", "", "1d", "0x1p3", None]
    )
    assert apply_to_values(spark, parsing.parse_decimal_comma, expected) == expected


def test_parse_integer_accepts_only_64_bit_integers(spark):
    expected = {
        " +7 ": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
        "1e3": None,
    }
    assert apply_to_values(spark, parsing.parse_integer, expected) == expected


def test_parse_date_accepts_only_valid_full_iso_dates(spark):
    expected = dict.fromkeys(
        ["2021-02-30", "14/03/2021", "2021-3-4", "2021", "2021-03-04T00"]
    )
    expected["2020-02-29"] = date(2020, 2, 29)
    assert apply_to_values(spark, parsing.parse_date, expected) == expected


def test_dates_map_to_iso_weeks(spark):
    days = [date(1965, 1, 1) + timedelta(offset) for offset in range(25_000)]
    expected = {day: day.strftime("%G-%V") for day in days} | {None: None}
    assert apply_to_values(spark, weeks.year_week, expected, "date") == expected
    assert weeks.date_to_week_label(date(2021, 1, 1)) == "2020-53"


def test_parse_week_label_accepts_only_valid_iso_weeks(spark):
    expected = dict.fromkeys(
        ["2021-7", "2021-W17", "2021-07 ", "2021-07\n", "", "x", None]
    )
    for year in range(1995, 2035):
        for week in range(56):
            try:
                expected[f"{year}-{week:02d}"] = date.fromisocalendar(year, week, 7)
            except ValueError:
                expected[f"{year}-{week:02d}"] = None
    assert (
        apply_to_values(
            spark, lambda c: weeks.week_end_date(weeks.parse_week_label(c)), expected
        )
        == expected
    )


def test_per_capita_is_null_for_zero_population(spark):
    rates = apply_to_values(
        spark,
        lambda population: measures.per_capita(lit(3), population),
        [2, 0],
        "bigint",
    )
    assert rates == {2: 150_000.0, 0: None}


def test_is_finite_excludes_nan_infinity_and_null(spark):
    df = create_df(
        spark, "value double", [(1.0,), (NAN,), (math.inf,), (-math.inf,), (None,)]
    )
    assert df.filter(measures.is_finite("value")).collect() == [(1.0,)]


def test_correlation_uses_complete_pairs_only(spark):
    df = create_df(
        spark, "x double, y double", [(1, 2), (2, 1), (4, 7), (None, 90), (50, None)]
    )
    expected = statistics.correlation([1, 2, 4], [2, 1, 7])
    assert df.agg(measures.pearson("x", "y")).first()[0] == pytest.approx(expected)


def test_correlation_with_constant_is_null_regardless_of_partitioning(spark):
    df = spark.range(100, numPartitions=7).withColumn("constant", lit(0.1))
    assert df.agg(measures.pearson("id", "constant")).first()[0] is None


def test_scan_returns_all_intermediate_states_for_any_array_length(spark):
    inputs = [list(range(length)) for length in [*range(1, 40), 100_000]]
    df = create_df(spark, "values array<bigint>", [(values,) for values in inputs])
    running_totals = arrays.scan(col("values"), lambda x: x, lambda acc, x: acc + x)
    actual = [row[0] for row in df.select(running_totals).collect()]
    assert actual == [list(itertools.accumulate(values)) for values in inputs]
