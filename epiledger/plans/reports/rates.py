"""Country rankings by case rate. Every function reads the cases view.

Where a sort column is nullable, ``nulls`` controls whether nulls rank ``first``, the default for a
descending sort in many databases, or ``last``. With ``both``, a single pass produces both rankings,
identified by ``null_order``. Ties are broken by country name, ascending.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, struct, when

from epiledger.functions.columns import ColumnOrName
from epiledger.operators.latest import filter_to_max
from epiledger.operators.ranking import top_and_bottom_k, top_k_rows, top_k_per_group

RATE = "cases_per_100k"
GDP = "gdp__per_capita"

NullOrder = Literal["first", "last", "both"]


def get_rates_for_week(view: DataFrame, week: str) -> DataFrame:
    """Return each country's rate for ``week``, including null rates."""
    return view.filter(col("year_week") == week).select("country", RATE, "year_week")


def get_latest_week_rates(view: DataFrame) -> DataFrame:
    """Return the non-null rates for the view's latest week, with each country's GDP per capita."""
    # The latest week is selected before null rates are dropped, so the result may be empty.
    latest_week = filter_to_max(view.filter(col("year_week").isNotNull()), "year_week")
    return latest_week.filter(col(RATE).isNotNull()).select("country", RATE, GDP)


def get_highest_rates(
    view: DataFrame, week: str, k: int = 1, nulls: NullOrder = "first"
) -> DataFrame:
    """Return the ``k`` countries with the most cases per 100,000 in ``week``."""
    rates = _explode_null_orders(get_rates_for_week(view, week), nulls)
    return _top_k(rates, [*_desc_with_null_order(RATE), "country"], k, nulls)


def lowest_rates(view: DataFrame, week: str, k: int = 10) -> DataFrame:
    """Return the ``k`` countries with the fewest cases per 100,000 in ``week``, excluding nulls."""
    return top_k_rows(
        get_rates_for_week(view, week).filter(col(RATE).isNotNull()),
        [RATE, "country"],
        k,
    )


def top_rates_among_richest(
    view: DataFrame, num_richest: int = 20, k: int = 10, nulls: NullOrder = "first"
) -> DataFrame:
    """Return the ``k`` highest rates among the top ``num_richest`` countries by GDP per capita.

    Only non-null rates from the latest week are considered.
    """
    rates = _explode_null_orders(get_latest_week_rates(view), nulls)
    gdp_order = _desc_with_null_order(GDP)
    top_by_gdp = top_k_per_group(
        rates, ["null_order"], [*gdp_order, "country", desc(RATE)], num_richest
    )
    return _top_k(
        top_by_gdp.drop("position"), [desc(RATE), "country", *gdp_order], k, nulls
    )


def rank_by_gdp_then_rate(
    view: DataFrame, k: int = 20, nulls: NullOrder = "first"
) -> DataFrame:
    """Return the top ``k`` countries by GDP per capita, breaking ties by the higher rate.

    Only non-null rates from the latest week are considered.
    """
    rates = _explode_null_orders(get_latest_week_rates(view), nulls)
    return _top_k(rates, [*_desc_with_null_order(GDP), desc(RATE), "country"], k, nulls)


def rank_weekly_rates(view: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest and ``k`` lowest rates for each week."""
    ranked = top_and_bottom_k(
        view.select("year_week", "country", RATE), RATE, "country", k, ["year_week"]
    )
    return ranked.select("year_week", "side", "position", "country", RATE)


def get_latest_rate_per_country(view: DataFrame) -> DataFrame:
    """Return each country's latest record with a cumulative count, or nulls if it has none."""
    record = struct("year_week", "cumulative_count", RATE)
    latest = F.max(when(col("cumulative_count").isNotNull(), record))
    return (
        view.groupBy("country")
        .agg(latest.alias("latest"))
        .select("country", "latest.*")
    )


def _explode_null_orders(df: DataFrame, nulls: NullOrder) -> DataFrame:
    if nulls not in ("first", "last", "both"):
        raise ValueError(f"nulls must be 'first', 'last' or 'both', not {nulls!r}")
    null_orders = ["first", "last"] if nulls == "both" else [nulls]
    return df.withColumn("null_order", explode(lit(null_orders)))


def _desc_with_null_order(column: str) -> list[Column]:
    null_sort_key = col(column).isNull() != (col("null_order") == "first")
    return [null_sort_key, desc(column)]


def _top_k(
    df: DataFrame, order_by: list[ColumnOrName], k: int, nulls: NullOrder
) -> DataFrame:
    rank_columns = ["null_order", "position"] if nulls == "both" else ["position"]
    ranked = top_k_per_group(df, ["null_order"], order_by, k)
    return ranked.select(*rank_columns, *df.drop("null_order").columns)
