"""Forecasts of each country's cases from their recent growth.

Each model is pooled across countries, since growth rates do not depend on a country's size. It is
trained on weeks before ``first_test_week`` and scores the rest, with actuals kept for comparison.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expm1,
    greatest,
    lit,
    log1p,
    zeroifnull,
)

from epiledger.functions.measures import clip, finite_or_null
from epiledger.functions.weeks import parse_week_label, value_at_week_offset
from epiledger.operators.regression import fit_least_squares
from epiledger.plans.inputs import CASES, by_week, filter_valid_counts
from epiledger.scratch import checkpoint_dataframe

# A weekly change beyond a factor of e^0.5 is usually a reporting backlog with no predictive value.
_MAX_GROWTH = 0.5


def forecast_cases(
    weekly: DataFrame, first_test_week: str, min_count: float = 50
) -> DataFrame:
    """Forecast each test week's cases with an autoregression on the previous four weeks."""
    lag_cols = ["back_1", "back_2", "back_3", "back_4"]
    growth_features = _build_growth_features(lag_cols)
    history_df = checkpoint_dataframe(
        _case_history(weekly, dict(zip(lag_cols, range(-1, -5, -1))))
        .dropna(subset=lag_cols)
        .filter(col("back_1") >= min_count)
        .withColumns(
            {**growth_features, "growth": _log_growth("weekly_count", "back_1")}
        )
    )
    is_test = col("week") >= parse_week_label(lit(first_test_week))
    fit = fit_least_squares(
        history_df.filter(~is_test), list(growth_features), "growth"
    )
    predicted = expm1(log1p("back_1") + fit.predict(list(growth_features)))
    return history_df.filter(is_test).select(
        "country",
        "year_week",
        col("back_1").alias("previous_count"),
        col("weekly_count").alias("actual_count"),
        greatest(finite_or_null(predicted), lit(0.0)).alias("predicted_count"),
    )


def surge_warnings(
    weekly: DataFrame,
    first_test_week: str,
    weeks_ahead: int = 2,
    surge_factor: float = 1.5,
    min_count: float = 50,
) -> DataFrame:
    """Return the predicted surge ``probability`` and the actual outcome for each test week."""
    offsets = {"back_1": -1, "back_2": -2, "back_3": -3, "back_4": -4}
    growth_features = _build_growth_features(["weekly_count", *offsets])
    count = col("weekly_count")
    history_df = checkpoint_dataframe(
        _case_history(weekly, {**offsets, "ahead": weeks_ahead})
        .dropna(subset=["back_1", "back_2", "ahead"])
        .filter(count >= min_count)
        .select(
            "country",
            "year_week",
            "week",
            count,
            (col("ahead") >= surge_factor * count).alias("surged"),
            array_to_vector(array(*growth_features.values())).alias("features"),
        )
    )
    cutoff = parse_week_label(lit(first_test_week))
    # To avoid leakage, a training row's label must also come from before the test period.
    train_df = history_df.filter(col("week") + weeks_ahead < cutoff)
    scored_df = _with_probability(history_df.filter(col("week") >= cutoff), train_df)
    return scored_df.select("country", "year_week", count, "surged", "probability")


def _case_history(weekly: DataFrame, offsets: dict[str, int]) -> DataFrame:
    window = by_week("country")
    return filter_valid_counts(weekly, CASES).withColumns(
        {
            name: value_at_week_offset("weekly_count", offset, window)
            for name, offset in offsets.items()
        }
    )


def _log_growth(current: str, previous: str) -> Column:
    """Return the clipped change in log count, or 0 if either count is missing."""
    return zeroifnull(clip(log1p(current) - log1p(previous), -_MAX_GROWTH, _MAX_GROWTH))


def _build_growth_features(cols_newest_first: list[str]) -> dict[str, Column]:
    pairs = zip(cols_newest_first, cols_newest_first[1:])
    return {
        f"growth_to_{current}": _log_growth(current, previous)
        for current, previous in pairs
    }


def _with_probability(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    labelled_df = train_df.select(
        "features", col("surged").cast("double").alias("label")
    )
    row_count, surge_count = labelled_df.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    if surge_count in (0, row_count):
        # With fewer than two classes to train on, fall back to a Laplace-smoothed base rate.
        return test_df.withColumn(
            "probability", lit((surge_count + 1) / (row_count + 2))
        )
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(labelled_df)
    return model.transform(test_df).withColumn(
        "probability", vector_to_array(col("probability"))[1]
    )
