"""Regression models on countries' socioeconomic attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    exp,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from epiledger.functions.measures import (
    all_finite,
    clip,
    finite_or_null,
    positive_or_null,
)
from epiledger.operators.regression import (
    Moments,
    fit_least_squares,
    compute_moments_by_group,
    fit_from_moments,
    with_z_scores,
)
from epiledger.schemas import NUMERIC_ATTRIBUTES
from epiledger.scratch import checkpoint_dataframe

_COVERAGE_PREDICTORS = ("log_gdp", "log_density", "literacy", "birthrate")
_GDP_PREDICTORS = tuple(
    name for name in NUMERIC_ATTRIBUTES if name != "gdp__per_capita"
)

# Clip predictors to this many standard deviations to limit the impact of data entry errors.
_MAX_Z_SCORE = 4.0

# exp() of a number within this bound is positive and finite.
_MAX_LOG = 700.0


def predict_coverage(coverage_df: DataFrame) -> DataFrame:
    """Return actual coverage and its prediction from GDP, density, literacy and birthrate."""
    log_cols = {
        "log_gdp": log("gdp__per_capita"),
        "log_density": log("pop_density_per_sq_mi"),
    }
    features_df = checkpoint_dataframe(
        coverage_df.withColumns(log_cols)
        .select("country", "coverage_pct", *_COVERAGE_PREDICTORS)
        .filter(all_finite(_COVERAGE_PREDICTORS))
    )
    fit = fit_least_squares(features_df, _COVERAGE_PREDICTORS, "coverage_pct")
    return features_df.select(
        "country",
        "coverage_pct",
        fit.predict(_COVERAGE_PREDICTORS).alias("expected_pct"),
        lit(fit.r_squared).cast("double").alias("r_squared"),
    )


def impute_gdp(countries: DataFrame, folds: int = 5, ridge: float = 0.05) -> DataFrame:
    """Estimate each country's GDP per capita from its other attributes and impute missing values.

    Countries are hashed into folds by name, and each fold is predicted by a ridge regression of
    log GDP trained on the other folds. No estimate uses the country's own GDP, so comparing
    estimated and known values indicates the accuracy of the imputed ones.
    """
    # asinh compresses long tails like a log transform, but also accepts zero and negative values.
    features_df = checkpoint_dataframe(
        countries.select(
            "country",
            pmod(xxhash64("country"), lit(folds)).alias("fold"),
            positive_or_null(finite_or_null("gdp__per_capita")).alias("known_gdp"),
            *[finite_or_null(asinh(name)).alias(name) for name in _GDP_PREDICTORS],
        )
    )
    scaled_df = (
        with_z_scores(features_df, {name: name for name in _GDP_PREDICTORS})
        .withColumns(
            {name: clip(name, -_MAX_Z_SCORE, _MAX_Z_SCORE) for name in _GDP_PREDICTORS}
        )
        .fillna(0.0, list(_GDP_PREDICTORS))
        .withColumn("log_gdp", log("known_gdp"))
    )
    fold_moments = compute_moments_by_group(
        scaled_df.dropna(subset="log_gdp"), [*_GDP_PREDICTORS, "log_gdp"], col("fold")
    )
    estimates = [
        when(col("fold") == fold, _out_of_fold_mean_log_gdp(fold, fold_moments, ridge))
        for fold in range(folds)
    ]
    return (
        scaled_df.select(
            "country", "known_gdp", coalesce(*estimates).alias("estimated_gdp")
        )
        .withColumn("estimated_gdp", exp(clip("estimated_gdp", -_MAX_LOG, _MAX_LOG)))
        .withColumn("filled_gdp", coalesce("known_gdp", "estimated_gdp"))
    )


def _out_of_fold_mean_log_gdp(
    fold: int, fold_moments: dict[object, Moments], ridge: float
) -> Column:
    train_moments = [
        moments for fold_id, moments in fold_moments.items() if fold_id != fold
    ]
    if train_moments:
        return fit_from_moments(Moments.pooled(train_moments), ridge).predict(
            _GDP_PREDICTORS
        )
    if fold not in fold_moments:
        return lit(None).cast("double")
    # All known values are in this fold, so fall back to the leave-one-out mean.
    count = fold_moments[fold].count
    mean = float(fold_moments[fold].mean[-1])
    log_gdp = col("log_gdp")
    return when(log_gdp.isNull(), mean).otherwise(
        try_divide(count * mean - log_gdp, lit(count - 1))
    )
