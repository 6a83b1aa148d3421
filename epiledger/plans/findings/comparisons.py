"""Cross-country comparisons. Every function expects one row per country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    floor,
    lit,
    map_from_arrays,
    regr_count,
    struct,
    when,
)

from epiledger.functions.measures import pearson
from epiledger.operators.ranking import exact_medians, top_and_bottom_k, with_rank
from epiledger.plans.inputs import CASES, DEATHS, FULLY_VACCINATED
from epiledger.schemas import NUMERIC_ATTRIBUTES
from epiledger.scratch import checkpoint_dataframe

OUTCOMES = ("cases_per_100k", "fatality", "coverage_pct")


def compare_extremes(
    countries: DataFrame, rank_col: str, compare_col: str, k: int
) -> DataFrame:
    """Return the top and bottom ``k`` countries by ``rank_col``, along with ``compare_col``.

    The extremes alone are not representative, so each row also includes the number of
    ``countries`` with both measures and the ``correlation`` across all of them.
    """
    non_null = checkpoint_dataframe(
        countries.select("country", rank_col, compare_col).dropna()
    )
    overall_stats = struct(
        count("*").alias("countries"),
        pearson(rank_col, compare_col).alias("correlation"),
    )
    return (
        top_and_bottom_k(non_null, rank_col, "country", k)
        .withColumn("overall", non_null.agg(overall_stats).scalar())
        .select("side", "position", "country", rank_col, compare_col, "overall.*")
    )


def coverage_by_wealth(coverage: DataFrame, groups: int = 5) -> DataFrame:
    """Aggregate coverage by GDP per capita quantile. ``quantile`` 1 has the lowest GDP."""
    gdp = col("gdp__per_capita")
    population = col("population").cast("double")
    non_null = coverage.select("country", "population", gdp, "coverage_pct").dropna()
    ranked = with_rank(non_null, ["gdp__per_capita", "country"])
    total = ranked.agg(count("*")).scalar()
    return (
        ranked.withColumn(
            "quantile", floor(groups * (col("rank") - 1) / total).cast("int") + 1
        )
        .groupBy("quantile")
        .agg(
            count("*").alias("countries"),
            F.min(gdp).alias("min_gdp"),
            F.max(gdp).alias("max_gdp"),
            avg("coverage_pct").alias("mean_coverage_pct"),
            (F.sum(col("coverage_pct") * population) / F.sum(population)).alias(
                "weighted_coverage_pct"
            ),
        )
    )


def fatality_by_band(
    outcomes: DataFrame, low_pct: int = 30, high_pct: int = 80
) -> DataFrame:
    """Compute pooled and median case fatality rates for low, medium and high coverage bands."""
    band = (
        when(col("coverage_pct") < low_pct, f"under_{low_pct}")
        .when(col("coverage_pct") > high_pct, f"over_{high_pct}")
        .otherwise(f"{low_pct}_to_{high_pct}")
    )
    non_null = outcomes.dropna(subset=["coverage_pct", "fatality"])
    banded = checkpoint_dataframe(
        non_null.select(band.alias("band"), "country", CASES, DEATHS, "fatality")
    )
    totals = banded.groupBy("band").agg(
        count("*").alias("countries"),
        F.sum(CASES).alias("total_cases"),
        F.sum(DEATHS).alias("total_deaths"),
        (F.sum(DEATHS) / F.sum(CASES)).alias("pooled_fatality"),
    )
    medians = exact_medians(banded, "band", "fatality", tie_break="country")
    return totals.join(medians.withColumnRenamed("median", "median_fatality"), "band")


def compute_correlations(
    countries: DataFrame,
    attributes: Sequence[str] = NUMERIC_ATTRIBUTES,
    outcomes: Sequence[str] = OUTCOMES,
) -> DataFrame:
    """Correlate each attribute with each outcome, using countries where both are non-null."""

    def unpivot_columns(columns: Sequence[str]) -> Column:
        values = array(*[col(name).cast("double") for name in columns])
        return explode(map_from_arrays(lit(list(columns)), values))

    # An all-null row ensures every pair appears for empty input, without affecting the aggregates.
    null_row = countries.sparkSession.range(1, numPartitions=1).select()
    return (
        countries.unionByName(null_row, allowMissingColumns=True)
        .select(*outcomes, unpivot_columns(attributes).alias("attribute", "x"))
        .select("attribute", "x", unpivot_columns(outcomes).alias("outcome", "y"))
        .groupBy("attribute", "outcome")
        .agg(
            regr_count("x", "y").alias("countries"),
            pearson("x", "y").alias("correlation"),
        )
    )


def find_vulnerable_countries(
    outcomes: DataFrame, threshold_pct: float = 30
) -> DataFrame:
    """Return countries with low coverage and a case fatality rate above the global rate."""
    output_cols = ["country", "region", "coverage_pct", "fatality"]
    unprotected = (col("population") - col(FULLY_VACCINATED)).alias(
        "unprotected_people"
    )
    with_fatality = checkpoint_dataframe(
        outcomes.filter(col("fatality").isNotNull()).select(
            *output_cols, CASES, DEATHS, unprotected
        )
    )
    return (
        with_fatality.withColumn(
            "world_fatality", with_fatality.agg(F.sum(DEATHS) / F.sum(CASES)).scalar()
        )
        .filter(
            (col("fatality") > col("world_fatality"))
            & (col("coverage_pct") < threshold_pct)
        )
        .select(*output_cols, "world_fatality", "unprotected_people")
    )
