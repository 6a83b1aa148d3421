"""Checks on country names, the only join key shared by the three data sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, nullif, struct, when

from epiledger.functions.text import fold, trim
from epiledger.operators.components import group_by_shared_link
from epiledger.operators.near_matches import join_within_one_edit
from epiledger.operators.stacking import stack
from epiledger.plans.inputs import CASES, filter_populated_countries
from epiledger.scratch import checkpoint_dataframe


def find_unmatched_names(
    sheet: DataFrame, weekly: DataFrame, vaccinations: DataFrame
) -> DataFrame:
    """Return names that a join would drop because a dataset lacks them, with their row counts."""
    counts = _count_rows_by_name(
        sheet_rows=sheet.select(trim("country")),
        weekly_rows=weekly.select("country"),
        vaccination_rows=vaccinations.select("location"),
    )
    return counts.filter(least("sheet_rows", "weekly_rows", "vaccination_rows") == 0)


def suggest_name_matches(sheet: DataFrame, weekly: DataFrame) -> DataFrame:
    """Fuzzy-match unmatched names within one edit, ignoring case, accents and punctuation."""
    counts = _count_rows_by_name(
        sheet_rows=sheet.select(trim("country")), weekly_rows=weekly.select("country")
    )
    unmatched = counts.filter(least("sheet_rows", "weekly_rows") == 0)
    normalized = checkpoint_dataframe(
        unmatched.withColumn("folded", fold("country")).filter("folded != ''")
    )
    weekly_names = normalized.filter("weekly_rows > 0").withColumnRenamed(
        "country", "weekly_name"
    )
    sheet_names = normalized.filter("sheet_rows > 0").withColumnRenamed(
        "country", "sheet_name"
    )
    return join_within_one_edit(
        weekly_names.select("weekly_name", "folded"),
        sheet_names.select("sheet_name", "folded"),
        on="folded",
    )


def group_country_aliases(feed: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Assign each country name to a connected component of names linked by shared country codes."""
    name_code_pairs = feed.select("country", "country_code").union(
        vaccinations.select("location", "iso_code")
    )
    edges = (
        name_code_pairs.distinct()
        .select(
            trim("country").alias("member"),
            nullif(trim("country_code"), lit("")).alias("link"),
        )
        .filter(col("member") != "")
    )
    return group_by_shared_link(edges).toDF(
        "country", "group_name", "name_count", "code_count"
    )


def find_population_mismatches(
    countries: DataFrame, weekly: DataFrame, tolerance_pct: int = 10
) -> DataFrame:
    """Find countries whose latest feed population is not within tolerance of the country file's."""
    latest = F.max(struct("year_week", col("population").alias("feed_population")))
    feed_populations = (
        weekly.filter((col("indicator") == CASES) & col("population").isNotNull())
        .groupBy("country")
        .agg(latest.alias("latest"))
        .select("country", "latest.*")
    )
    sheet_populations = filter_populated_countries(countries).select(
        "country", col("population").alias("sheet_population")
    )
    # Cast to decimal to keep the comparison exact at the threshold and avoid overflow.
    expected = col("sheet_population").cast("decimal(20)")
    return (
        sheet_populations.join(feed_populations, "country")
        .filter(
            F.abs(col("feed_population") - expected) * 100 > expected * tolerance_pct
        )
        .select("country", "year_week", "sheet_population", "feed_population")
        .withColumn("ratio", col("feed_population") / col("sheet_population"))
    )


def _count_rows_by_name(**datasets: DataFrame) -> DataFrame:
    """Count the rows per non-empty name in each single-column dataset."""
    counts_by_dataset = {
        label: df.toDF("country").groupBy("country").count()
        for label, df in datasets.items()
    }
    count_exprs = [
        F.sum(when(col("dataset") == label, col("count")).otherwise(0)).alias(label)
        for label in datasets
    ]
    return (
        stack("dataset", counts_by_dataset)
        .filter(col("country") != "")
        .groupBy("country")
        .agg(*count_exprs)
    )
