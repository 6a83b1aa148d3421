"""Nearest-neighbour search and clustering of countries."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, log

from epiledger.functions.measures import all_finite
from epiledger.operators.neighbours import find_nearest_neighbours
from epiledger.operators.regression import with_z_scores
from epiledger.scratch import checkpoint_dataframe

_PEER_FEATURES = (
    "log_gdp",
    "literacy",
    "phones_per_1000",
    "birthrate",
    "infant_mortality_per_1000_births",
)
_CLUSTER_FEATURES = ("coverage_pct", "log_gdp", "log_case_rate")


def find_nearest_peers(countries: DataFrame, k: int = 5) -> DataFrame:
    """Find each country's ``k`` nearest peers by standardized GDP, literacy, phones and health."""
    features_df = checkpoint_dataframe(
        countries.withColumn("log_gdp", log("gdp__per_capita"))
        .select("country", *_PEER_FEATURES)
        .filter(all_finite(_PEER_FEATURES))
    )
    scaled_df = with_z_scores(features_df, {name: name for name in _PEER_FEATURES})
    peers_df = find_nearest_neighbours(scaled_df, "country", _PEER_FEATURES, k)
    return peers_df.withColumnRenamed("neighbour", "peer")


def clusters(outcomes_df: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Cluster countries with k-means on standardized coverage, log GDP and log case rate."""
    log_cols = {
        "log_gdp": log("gdp__per_capita"),
        "log_case_rate": log("cases_per_100k"),
    }
    features_df = checkpoint_dataframe(
        outcomes_df.withColumns(log_cols)
        .select("country", *_CLUSTER_FEATURES)
        .filter(all_finite(_CLUSTER_FEATURES))
    )
    if features_df.isEmpty():
        return features_df.withColumn("cluster", lit(0))
    z_score_cols = {f"z_{name}": name for name in _CLUSTER_FEATURES}
    scaled_df = with_z_scores(features_df, z_score_cols).withColumn(
        "features", array_to_vector(array(*z_score_cols))
    )
    # The default block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=k, seed=seed, maxIter=100, tol=0.01, solver="row", predictionCol="cluster"
    )
    return (
        k_means.fit(scaled_df)
        .transform(scaled_df)
        .select(*features_df.columns, "cluster")
    )
