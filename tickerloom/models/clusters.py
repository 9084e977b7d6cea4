"""Group tickers into four clusters by return and volatility using k-means."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
)

from tickerloom.analytics.risk import annual_measures
from tickerloom.functions.sketches import quantiles

NUM_CLUSTERS = 4
FEATURE_COLUMNS = ["annual_return", "annual_volatility"]
# The fit has converged once at most this fraction of tickers would be reassigned.
_CONVERGENCE_THRESHOLD = 0.01
# A feature with a standard deviation below this is constant up to rounding error.
_CONSTANT_FEATURE_TOLERANCE = 1e-12
_MODEL_SCHEMA = (
    "cluster_id int, ticker_count bigint, centre array<double>, mean array<double>, "
    "offset array<double>, scale array<double>"
)


def compute_risk_profiles(returns: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute annualized return and volatility per ticker with at least ``min_returns`` returns."""
    measures = returns.groupBy("ticker").agg(*annual_measures())
    return measures.filter(col("return_count") >= min_returns).select(
        "ticker", *FEATURE_COLUMNS
    )


def fit_clusters(profiles: DataFrame) -> DataFrame:
    """Fit k-means and return each cluster's size, ``centre``, ``mean`` and scaling parameters.

    Lloyd's algorithm starts from the four quadrants defined by the feature medians. Unlike random
    initialization, this is deterministic and never worse than the median split. Each ticker is
    assigned to the nearest centroid, which is approximately its cluster's mean.
    """
    offset, scale, medians = _compute_scaling_stats(profiles)
    features = _standardize_features(offset, scale)
    high_return, high_risk = (
        (col(name) > median).cast("int")
        for name, median in zip(FEATURE_COLUMNS, medians)
    )
    quadrant = high_return + 2 * high_risk

    clusters, centroids = (
        _summarize_clusters(profiles, features, quadrant, quadrant),
        {},
    )
    while clusters:
        means = _reseed_empty_clusters(
            profiles, features, {c.id: c.mean for c in clusters}
        )
        current_id = (
            _nearest_centroid(features, centroids)["id"] if centroids else quadrant
        )
        new_clusters = _summarize_clusters(
            profiles, features, _nearest_centroid(features, means)["id"], current_id
        )
        reassigned_fraction = sum(c.moved for c in new_clusters) / sum(
            c.size for c in new_clusters
        )
        if centroids and reassigned_fraction <= _CONVERGENCE_THRESHOLD:
            break
        clusters, centroids = new_clusters, means

    rows = [(c.id, c.size, centroids[c.id], c.mean, offset, scale) for c in clusters]
    return profiles.sparkSession.createDataFrame(rows, _MODEL_SCHEMA)


def assign_clusters(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` of the nearest fitted centroid to each profile."""
    clusters = model.collect()
    if not clusters:
        return profiles.withColumn("cluster_id", lit(None).cast("int"))
    features = _standardize_features(clusters[0].offset, clusters[0].scale)
    centroids = {cluster.cluster_id: cluster.centre for cluster in clusters}
    return profiles.withColumn(
        "cluster_id", _nearest_centroid(features, centroids)["id"]
    )


def _compute_scaling_stats(
    profiles: DataFrame,
) -> tuple[list[float], list[float], list[float]]:
    """Return each feature's mean, unit-variance scale factor and median."""
    means, stddevs, medians = profiles.agg(
        array(*[avg(name) for name in FEATURE_COLUMNS]),
        array(*[stddev_pop(name) for name in FEATURE_COLUMNS]),
        array(*[quantiles(name, 0.5) for name in FEATURE_COLUMNS]),
    ).first()
    return (
        means,
        [
            1 / std if std and std > _CONSTANT_FEATURE_TOLERANCE else 0.0
            for std in stddevs
        ],
        medians,
    )


def _standardize_features(offset: list[float], scale: list[float]) -> list[Column]:
    return [
        (col(name) - mean) * factor
        for name, mean, factor in zip(FEATURE_COLUMNS, offset, scale)
    ]


def _summarize_clusters(
    profiles: DataFrame, features: list[Column], new_id: Column, old_id: Column
) -> list[Row]:
    """Return the size, mean and number of reassigned tickers for each ``new_id`` cluster."""
    summary = profiles.groupBy(new_id.alias("id")).agg(
        count("*").alias("size"),
        array(*map(avg, features)).alias("mean"),
        count_if(new_id != old_id).alias("moved"),
    )
    return summary.collect()


def _reseed_empty_clusters(
    profiles: DataFrame, features: list[Column], centroids: dict[int, list[float]]
) -> dict[int, list[float]]:
    """Reseed each empty cluster at the ticker farthest from its nearest centroid."""
    for cluster_id in sorted(set(range(NUM_CLUSTERS)) - set(centroids)):
        candidate = struct(
            _nearest_centroid(features, centroids)["distance"], array(*features)
        )
        distance, position = profiles.agg(F.max(candidate)).first()[0]
        if distance > _CONSTANT_FEATURE_TOLERANCE:
            centroids = centroids | {cluster_id: position}
    return centroids


def _nearest_centroid(
    features: list[Column], centroids: dict[int, list[float]]
) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and ``id``."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum((feature - value) ** 2 for feature, value in zip(features, centroid))

    candidates = [
        struct(
            squared_distance(centroid).alias("distance"), lit(cluster_id).alias("id")
        )
        for cluster_id, centroid in centroids.items()
    ]
    return array_min(array(*candidates))
