"""Infer sectors from ticker returns.

After removing the market component, a ticker's residual returns mostly track its sector. Each
sector's signature is the mean of its members' residuals, and each ticker is assigned to the sector
with the most similar signature.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    avg,
    coalesce,
    col,
    explode,
    lit,
    sqrt,
    struct,
    try_divide,
)

from tickerloom.operators.ranking import number_rows
from tickerloom.operators.series import pack_series
from tickerloom.sources.scratch import materialize


def infer_sectors(
    returns: DataFrame,
    sectors: DataFrame,
    hold_out_every: int = 5,
    min_returns: int = 60,
) -> DataFrame:
    """Return a ``predicted_sector`` for unmapped, ambiguously mapped and holdout tickers.

    By default, every fifth ticker with an unambiguous sector is held out of training and returned
    with its ``known_sector``, so that accuracy can be measured on every run.
    """
    series = materialize(pack_series(returns, min_length=min_returns))
    unambiguous_sectors = (
        sectors.groupBy(col("ticker").alias("key"))
        .agg(F.min("sector").alias("sector"), F.max("sector").alias("other"))
        .filter(col("sector") == col("other"))
        .join(series, "key", "left_semi")
        .select("key", "sector")
    )
    labels = number_rows(unambiguous_sectors, ["key"])
    train_labels = labels.filter(col("rank_no") % hold_out_every != 0)
    series_to_score = series.join(train_labels, "key", "left_anti")

    similarity = F.sum(col("value") * col("signature"))
    predictions = (
        _normalize_returns(series_to_score)
        .join(
            materialize(_compute_sector_signatures(series.join(train_labels, "key"))),
            "day",
        )
        .groupBy("key", "sector")
        .agg(similarity.alias("likeness"))
        .groupBy("key")
        .agg(F.max(struct("likeness", "sector"))["sector"].alias("predicted"))
    )
    # Fall back to the most common sector when a ticker shares no dates with the training set.
    sector_counts = train_labels.groupBy("sector").count()
    most_common_sector = sector_counts.agg(
        F.max(struct("count", "sector"))["sector"]
    ).scalar()
    return (
        series_to_score.join(labels, "key", "left")
        .join(predictions, "key", "left")
        .select(
            col("key").alias("ticker"),
            col("sector").alias("known_sector"),
            coalesce("predicted", most_common_sector).alias("predicted_sector"),
        )
    )


def _normalize_returns(series: DataFrame) -> DataFrame:
    """Explode series into daily rows, L2-normalized so all tickers are weighted equally."""
    l2_norm = sqrt(aggregate("values", lit(0.0), lambda acc, x: acc + x * x))
    return (
        series.withColumn("length", l2_norm)
        .withColumn("point", explode(arrays_zip("days", "values")))
        .withColumns(
            {"day": col("point.days"), "value": try_divide("point.values", "length")}
        )
        .drop("days", "values", "point", "length")
    )


def _compute_sector_signatures(labelled_series: DataFrame) -> DataFrame:
    """Compute each sector's mean daily return, remove the market component and L2-normalize."""
    day_window = Window.partitionBy("day")
    sector_window = Window.partitionBy("sector")
    sector_return = col("move")
    market_return = col("market")
    residual = col("residual")
    beta = try_divide(
        F.sum(sector_return * market_return).over(sector_window),
        F.sum(market_return**2).over(sector_window),
    )
    l2_norm = sqrt(F.sum(residual**2).over(sector_window))
    return (
        _normalize_returns(labelled_series)
        .groupBy("sector", "day")
        .agg(avg("value").alias("move"))
        .withColumn("market", avg(sector_return).over(day_window))
        .withColumn(
            "residual", sector_return - coalesce(beta, lit(0.0)) * market_return
        )
        .select("sector", "day", try_divide(residual, l2_norm).alias("signature"))
    )
