"""Score each bar for anomalies against a per-ticker baseline.

A fixed threshold such as 50 percent misses a 15 percent bad tick in a utility and flags a real move
in a speculative stock. Instead, each ticker's baseline is the median and spread of a few measures.
Both are estimated from quantiles, so they are robust to errors in the historical data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    last,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
)

from tickerloom.analytics.history import corporate_actions
from tickerloom.functions.prices import log_return
from tickerloom.functions.sketches import quantiles
from tickerloom.functions.windows import earlier_bars
from tickerloom.schemas import BAR_KEY

# Minimum spread per measure, so that small moves are not flagged when the history is flat.
MEASURES = {
    "close_move": 0.002,
    "opening_gap": 0.002,
    "day_move": 0.002,
    "day_range": 0.002,
    "adjustment_change": 0.005,
    "volume_level": 0.1,
}
MIN_BARS = 30
ALERT_THRESHOLD = 8.0
# Score for a bar that is invalid regardless of history, such as one with a negative price.
INVALID_BAR_SCORE = 1000.0
# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563


def compute_bar_measures(bars: DataFrame) -> DataFrame:
    """Compute the scale-free :data:`MEASURES` for each bar and flag invalid OHLCV values.

    Splits confirmed by the adjusted close are not errors, so the measures are split-adjusted.
    """
    splits = corporate_actions(bars).filter(col("action") == "split")
    ratios = splits.select(
        "ticker", col("ex_date").alias("trading_date"), "split_ratio"
    )
    log_split_ratio = coalesce(log("split_ratio"), lit(0.0))
    open_, high, low, close = (
        col(f"{name}_price") for name in ("open", "high", "low", "close")
    )
    adjustment = log_return(col("adjusted_close_price"), close)

    def previous_non_null(value: Column) -> Column:
        return last(value, ignorenulls=True).over(earlier_bars())

    is_invalid = (
        (least(open_, high, low, close) <= 0)
        | (least(open_, high, close) < low)
        | (greatest(open_, low, close) > high)
        | (col("volume") < 0)
    )
    return (
        bars.join(ratios, BAR_KEY, "left")
        .withColumns(
            {
                "prev_close": previous_non_null(when(close > 0, close)),
                "prev_adjustment": previous_non_null(adjustment),
            }
        )
        .select(
            *BAR_KEY,
            is_invalid.eqNullSafe(True).alias("is_impossible"),
            (log_return(close, col("prev_close")) + log_split_ratio).alias(
                "close_move"
            ),
            (log_return(open_, col("prev_close")) + log_split_ratio).alias(
                "opening_gap"
            ),
            log_return(close, open_).alias("day_move"),
            log_return(high, low).alias("day_range"),
            (adjustment - col("prev_adjustment") - log_split_ratio).alias(
                "adjustment_change"
            ),
            log1p("volume").alias("volume_level"),
        )
    )


def fit_anomaly_baseline(measures: DataFrame, min_bars: int = MIN_BARS) -> DataFrame:
    """Fit each measure's ``centre`` and ``spread`` per ticker with at least ``min_bars`` bars."""

    def estimate_baseline(name: str) -> Column:
        deciles = quantiles(name, [0.1, 0.5, 0.9])
        spread = greatest(
            (deciles[2] - deciles[0]) / _NORMAL_INTERDECILE_RANGE, lit(MEASURES[name])
        )
        return struct(deciles[1].alias("centre"), spread.alias("spread")).alias(name)

    bar_count = count("*").alias("bar_count")
    baselines = measures.groupBy("ticker").agg(
        bar_count, *map(estimate_baseline, MEASURES)
    )
    return baselines.filter(col("bar_count") >= min_bars)


def score_bars(
    measures: DataFrame, model: DataFrame, alert_threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Score each bar by its largest absolute robust z-score and report the measure responsible.

    Tickers missing from the model have their price measures scored against the median baseline
    across all tickers.
    """
    fallback_baselines = {
        name: struct(
            *[
                quantiles(f"{name}.{stat}", 0.5).alias(stat)
                for stat in ("centre", "spread")
            ]
        ).alias(name)
        for name in MEASURES
        if name != "volume_level"
    }

    def score_measure(name: str) -> Column:
        baseline = (
            coalesce(name, f"typical.{name}")
            if name in fallback_baselines
            else col(name)
        )
        score = F.abs(col(f"bar.{name}") - baseline["centre"]) / baseline["spread"]
        return struct(score.alias("score"), lit(name).alias("reason"))

    invalid_score = struct(
        when(col("bar.is_impossible"), INVALID_BAR_SCORE).alias("score"),
        lit("impossible_bar").alias("reason"),
    )
    score = coalesce("worst.score", lit(0.0))
    return (
        measures.select(*BAR_KEY, struct("is_impossible", *MEASURES).alias("bar"))
        .join(model, "ticker", "left")
        .withColumn("typical", model.agg(struct(*fallback_baselines.values())).scalar())
        .withColumn("worst", greatest(invalid_score, *map(score_measure, MEASURES)))
        .select(
            *BAR_KEY,
            score.alias("anomaly_score"),
            when(score > 0, col("worst.reason")).alias("reason"),
            (score > alert_threshold).alias("is_anomaly"),
        )
    )
