"""Ticker rankings and aggregations by sector, industry, momentum quintile and watchlist."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    max_by,
    row_number,
    trunc,
    try_divide,
    when,
)

from tickerloom.functions.prices import round_for_ranking, simple_return
from tickerloom.functions.windows import series_window
from tickerloom.operators.indicators import (
    SLOW_SESSIONS,
    cumulative_return,
    previous,
    filter_positive_prices,
)
from tickerloom.operators.ranking import number_rows
from tickerloom.operators.salting import salted_join
from tickerloom.operators.sectors import SECTOR_KEY, direction_counts, members
from tickerloom.schemas import BAR_KEY
from tickerloom.sources.scratch import materialize


def top_movers(returns: DataFrame, sectors: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` gainers and losers for each sector and date.

    Spark applies the rank limit in each task before the shuffle, so large sectors cause no skew.
    """
    daily_return = col("daily_return_pct")
    rank_window = Window.partitionBy(*SECTOR_KEY, "side").orderBy(
        desc("size"), "ticker"
    )
    return (
        returns.filter(daily_return != 0)
        .join(members(sectors), "ticker")
        .withColumns(
            {
                "side": when(daily_return > 0, "gainer").otherwise("loser"),
                "size": round_for_ranking(F.abs(daily_return)),
            }
        )
        .select(
            *SECTOR_KEY,
            "side",
            row_number().over(rank_window).alias("rank_no"),
            "ticker",
            daily_return,
        )
        .filter(col("rank_no") <= top_n)
    )


def industry_performance(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute the daily mean return and breadth at industry, sector and market level.

    Each ticker counts once per group. Its sector mapping rows are flagged with the rollup levels
    they contribute to, so returns are aggregated only once, by industry, and the sector and market
    totals are derived from those partial aggregates.
    """

    def is_first_in_partition(*partition_cols: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(*partition_cols).orderBy("sector", "industry")
            )
            == 1
        )

    memberships = (
        sectors.select("ticker", "sector", "industry")
        .dropna()
        .distinct()
        .withColumn("in_sector", is_first_in_partition("ticker", "sector"))
        .withColumn("in_market", is_first_in_partition("ticker"))
    )
    partial_aggs = (
        returns.join(memberships, "ticker")
        .groupBy("sector", "industry", "trading_date", "in_sector", "in_market")
        .agg(
            *direction_counts(),
            F.sum("daily_return_pct").alias("total"),
            count("daily_return_pct").alias("return_count"),
        )
    )
    rollup_levels = array(
        lit("industry"),
        when(col("in_sector"), "sector"),
        when(col("in_market"), "market"),
    )
    level = col("level")
    return (
        partial_aggs.withColumn("level", explode(array_compact(rollup_levels)))
        .groupBy(
            level,
            when(level != "market", col("sector")).alias("sector"),
            when(level == "industry", col("industry")).alias("industry"),
            "trading_date",
        )
        .agg(
            F.sum("ticker_count").alias("ticker_count"),
            try_divide(F.sum("total"), F.sum("return_count")).alias(
                "avg_daily_return_pct"
            ),
            F.sum("advancing_count").alias("advancing_count"),
            F.sum("declining_count").alias("declining_count"),
        )
    )


def sector_relative_strength(bars: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute each ticker's 30-session return, excess over the sector mean and sector rank by date.

    Ties share a rank. Ranking uses a range-partitioned sort, so it scales to any sector size.
    """
    trailing_returns = (
        filter_positive_prices(bars)
        .withColumn("earlier_close", previous("close_price", SLOW_SESSIONS))
        .withColumn(
            "return_30", simple_return(col("close_price"), col("earlier_close"))
        )
        .filter(isnotnull("earlier_close"))
        .join(members(sectors), "ticker")
        .select(
            "sector",
            *BAR_KEY,
            "return_30",
            round_for_ranking("return_30").alias("score"),
        )
    )
    numbered = number_rows(
        trailing_returns, [desc("score"), "ticker"], within=SECTOR_KEY
    )
    ranks = numbered.groupBy(*SECTOR_KEY, "score").agg(F.min("rank_no").alias("rank"))
    sector_means = numbered.groupBy(*SECTOR_KEY).agg(
        avg("return_30").alias("sector_mean")
    )
    # Materialize the aggregates so Spark can split join partitions skewed by large sectors or ties.
    ranked = numbered.join(materialize(ranks), [*SECTOR_KEY, "score"])
    ranked = ranked.join(materialize(sector_means), SECTOR_KEY)
    return ranked.select(
        "sector",
        *BAR_KEY,
        "return_30",
        (col("return_30") - col("sector_mean")).alias("excess_return"),
        col("rank").cast("bigint").alias("sector_rank"),
    )


def momentum_quintiles(bars: DataFrame) -> DataFrame:
    """Bucket tickers into quintiles by monthly adjusted return and average next-month returns."""
    month_window = series_window(order="month_start")

    def get_value_at_month_offset(offset: int, column: str) -> Column:
        """Return the ticker's value ``offset`` calendar months away, or null if it is missing."""
        offset_month = lead("month_start", offset).over(month_window)
        is_adjacent = offset_month == add_months("month_start", offset)
        return when(is_adjacent, lead(column, offset).over(month_window))

    price = col("price")
    monthly_returns = (
        filter_positive_prices(bars, "adjusted_close_price")
        .groupBy("ticker", trunc("trading_date", "month").alias("month_start"))
        .agg(max_by("adjusted_close_price", "trading_date").alias("price"))
        .select(
            "ticker",
            "month_start",
            simple_return(price, get_value_at_month_offset(-1, "price")).alias(
                "month_return"
            ),
            simple_return(get_value_at_month_offset(1, "price"), price).alias(
                "next_return"
            ),
        )
        .filter(isnotnull("month_return"))
    )
    ranked = number_rows(
        monthly_returns,
        [round_for_ranking("month_return"), "ticker"],
        within=["month_start"],
    )
    ticker_counts = ranked.groupBy("month_start").agg(count("*").alias("month_size"))
    quintile = expr("CAST(1 + 5 * (rank_no - 1) div month_size AS INT)")
    return (
        ranked.join(ticker_counts, "month_start")
        .groupBy("month_start", quintile.alias("quintile"))
        .agg(
            count("*").alias("ticker_count"),
            avg("month_return").alias("avg_return"),
            count("next_return").alias("next_count"),
            avg("next_return").alias("avg_next_return"),
        )
    )


def watchlist_performance(returns: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute an equal-weight daily index per watchlist, with its cumulative return in percent."""
    memberships = watchlists.select("list_name", "ticker").distinct()
    daily_returns = (
        salted_join(returns.select(*BAR_KEY, "daily_return_pct"), memberships, "ticker")
        .groupBy("list_name", "trading_date")
        .agg(
            count("*").alias("ticker_count"),
            avg("daily_return_pct").alias("avg_daily_return_pct"),
        )
    )
    return cumulative_return(daily_returns, "list_name", "avg_daily_return_pct")
