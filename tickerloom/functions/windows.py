"""Window specifications for daily time series.

These expect DataFrames with one row per series and date. Window partition size is then bounded by
the number of dates, regardless of how many tickers or duplicate loads the raw data contains.
"""

from pyspark.sql import Window, WindowSpec


def series_window(key: str = "ticker", order: str = "trading_date") -> WindowSpec:
    """Return a date-ordered window per series. All frames on it share one shuffle and sort."""
    return Window.partitionBy(key).orderBy(order)


def cumulative_window(key: str = "ticker", order: str = "trading_date") -> WindowSpec:
    """Return a window from the first row of a series through the current row."""
    return series_window(key, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def earlier_bars() -> WindowSpec:
    """Return a window over all of a ticker's bars before the current one."""
    return series_window().rowsBetween(Window.unboundedPreceding, -1)


def preceding_dates_window(order: str = "trading_date") -> WindowSpec:
    """Return an unpartitioned window over all preceding rows. Expects one row per date."""
    return Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
