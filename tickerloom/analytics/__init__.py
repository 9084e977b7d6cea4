"""Analytics on the current bars: price history, trends, risk, groups and correlation."""
