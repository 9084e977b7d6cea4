"""Fitted models: portfolios, factors, volatility, direction, clusters, sectors and anomalies.

Fitted parameters are small DataFrames, so they can be stored, inspected and versioned like any
other table.
"""
