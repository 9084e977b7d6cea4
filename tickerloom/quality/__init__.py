"""Data quality checks and audits for prices, loads and the sector map."""
