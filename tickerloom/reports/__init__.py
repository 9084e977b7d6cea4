"""Dashboard reports as DataFrames over the marts. Results are not collected to the driver."""
