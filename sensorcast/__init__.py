"""sensorcast: sensor time series cleaning, backtesting and forecasting on Spark.

Every operator takes DataFrames keyed by series (``city``) and returns a
DataFrame, so one plan serves one location or many thousands.  Models,
validation runs and forecasts are rows in tables.
"""

__all__ = ["session", "schemas"]
