"""tidecast: Spark-native forecasting and monitoring for daily price panels.

The library turns landed vendor quote lines into a clean ticker × day panel,
derives technical indicators and calendar features, builds multi-step training
sets, fits and evaluates chained regressors, forecasts every ticker in one job,
keeps a model registry as append-only tables, and measures daily drift.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, windows and aggregations, so Catalyst plans and distributes it.
"""

__version__ = "0.1.0"
