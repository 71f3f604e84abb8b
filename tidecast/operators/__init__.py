"""Panel operators: cleaning, indicators, targets, forecasting, evaluation,
drift and the model registry.  Each is a ``DataFrame -> DataFrame`` function."""
