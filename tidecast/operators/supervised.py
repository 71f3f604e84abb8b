"""Multi-step forecasting targets and the supervised training table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators.indicators import KEYS, build_features, feature_names
from tidecast.operators.panel import by_ticker


def label_names(steps: int = 5) -> list[str]:
    return [f"y_step_{i}" for i in range(1, steps + 1)]


def _check_lead(first_lead: int) -> None:
    if first_lead not in (0, 1):
        raise ValueError("first_lead must be 0 or 1")


def target_columns(steps: int = 5, first_lead: int = 0):
    """y_step_i = returns (i − 1 + first_lead) rows later in the ticker."""
    _check_lead(first_lead)
    w = by_ticker()
    return [F.lead("returns", i - 1 + first_lead).over(w).alias(f"y_step_{i}")
            for i in range(1, steps + 1)]


def multistep_targets(clean: DataFrame, steps: int = 5, first_lead: int = 0) -> DataFrame:
    return clean.select(*KEYS, *target_columns(steps, first_lead))


def make_supervised(clean: DataFrame, lags: int = 3, calendar: bool = False, steps: int = 5,
                    first_lead: int = 0, labelled: str = "returns") -> DataFrame:
    """Training rows from a clean panel: features plus labels led over the feature
    rows themselves, rows with any null label removed, ``returns`` dropped.

    The pass that works out the features also gives the labels, so the wide rows
    don't move.  Labels are returns, or values of another column ``labelled``."""
    _check_lead(first_lead)
    ys = label_names(steps)
    labelled = build_features(clean, lags, calendar, steps, first_lead, labelled)
    return labelled.select(*KEYS, *feature_names(lags, calendar), *ys).na.drop(subset=ys)
