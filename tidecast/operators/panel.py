"""Shared window specifications over a (ticker, date) panel.

Every per-ticker computation orders a ticker's rows by date and counts rows,
not calendar days.  All frames share ``partitionBy(ticker)``, so Spark plans a
single exchange and sort for any number of them.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

KEY = "ticker"
TIME = "date"


def by_ticker(key: str = KEY, time: str = TIME) -> WindowSpec:
    return Window.partitionBy(key).orderBy(time)


def trailing(n: int, key: str = KEY, time: str = TIME) -> WindowSpec:
    """The current row and the n − 1 rows before it."""
    return by_ticker(key, time).rowsBetween(1 - n, 0)


def full_window(n: int, agg: Column, x: Column | str, key: str = KEY, time: str = TIME) -> Column:
    """``agg`` over a trailing n-row window, null unless all n rows have x."""
    x = F.col(x) if isinstance(x, str) else x
    w = trailing(n, key, time)
    return F.when(F.count(x).over(w) == n, agg.over(w))
