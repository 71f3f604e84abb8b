"""Fourier encodings of a day's position in its month and week."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_PI = 2.0 * math.pi


def month_phase(d: Column) -> Column:
    """(day of month − 1) ÷ days in that month, in [0, 1)."""
    return (F.dayofmonth(d) - F.lit(1)).cast("double") / F.dayofmonth(F.last_day(d)).cast("double")


def week_phase(d: Column) -> Column:
    """weekday ÷ 7 with Monday = 0 and Sunday = 6."""
    return F.weekday(d).cast("double") / F.lit(7.0)


def fourier_terms(d: Column, prefix: str, phase: Column) -> list[Column]:
    angle = F.lit(_TWO_PI) * phase
    return [F.sin(angle).alias(f"{prefix}_sin"), F.cos(angle).alias(f"{prefix}_cos")]


def calendar_columns(date_col: str = "date") -> list[Column]:
    """month_sin, month_cos, week_sin, week_cos of a date column."""
    d = F.col(date_col)
    return fourier_terms(d, "month", month_phase(d)) + fourier_terms(d, "week", week_phase(d))
