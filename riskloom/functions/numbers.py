"""Recoding, binning and ratios."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.columns import column


class IncomeTier(NamedTuple):
    """The after-tax fraction of income for incomes below `limit` (or equal to it, if `inclusive`)."""

    limit: float
    take_home: float
    inclusive: bool = False


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide two columns, returning null when the denominator is zero."""
    return F.try_divide(column(numerator), column(denominator))


def rounded_rate(numerator: str | Column, denominator: str | Column) -> Column:
    """Return the ratio to three decimal places, using half-even rounding."""
    return F.bround(safe_ratio(numerator, denominator), 3)


def recode(
    value: str | Column, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map values to codes, using `default` for nulls and unmapped values."""
    value = column(value)
    return F.coalesce(
        *[F.when(value == level, F.lit(code)) for level, code in mapping.items()],
        F.lit(default),
    )


def bin_values(
    value: str | Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Assign bin labels, using the ascending `edges` as exclusive upper bounds. Null and NaN map to null."""
    if len(labels) != len(edges) + 1:
        raise ValueError("There must be one more label than edges.")
    value = column(value)
    binned = F.when(value.isNull() | F.isnan(value), F.lit(None))
    for edge, label in zip(edges, labels):
        binned = binned.when(value < edge, label)
    return binned.otherwise(labels[-1])


def monthly_cash_flow(
    income: str | Column, debt_pct: str | Column, tiers: Sequence[IncomeTier]
) -> Column:
    """Return monthly take-home pay minus debt payments (`debt_pct` of gross income), using the first matching tier."""
    income = column(income)
    take_home_rate = F.coalesce(
        *[
            F.when(
                income <= tier.limit if tier.inclusive else income < tier.limit,
                tier.take_home,
            )
            for tier in tiers
        ]
    )
    return take_home_rate * income / 12 - income * column(debt_pct) / 1200


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to [`low`, `high`]. Null maps to `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def ceil_percent(count: Column, pct: int) -> Column:
    """Return `pct` percent of `count`, rounded up using integer arithmetic."""
    return F.call_function("div", count * pct + 99, F.lit(100))
