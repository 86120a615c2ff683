"""Delivery-performance tiers for the four metrics.

Thresholds and label texts, as published for the dashboard's tier measures:

* lead time (hours, strict bounds): < 24 Elite, < 168 High, < 720 Medium, else Low
* change failure rate (percent, inclusive bounds): <= 5 Elite, <= 10 High, <= 15 Medium, else Low
* time to restore (hours, strict bounds): < 1 Elite, < 24 High, < 168 Medium, else Low
* deployment frequency (per calendar day): > 1 Elite, >= 1/30 High, >= 1/180 Medium, else Low

A NULL metric (empty population) gives ``No Data``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.text import ColumnOrName, _col

NO_DATA = "No Data"

# Tier labels with their range suffixes, in tier order Elite, High, Medium, Low.
LEAD_TIME_LABELS = ("Elite (<1 day)", "High (1-7 days)", "Medium (1 week-1 month)", "Low (>1 month)")
CFR_LABELS = ("Elite (0-5%)", "High (5-10%)", "Medium (10-15%)", "Low (>15%)")
MTTR_LABELS = ("Elite (<1 hour)", "High (1 hour-1 day)", "Medium (1 day-1 week)", "Low (>1 week)")
FREQUENCY_LABELS = (
    "Elite (multiple per day)",
    "High (daily to monthly)",
    "Medium (monthly to twice a year)",
    "Low (under twice a year)",
)

TIERS = ("Elite", "High", "Medium", "Low")


def _chain(value: Column, tests: list[Column], names: tuple[str, ...]) -> Column:
    expr = F.when(value.isNull(), F.lit(NO_DATA))
    for test, name in zip(tests, names[:3]):
        expr = expr.when(test, F.lit(name))
    return expr.otherwise(F.lit(names[3]))


def lead_time_tier(hours: ColumnOrName, names: tuple[str, ...] = TIERS) -> Column:
    h = _col(hours)
    return _chain(h, [h < 24, h < 168, h < 720], names)


def lead_time_label(hours: ColumnOrName) -> Column:
    return lead_time_tier(hours, LEAD_TIME_LABELS)


def cfr_tier(pct: ColumnOrName, names: tuple[str, ...] = TIERS) -> Column:
    p = _col(pct)
    return _chain(p, [p <= 5, p <= 10, p <= 15], names)


def cfr_label(pct: ColumnOrName) -> Column:
    return cfr_tier(pct, CFR_LABELS)


def mttr_tier(hours: ColumnOrName, names: tuple[str, ...] = TIERS) -> Column:
    h = _col(hours)
    return _chain(h, [h < 1, h < 24, h < 168], names)


def mttr_label(hours: ColumnOrName) -> Column:
    return mttr_tier(hours, MTTR_LABELS)


def frequency_tier(per_day: ColumnOrName, names: tuple[str, ...] = TIERS) -> Column:
    r = _col(per_day)
    return _chain(r, [r > 1, r >= F.lit(1.0) / 30, r >= F.lit(1.0) / 180], names)


def frequency_label(per_day: ColumnOrName) -> Column:
    return frequency_tier(per_day, FREQUENCY_LABELS)
