"""Column expressions shared by the operators.

All are built from Spark's built-in functions so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from cadence.functions.text import fold, fold_ws, status_is, status_in, is_production, split_list
from cadence.functions.timeutil import (
    instant,
    minutes_between,
    hours_between,
    utc_date,
    week_start,
    epoch_bucket,
    plus_micros,
    INTERVAL_MICROS,
)
from cadence.functions.numeric import round_half_up, percent, hours_from_minutes
from cadence.functions.tiers import (
    lead_time_tier,
    lead_time_label,
    cfr_tier,
    cfr_label,
    mttr_tier,
    mttr_label,
    frequency_tier,
    frequency_label,
    NO_DATA,
)

__all__ = [
    "fold",
    "fold_ws",
    "status_is",
    "status_in",
    "is_production",
    "split_list",
    "instant",
    "minutes_between",
    "hours_between",
    "utc_date",
    "week_start",
    "epoch_bucket",
    "plus_micros",
    "INTERVAL_MICROS",
    "round_half_up",
    "percent",
    "hours_from_minutes",
    "lead_time_tier",
    "lead_time_label",
    "cfr_tier",
    "cfr_label",
    "mttr_tier",
    "mttr_label",
    "frequency_tier",
    "frequency_label",
    "NO_DATA",
]
