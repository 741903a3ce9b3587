"""Column expressions shared by every job: timestamps, day keys, money and NaN handling."""

from marketlake.functions.numeric import (
    cents, exact_mean, exact_percent, exact_ratio, money_out_of_range, nan_to_null,
    nan_to_null_column, out_of_int_range, round_money, strict_cents, strict_whole, whole,
)
from marketlake.functions.timestamps import (
    date_key, days_between, hours_between, parse_timestamp, unparseable,
)

__all__ = [
    "cents", "date_key", "days_between", "exact_mean", "exact_percent", "exact_ratio",
    "hours_between", "money_out_of_range", "nan_to_null", "nan_to_null_column",
    "out_of_int_range", "parse_timestamp", "round_money", "strict_cents", "strict_whole",
    "unparseable", "whole",
]
