"""Column -> Column helpers (labels, guarded ratios, money cleaning, rounding)."""

from revlens.functions.columns import (
    ACTIVITY_TYPES,
    by_cols,
    clean_money,
    col_or,
    count_orders,
    count_rows,
    day_label,
    mean_over_rows,
    month_index,
    month_label,
    percent,
    ratio,
    ratio_or_zero,
    round_half_even,
    sum_money,
    week_label,
    weekday_name,
    whole_days,
    with_columns_of_activity,
)

__all__ = [
    "ACTIVITY_TYPES",
    "by_cols",
    "clean_money",
    "col_or",
    "count_orders",
    "count_rows",
    "day_label",
    "mean_over_rows",
    "month_index",
    "month_label",
    "percent",
    "ratio",
    "ratio_or_zero",
    "round_half_even",
    "sum_money",
    "week_label",
    "weekday_name",
    "whole_days",
    "with_columns_of_activity",
]
