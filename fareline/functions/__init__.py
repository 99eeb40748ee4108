"""Column expressions shared by the operators: period bounds, durations,
calendar parts, labels and exact two-decimal rounding."""

from fareline.functions.columns import (
    DAY_NAMES,
    MONTH_NAMES,
    cents,
    day_name,
    duration_minutes,
    file_month,
    file_year,
    in_period,
    month_name,
    month_number,
    ntz,
    period_bounds,
    r2_ratio,
)
from fareline.functions.labels import (
    date_range_label,
    month_label,
    period_label_columns,
)
