"""Column expressions."""

from tillroll.functions.expressions import (
    CHANNEL_LABELS,
    as_date,
    contains_keyword,
    date_lit,
    has_loyalty_card,
    in_closed_range,
    in_half_open_range,
    iso_week,
    line_margin,
    month_of,
    recode_channel,
    safe_ratio,
    utc_date,
    week_start,
    weekday_sunday_first,
)

__all__ = [
    "CHANNEL_LABELS", "as_date", "contains_keyword", "date_lit", "has_loyalty_card",
    "in_closed_range", "in_half_open_range", "iso_week", "line_margin", "month_of",
    "recode_channel", "safe_ratio", "utc_date", "week_start", "weekday_sunday_first",
]
