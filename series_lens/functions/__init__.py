"""Column functions used by every operator; all are built-in Spark expressions."""

from series_lens.functions.columns import (
    as_column,
    intraday_move,
    relative_change,
    round_outward,
)
from series_lens.functions.dates import (
    GERMAN_MONTHS,
    choose_grain,
    day_label,
    month_label,
    parse_day_first,
    parse_iso_date,
    period_label,
    period_of,
    previous_date,
    sunday_week,
    week_label,
    year_month,
)
from series_lens.functions.keys import canonical_entities, metric_name, request_key, unpadded_date

__all__ = [
    "GERMAN_MONTHS", "as_column", "canonical_entities", "choose_grain", "day_label",
    "intraday_move", "metric_name", "month_label", "parse_day_first", "parse_iso_date",
    "period_label", "period_of", "previous_date", "relative_change", "request_key",
    "round_outward", "sunday_week", "unpadded_date", "week_label", "year_month",
]
