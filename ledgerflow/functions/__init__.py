"""Column-level functions: dates and report slices, exact money arithmetic, text."""

from ledgerflow.functions.dates import (
    FEED_LABELS,
    SLICE_CODES,
    fridays_between,
    moscow_run_instant,
    parse_date,
    slice_calendar,
    slice_date,
    slice_dates,
    slice_dates_of,
)
from ledgerflow.functions.money import line_amount, share_percent
from ledgerflow.functions.text import case_label, format_text

__all__ = [
    "FEED_LABELS", "SLICE_CODES", "fridays_between", "moscow_run_instant", "parse_date",
    "slice_calendar", "slice_date", "slice_dates", "slice_dates_of", "line_amount",
    "share_percent", "case_label", "format_text",
]
