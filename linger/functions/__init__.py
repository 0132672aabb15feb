"""Column expressions: event-time parsing, key text and credit arithmetic."""

from linger.functions.keys import norm_mac, text_key, whole_number
from linger.functions.timeparse import TIME_FORMS, event_time_ms
from linger.functions.credit import credit, history_dwell, utc_date, utc_hour

__all__ = [
    "TIME_FORMS",
    "credit",
    "event_time_ms",
    "history_dwell",
    "norm_mac",
    "text_key",
    "utc_date",
    "utc_hour",
    "whole_number",
]
