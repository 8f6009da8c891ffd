"""Column functions shared by the jobs: JSON checks, text and time helpers."""

from rsvpflow.functions.jsoncheck import json_kind, payload_kind, undeclared_fields
from rsvpflow.functions.text import answer, guests_count, integer_text, json_blank, decimal_text
from rsvpflow.functions.timecols import epoch_millis, utc_day, utc_hour, utc_week, millis_to_timestamp

__all__ = [
    "answer",
    "decimal_text",
    "epoch_millis",
    "guests_count",
    "integer_text",
    "json_blank",
    "json_kind",
    "millis_to_timestamp",
    "payload_kind",
    "utc_day",
    "utc_hour",
    "undeclared_fields",
    "utc_week",
]
