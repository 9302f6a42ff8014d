"""Scalar ``Column`` expressions shared by the operators and plans."""

from starward.functions.dates import (
    at_time_of_day,
    date_from_key,
    date_key,
    full_date_name,
    hour_minute,
    hours_worked,
    long_date,
    month_id,
    month_name,
    seconds_to_text,
    span_end,
    time_text_to_seconds,
    wrapped_hours,
)
from starward.functions.fields import (
    EMAIL_PATTERN,
    email_ok,
    field_named,
    id_value,
    money_value,
    split_plain,
    split_quoted,
    visit_charge_ok,
    visit_id_ok,
    visit_time_ok,
    visit_timestamp,
)
from starward.functions.text import cut, full_name, strip_bom, trim_spaces

__all__ = [
    "EMAIL_PATTERN",
    "at_time_of_day",
    "cut",
    "date_from_key",
    "date_key",
    "email_ok",
    "field_named",
    "full_date_name",
    "full_name",
    "hour_minute",
    "hours_worked",
    "id_value",
    "long_date",
    "money_value",
    "month_id",
    "month_name",
    "seconds_to_text",
    "span_end",
    "split_plain",
    "split_quoted",
    "strip_bom",
    "time_text_to_seconds",
    "trim_spaces",
    "visit_charge_ok",
    "visit_id_ok",
    "visit_time_ok",
    "visit_timestamp",
    "wrapped_hours",
]
