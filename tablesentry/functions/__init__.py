"""Column expressions shared by the operators: rounding, values, UTC time."""

from .numbers import percent_text, plain_fixed, plain_number, round4
from .times import iso_text, run_id_of, utc_date, utc_hour_start, utc_midnight
from .values import is_numeric, missing, mode_label, quoted, type_label

__all__ = [
    "iso_text",
    "is_numeric",
    "missing",
    "mode_label",
    "percent_text",
    "plain_fixed",
    "plain_number",
    "quoted",
    "round4",
    "run_id_of",
    "type_label",
    "utc_date",
    "utc_hour_start",
    "utc_midnight",
]
