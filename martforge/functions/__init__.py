"""Column -> Column helpers built only from Spark's native expressions."""

from martforge.functions.dates import (
    date_key,
    day_of_week_name,
    insert_time,
    is_weekend,
    iso_timestamp_utc,
    month_label,
    month_name,
    parse_transaction_ts,
)
from martforge.functions.numbers import money, plain_decimal, round_to_cents
from martforge.functions.text import compact_json, fill_blank, state_label, strip_white_space

__all__ = [
    "compact_json",
    "date_key",
    "day_of_week_name",
    "fill_blank",
    "insert_time",
    "is_weekend",
    "iso_timestamp_utc",
    "money",
    "month_label",
    "month_name",
    "parse_transaction_ts",
    "plain_decimal",
    "round_to_cents",
    "state_label",
    "strip_white_space",
]
