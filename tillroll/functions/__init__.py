"""Column expressions shared by every job."""

from tillroll.functions.text import MISSING_TOKENS, OWN_MISSING_TOKENS, is_missing, null_if_missing
from tillroll.functions.parse import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    TIMESTAMP_PATTERN,
    customer_id_text,
    customer_number,
    is_cancellation,
    parse_decimal,
    parse_invoice_time,
    matches_invoice_time,
    whole_quantity,
)
from tillroll.functions.calendar import (
    MONEY_SUM_TYPE,
    MONEY_TYPE,
    WEEKDAYS_MONDAY_FIRST,
    daily_file_date,
    money,
    money_sum,
    round_half_away,
    weekday_name,
    weekday_number,
    percent_text,
)

__all__ = [
    "MISSING_TOKENS",
    "is_missing",
    "null_if_missing",
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "TIMESTAMP_PATTERN",
    "customer_id_text",
    "customer_number",
    "is_cancellation",
    "parse_decimal",
    "parse_invoice_time",
    "matches_invoice_time",
    "MONEY_SUM_TYPE",
    "MONEY_TYPE",
    "OWN_MISSING_TOKENS",
    "whole_quantity",
    "money",
    "money_sum",
    "WEEKDAYS_MONDAY_FIRST",
    "daily_file_date",
    "round_half_away",
    "weekday_name",
    "weekday_number",
    "percent_text",
]
