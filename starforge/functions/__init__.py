"""Column functions: defaults, id cleaning, name building and date parts."""

from starforge.functions.columns import (
    UNKNOWN,
    cast_decimal,
    cast_to_date,
    checked_int,
    clean_id,
    concat_skip_null,
    concat_strict,
    date_day,
    date_key,
    date_month,
    date_month_name,
    date_year,
    default_int,
    default_string,
    full_name,
    nan_to_null,
    round_to_int,
)

__all__ = [
    "UNKNOWN",
    "cast_decimal",
    "cast_to_date",
    "checked_int",
    "clean_id",
    "concat_skip_null",
    "concat_strict",
    "date_day",
    "date_key",
    "date_month",
    "date_month_name",
    "date_year",
    "default_int",
    "default_string",
    "full_name",
    "nan_to_null",
    "round_to_int",
]
