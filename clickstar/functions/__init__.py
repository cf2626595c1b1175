"""Column expressions shared by the operators."""

from clickstar.functions.calendar import (
    in_file_month, in_utc_month, is_weekend, utc_date, utc_hour, weekday_name,
    weekday_sunday_first,
)
from clickstar.functions.category import category_levels, top_level
from clickstar.functions.money import (
    cents_to_money, div_half_up, mean_cents_half_up, money_sum, ratio_half_up, to_cents,
)

__all__ = [
    "category_levels", "cents_to_money", "div_half_up", "in_file_month", "in_utc_month",
    "is_weekend", "mean_cents_half_up", "money_sum", "ratio_half_up", "to_cents", "top_level",
    "utc_date", "utc_hour", "weekday_name", "weekday_sunday_first",
]
