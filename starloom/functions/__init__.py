"""Column expressions used by the jobs; each takes and returns Spark columns.

All of them are compositions of Spark built-ins, so they run inside
whole-stage code generation and never leave the JVM.
"""

from starloom.functions.calendar import date_key, month_start, month_start_from_date_key
from starloom.functions.keys import business_key, double_text, hash_text
from starloom.functions.money import add_money, money, money_average, money_count, money_sum, round_money, times, to_double
from starloom.functions.parsing import lenient_double, lenient_int, strict_mdy_date
from starloom.functions.text import clean_text, full_name

__all__ = [
    "add_money",
    "business_key",
    "clean_text",
    "date_key",
    "double_text",
    "full_name",
    "hash_text",
    "lenient_double",
    "lenient_int",
    "money",
    "money_average",
    "money_count",
    "money_sum",
    "month_start",
    "month_start_from_date_key",
    "round_money",
    "strict_mdy_date",
    "times",
    "to_double",
]
