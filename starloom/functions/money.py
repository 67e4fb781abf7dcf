"""Exact money arithmetic.

Amounts arrive as doubles. Adding doubles depends on the order of addition,
so totals would differ between runs and partitionings. Amounts are instead
split into their whole part and their fraction (of the shortest decimal form
of the double), which are added separately as decimals, and totals are
rounded to cents half away from zero only at the end. Whole parts keep all
38 digits that a decimal has and fractions keep 22, so neither large nor
tiny amounts lose digits to the other. A total that still does not fit
raises Spark's overflow error.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE_TYPE = T.DecimalType(38, 0)
FRACTION_TYPE = T.DecimalType(38, 22)
CENTS_TYPE = T.DecimalType(38, 2)
COUNT_TYPE = T.DecimalType(14, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(amount: Column | str) -> Column:
    """A double amount as whole part and fraction, both with its sign; NULL for NaN and infinities."""
    a = _col(amount)
    whole = (a - a % F.lit(1.0)).cast(WHOLE_TYPE)
    # Amounts of 10^16 and more do not fit the fraction's type, and have no fraction.
    fraction = F.coalesce(a.try_cast(FRACTION_TYPE) % F.lit(1), F.lit(0))
    return F.when(F.abs(a) < F.lit(float("inf")), F.struct(whole.alias("whole"), fraction.alias("fraction")))


def add_money(amounts: Column | str) -> Column:
    """Exact sum of `money` values or of sums of them; its parts are NULL when every input is NULL."""
    m = _col(amounts)
    return F.struct(
        F.sum(m["whole"]).cast(WHOLE_TYPE).alias("whole"), F.sum(m["fraction"].cast(FRACTION_TYPE)).alias("fraction")
    )


def money_sum(amount: Column | str) -> Column:
    """Exact sum of double amounts, as `add_money` gives it."""
    return add_money(money(amount))


def money_count(amount: Column | str) -> Column:
    """How many amounts `money_sum` adds."""
    return F.count(money(amount))


def times(amount: Column | str, count: Column | str) -> Column:
    """A `money` value taken `count` times."""
    m, n = _col(amount), _col(count).cast(COUNT_TYPE)
    return F.struct((m["whole"] * n).alias("whole"), (m["fraction"] * n).alias("fraction"))


def _floor(value: Column) -> tuple[Column, Column]:
    """The largest whole number not above a value, and what is left, from 0 to below 1."""
    return value["whole"] + F.floor(value["fraction"]), F.pmod(value["fraction"], F.lit(1))


def round_money(value: Column | str) -> Column:
    """Round a `money` value or sum to cents, half away from zero."""
    whole, rest = _floor(_col(value))
    cents = F.when(whole >= F.lit(0), F.round(rest, 2)).otherwise(F.lit(1) - F.round(F.lit(1) - rest, 2))
    return (whole + cents).cast(CENTS_TYPE)


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then(value)` that holds `value` once, however often `then` uses it; nested uses would multiply."""
    return F.transform(F.array(value), then)[0]


def _divide_whole(a: Column, b: Column) -> Column:
    """a / b rounded down, for whole a >= 0 and b > 0.

    Divides in two steps, as Spark's decimal quotients hold 32 whole digits.
    Each division is of an exact multiple, so none rounds.
    """
    half = F.lit(10**18)

    def exact(x: Column, y: Column) -> Column:
        return ((x - x % y) / y).cast(WHOLE_TYPE)

    return _with(
        exact(a, half),
        lambda high: exact(high, b) * half + _with((high % b) * half + a % half, lambda low: exact(low, b)),
    )


def money_average(total: Column | str, count: Column | str) -> Column:
    """Exact average `total / count` rounded to cents, half away from zero.

    The magnitude in cents is floor((200 * |total| + count) / (2 * count)),
    which needs only the whole part of 200 * |total|. NULL when the total is
    NULL or the count is zero.
    """
    whole, rest = _floor(_col(total))
    n = F.nullif(_col(count).cast(COUNT_TYPE), F.lit(0))
    positive = whole >= F.lit(0)
    twice_cents = F.when(positive, whole * F.lit(200) + F.floor(rest * F.lit(200))).otherwise(
        -whole * F.lit(200) - F.ceil(rest * F.lit(200))
    )
    cents = _with((twice_cents + n).cast(WHOLE_TYPE), lambda a: _divide_whole(a, (n * F.lit(2)).cast(COUNT_TYPE)))
    return (F.when(positive, F.lit(1)).otherwise(F.lit(-1)) * cents * F.lit(Decimal("0.01"))).cast(CENTS_TYPE)


def to_double(value: Column | str) -> Column:
    """Decimal money as a double for output."""
    return _col(value).cast("double")
