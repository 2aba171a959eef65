"""Exact arithmetic for report measures.

Money stays decimal.  Ratios are rounded half-up (away from zero) from exact
integer arithmetic: the operands are turned into whole cents or counts and
``round(k * n / d)`` is computed with integral division on decimals, so a
half-way value always rounds the same way and no intermediate rounding can
move a result.  A zero or null divisor gives null instead of an error (ANSI
mode raises on division by zero).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL = T.DecimalType(22, 2)
AVERAGE_MONEY = T.DecimalType(18, 2)
WHOLE = T.DecimalType(38, 0)


def cents(c: Column) -> Column:
    """A money value (two decimal places) as whole cents."""
    return (c * F.lit(Decimal(100))).cast(WHOLE)


def whole(c: Column) -> Column:
    """An integer count as a decimal integer."""
    return c.cast(WHOLE)


def rounded_quotient(n: Column, d: Column, k: int) -> Column:
    """round_half_up(k * n / d) as a long, for integer-valued ``n`` and ``d``.

    Null when either side is null or ``d`` is zero.
    """
    n = n.cast(WHOLE)
    d = d.cast(WHOLE)
    magnitude = F.call_function(
        "div", F.lit(Decimal(2 * k)) * F.abs(n) + F.abs(d), F.lit(Decimal(2)) * F.abs(d))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -magnitude).otherwise(magnitude)
    return F.when(d.isNotNull() & n.isNotNull() & (d != 0), signed)


def ratio(n: Column, d: Column, multiplier: int = 100, places: int = 2) -> Column:
    """round(multiplier * n / d, places) half-up as a double; n, d integer-valued."""
    scale = 10 ** places
    return rounded_quotient(n, d, multiplier * scale).cast("double") / F.lit(float(scale))


def money_pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """round(numerator / denominator * 100, places) for two money sums."""
    return ratio(cents(numerator), cents(denominator), 100, places)


def count_pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """round(numerator * 100 / denominator, places) for two counts."""
    return ratio(whole(numerator), whole(denominator), 100, places)


def money_quotient(money_sum: Column, count: Column, places: int = 2) -> Column:
    """round(money_sum / count, places) half-up as decimal(18, places)."""
    scale = 10 ** places
    q = rounded_quotient(cents(money_sum), whole(count) * F.lit(Decimal(100)), scale)
    return (q.cast(T.DecimalType(20, 0)) / F.lit(Decimal(scale))).cast(T.DecimalType(18, places))


def rounded_mean(c: Column, places: int = 2) -> Column:
    """Mean of the non-null money values, rounded half-up, as decimal(18, 2)."""
    return money_quotient(F.sum(c), F.count(c), places)


def exact_mean(c: Column) -> Column:
    """Mean of the non-null values as a double: the exact sum, rounded once to
    a double, divided by the count (null when there are no values)."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def money_text(c: Column) -> Column:
    """'$' + amount with comma thousands separators and two decimals."""
    return F.concat(F.lit("$"), F.format_number(F.round(c.cast(TOTAL), 2), 2))


def plain_decimal_text(c: Column, places: int = 2) -> Column:
    """Half-up rounded value written with exactly ``places`` decimals, no separators."""
    return F.regexp_replace(F.format_number(F.round(c, places), places), ",", "")


def ratio_sql(n: str, d: str, multiplier: int = 100, places: int = 2) -> str:
    """The same half-up ratio as :func:`ratio`, as DuckDB SQL text.

    ``n`` and ``d`` are SQL expressions with integer values.
    """
    k = multiplier * 10 ** places
    ni, di = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    return (f"(CASE WHEN {di} <> 0 THEN CAST(sign({ni}) * sign({di}) * "
            f"((2 * {k} * abs({ni}) + abs({di})) // (2 * abs({di}))) AS DOUBLE) / {10 ** places} END)")


def cents_sql(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def money_pct_sql(n: str, d: str, places: int = 2) -> str:
    return ratio_sql(cents_sql(n), cents_sql(d), 100, places)


def count_pct_sql(n: str, d: str, places: int = 2) -> str:
    return ratio_sql(n, d, 100, places)


def money_quotient_sql(money_sum: str, count: str, places: int = 2) -> str:
    q = ratio_sql(cents_sql(money_sum), f"({count}) * 100", 10 ** places, 0)
    return f"CAST(CAST({q} AS DECIMAL(38, 0)) / {10 ** places} AS DECIMAL(18, {places}))"


def rounded_mean_sql(x: str, places: int = 2) -> str:
    return money_quotient_sql(f"sum({x})", f"count({x})", places)


def exact_mean_sql(x: str) -> str:
    return f"(CAST(sum({x}) AS DOUBLE) / count({x}))"
