"""Column helpers shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
# Values at or above e^709 overflow the exponential and are treated as missing prices.
OVERFLOW = math.exp(709)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c) -> Column:
    """NaN and infinities become null."""
    c = col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(None).cast("double")).otherwise(c)


def parse_price(c) -> Column:
    """Text price -> double; empty, non-numeric, NaN or infinite text gives null."""
    return finite_or_null(F.expr(f"try_cast(trim({c}) as double)") if isinstance(c, str) else F.trim(c).try_cast("double"))


def fill(c, k: float) -> Column:
    """'-> k': a null, NaN or infinite result becomes k."""
    c = col(c)
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(float(k))).otherwise(c)


def div(a, b) -> Column:
    """Division that gives null (not an error, not infinity) on a zero divisor."""
    return F.try_divide(col(a), col(b))


def flag(cond: Column) -> Column:
    """1.0 when the condition holds, else 0.0 (null condition counts as false)."""
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def symlog(c) -> Column:
    """sign(x) * ln(1 + |x|)."""
    c = col(c)
    return F.signum(c) * F.log1p(F.abs(c))


def is_jpy(symbol) -> Column:
    return F.upper(F.trim(col(symbol))).endswith("JPY")
