"""Column expressions for prices and quantities.

The exchange sends amounts as decimal strings. They are compared, added and multiplied as exact decimals, so
``1.5`` equals ``1.50000000`` and 99 sorts before 100.
"""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(18,8)"
AMOUNT_TOTAL = "decimal(38,8)"
AMOUNT_PATTERN = r"[0-9]{1,10}+(?:\.[0-9]{1,8}+)?+"
BASIS_POINTS = 10_000


def is_amount(text: Column) -> Column:
    """Check that a string is a plain decimal that fits ``AMOUNT``.

    A cast alone would accept surrounding whitespace and silently lose precision.
    """
    return text.rlike(rf"\A{AMOUNT_PATTERN}\z")


def parse_amount(text: Column) -> Column:
    """Cast a string validated by `is_amount` to an exact decimal."""
    return text.try_cast(AMOUNT)


def amount_pushdown_filter(column: str, values: Iterable[Decimal]) -> Column:
    """Build a predicate that supports pushdown and matches every string representation of the given amounts.

    All trailing-zero variants are listed as literals. Redundant leading zeros are rare, so any string with them
    passes the filter.
    """
    literals = (
        f"'{value:.{scale}f}'"
        for value in values
        for scale in range(9)
        if round(value, scale) == value
    )
    return F.expr(
        f"{column} IN ({', '.join(literals)}) OR {column} BETWEEN '00' AND '0:'"
    )


def notional(quantity_column: str = "qx_00") -> Column:
    """Return the exact notional value in USD: the row's price times the given quantity column."""
    return F.col("px_00") * F.col(quantity_column)


def sum_amounts(amounts: Column | str) -> Column:
    """Sum amounts as exact decimals, returning zero if there are none."""
    return F.coalesce(F.sum(amounts), F.lit(0)).cast(AMOUNT_TOTAL)


def sum_usd(values: Column) -> Column:
    """Sum notional values as doubles, returning zero if there are none."""
    return F.coalesce(F.sum(values.cast("double")), F.lit(0.0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def relative_change(value: Column, base: Column) -> Column:
    """Compute ``(value - base) / base`` for two amounts, returning null if the base is zero.

    Both operands are scaled to integers before dividing, so equal ratios produce identical doubles.
    """
    return safe_divide(
        ((value - base) * 10**8).cast("bigint"), (base * 10**8).cast("bigint")
    )


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
