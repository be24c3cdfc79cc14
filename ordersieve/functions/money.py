"""Order-independent sums of monetary amounts.

Amounts are stored as doubles, and floating-point sums vary with partitioning. Amounts are
therefore summed as decimals with scale 6 and rounded to cents once, at the end.

No decimal type covers the full range of a double. Amounts large enough to overflow a decimal sum
have no cent precision anyway, so they are summed separately as doubles rather than dropped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from ordersieve.functions.numbers import is_finite
from ordersieve.schema import build_schema

_DECIMAL = DecimalType(38, 6)

# It takes 10**14 amounts of this size to overflow the decimal.
_LARGE_AMOUNT_THRESHOLD = 1e18

EXACT_AMOUNT_TYPE = build_schema(usual=_DECIMAL, huge=DoubleType())


def to_exact_amount(amount: Column | str) -> Column:
    """Convert to `EXACT_AMOUNT_TYPE`. NaN and infinities yield null fields, so sums skip them."""
    amount_col = _to_column(amount)
    fits_decimal = F.abs(amount_col) < _LARGE_AMOUNT_THRESHOLD
    return F.struct(
        F.when(fits_decimal, amount_col.try_cast(_DECIMAL)).alias("usual"),
        F.when(~fits_decimal & is_finite(amount_col), amount_col.cast("double")).alias(
            "huge"
        ),
    )


def exact_sum(exact_amount: Column | str) -> Column:
    """Aggregate exact amounts into a sum that can itself be re-aggregated."""
    amount_struct = _to_column(exact_amount)
    return F.struct(
        *[F.sum(amount_struct[name]).alias(name) for name in EXACT_AMOUNT_TYPE.names]
    )


def exact_difference(total: Column, amount: Column) -> Column:
    """Subtract an exact `amount` from an exact `total` that includes it."""
    differences = {
        name: total[name] - F.zeroifnull(amount[name])
        for name in EXACT_AMOUNT_TYPE.names
    }
    return F.struct(*[value.alias(name) for name, value in differences.items()])


def round_to_cents(exact_amount: Column | str, default: float | None = None) -> Column:
    """Round an exact amount half-up to cents as a double, or return `default` for an empty sum."""
    amount_struct = _to_column(exact_amount)
    rounded = F.round(amount_struct["usual"], 2).cast("double")
    large_amount = amount_struct["huge"]
    return F.coalesce(rounded + large_amount, rounded, large_amount, F.lit(default))


def money_sum(amount: Column | str, default: float | None = None) -> Column:
    """Aggregate finite amounts into a sum rounded to cents, or `default` if there are none."""
    return round_to_cents(exact_sum(to_exact_amount(amount)), default)


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
