"""Numeric expressions with exact rounding that return null instead of NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"IF(abs({value}) < double('inf'), {value}, NULL)")


def or_zero(value: str) -> Column:
    """Cast to double for use as a model feature, replacing null and non-finite values with 0."""
    return F.coalesce(finite_or_null(f"double({value})"), F.lit(0.0))


def deterministic_sum(value: str) -> Column:
    """Sum a column of doubles independently of row order.

    A plain sum can differ in its last bit depending on partitioning. Here each value is split into
    its integer part, its next 32 bits and the remainder. These sum without rounding error for
    values of at least 1e-6 and totals below 9e15; otherwise, accuracy matches a plain sum.
    """
    fraction = f"({value} - rint({value}))"
    high_bits = f"rint({fraction} * {2**32}D) * {2**-32!r}D"
    return F.expr(
        f"sum(rint({value})) + (sum({high_bits}) + sum({fraction} - {high_bits}))"
    )


def hash_sample_condition(fraction: float, *hash_inputs: str | int) -> Column:
    """Return a hash-based predicate that deterministically samples a fraction of rows."""
    row_hash = f"shiftrightunsigned(xxhash64({', '.join(map(str, hash_inputs))}), 11)"
    return F.expr(f"{row_hash} < {int(fraction * 2**53)}")


def to_decimal(value: str, dtype: DecimalType, *, apart: bool = False) -> Column:
    """Cast a double to decimal, rounding its shortest decimal form half away from zero.

    Returns null on overflow. ``try_cast`` does the same via a string, but binary rounding gives the
    same result about four times faster, unless the value is within floating-point error of a tie.

    Set ``apart`` when rounding many columns. The rare ties then go through a lambda, which excludes
    the projection from whole-stage codegen so that Spark compiles it separately, in small methods.
    """
    scaled = f"({value} * 1e{dtype.scale})"
    sql_type = dtype.simpleString()
    not_near_tie = f"abs({scaled} - rint({scaled})) + abs({scaled}) * 1e-15 < 0.5"
    fast_cast = f"try_cast(try_cast(rint({scaled}) AS BIGINT) * 1e-{dtype.scale}BD AS {sql_type})"
    fallback_cast = f"try_cast({value} AS {sql_type})"
    if apart:
        fallback_cast = (
            f"transform(array({value}), _tie -> try_cast(_tie AS {sql_type}))[0]"
        )
    return F.expr(f"IF({not_near_tie}, {fast_cast}, {fallback_cast})")


def exact_mean(decimal_col: str, scale: int | None = None) -> Column:
    """Return the mean of a decimal column as a double, optionally rounded half away from zero.

    ``avg`` uses doubles for low-precision decimals and keeps only four extra digits otherwise.
    Either can move a mean across a rounding boundary, so the exact sum is divided instead.
    """
    if scale is None:
        return F.expr(f"try_divide(double(sum({decimal_col})), count({decimal_col}))")
    mean = (
        f"try_divide(sum({decimal_col}), CAST(count({decimal_col}) AS DECIMAL(15, 0)))"
    )
    return F.expr(f"double(round({mean}, {scale}))")


def percent(count: str, total: str, *, ties_to_even: bool = False) -> Column:
    """Return ``count`` as a percentage of ``total``, rounding the exact ratio to two decimals."""
    ratio = f"CAST({count} AS DECIMAL(15, 0)) * 100 / CAST({total} AS DECIMAL(15, 0))"
    return F.expr(f"double({'bround' if ties_to_even else 'round'}({ratio}, 2))")
