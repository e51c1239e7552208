"""Column expressions for reading measurements, weights, cell indices and rounding.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and is evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataspark.schema import CONFIDENCE_WEIGHTS

# Readable measurement text (after trimming spaces): a plain decimal number (optional
# sign, digits with an optional point and digits on at least one side, optional
# exponent), or in any letter case NaN (unsigned) or a signed infinity. One pattern,
# so each value is matched once.
READABLE_NUMBER_PATTERN = (
    r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf(?:inity)?))\z"
)

_INF = float("inf")


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim_spaces(c: Column) -> Column:
    return F.trim(c)


def read_number(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """Read a measurement as a double.

    Text is trimmed of surrounding spaces and must be a plain decimal number, NaN or a
    signed infinity (any letter case); anything else, such as decimal commas, ``n/a``
    or ``#VALUE!``, becomes null. Columns that are already numeric are widened to double.
    """
    col = _as_column(c)
    if data_type is not None and isinstance(data_type, T.NumericType):
        return col.cast("double")
    text = _trim_spaces(col.cast("string"))
    return F.when(text.rlike(READABLE_NUMBER_PATTERN), text.try_cast("double"))


def is_nan_value(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """True when a measurement is NaN: the double NaN, or the text 'NaN' in any case."""
    col = _as_column(c)
    if data_type is not None and isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.isnan(col)
    if data_type is not None and isinstance(data_type, T.NumericType):
        return F.lit(False)
    return F.lower(_trim_spaces(col.cast("string"))) == F.lit("nan")


def is_finite(c: Column) -> Column:
    """True for a finite double; null stays null, NaN and infinities are false."""
    return F.abs(c) < F.lit(_INF)


def confidence_weight(c: Column | str, weights: dict[str, float] | None = None) -> Column:
    """Weight of a confidence code; exact match on the code, 0.0 for anything else."""
    col = _as_column(c)
    expr = None
    for code, weight in (weights or CONFIDENCE_WEIGHTS).items():
        cond = col == F.lit(code)
        expr = F.when(cond, F.lit(float(weight))) if expr is None else expr.when(cond, F.lit(float(weight)))
    return expr.otherwise(F.lit(0.0))


def bin_index(c: Column | str, size: float) -> Column:
    """Cell index of a coordinate: quotient by ``size`` truncated toward zero as int.

    Null when the input is null, NaN or infinite, or the quotient leaves the int range.
    Truncation (not floor) means the cell at zero spans both signs.
    """
    return (_as_column(c) / F.lit(float(size))).try_cast(T.IntegerType())


def to_decimal(c: Column | str, scale: int, precision: int = 10) -> Column:
    """Round half up from the value's shortest decimal form into ``decimal(precision, scale)``.

    Values that do not fit become null.
    """
    return _as_column(c).try_cast(T.DecimalType(precision, scale))


def exact_mean(c: Column | str) -> Column:
    """Mean from an exact decimal sum, so that no order of summation changes it.

    Where a value has no such decimal form (very large or infinite), the plain mean counts.
    """
    value = _as_column(c)
    exact = value.try_cast(T.DecimalType(28, 10))
    return F.when(F.count(exact) == F.count(value), F.avg(exact).cast("double")).otherwise(F.avg(value))


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round a double half up to ``scale`` places, staying double."""
    return F.round(_as_column(c), scale)


def column_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType
