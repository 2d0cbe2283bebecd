"""Strict numeric parsing for unvalidated strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from winnowry.functions.core import ColumnOrName, as_column

_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def whole_number(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an optionally signed integer, allowing surrounding spaces. Returns null on invalid input or overflow."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def finite_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double. Unlike a cast, returns null for ``NaN``, ``Inf``, ``1d`` or ``0x1p3``."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
