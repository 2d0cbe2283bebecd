"""Shared helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row no matter how often ``body`` references it.

    Implemented as ``aggregate`` over an empty array, which unlike ``transform`` does not copy its result.
    """
    return aggregate(array(), value, lambda acc, _: acc, body)


def let_sql(name: str, value: str, body: str) -> str:
    """Build the SQL equivalent of ``let``, binding ``value`` to ``name`` within ``body``.

    Use this for expressions that are too large to build with the Column API.
    """
    return f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"
