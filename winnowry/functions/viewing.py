"""Column expressions for session record fields."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from winnowry.functions.core import ColumnOrName, as_column, let_sql


def last_per_item(entries_sql: str) -> Column:
    """Deduplicate entries by ``item``, keeping the last occurrence, and sort by item.

    ``entries_sql`` is a SQL expression for an array of structs.
    """
    sorted_sql = "sort_array(transform(given, (entry, i) -> struct(entry.item AS item, i AS i, entry AS entry)))"
    keep_last_sql = (
        "filter(sorted, (this, i) -> NOT this.item <=> get(sorted, i + 1).item).entry"
    )
    deduplicate_sql = (
        f"IF(size(given) < 2, given, {let_sql('sorted', sorted_sql, keep_last_sql)})"
    )
    return expr(let_sql("given", entries_sql, deduplicate_sql))


def engaged_items() -> Column:
    """Return the sorted, distinct titles that were played, rated or reviewed in a session record."""
    return expr(
        "sort_array(array_distinct(concat(played.item, rated.item, reviewed.item)))"
    )


def audience(kid: ColumnOrName) -> Column:
    """Map the kid flag to ``kid`` (true), ``adult`` (false) or ``unknown`` (null)."""
    kid = as_column(kid)
    return when(kid, "kid").when(~kid, "adult").otherwise("unknown")
