"""Lookup joins that handle lookup tables of any size and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, pmod, struct, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from winnowry.workspace import checkpoint, get_shuffle_task_count

_SLOT_BYTES = 8
_SALTS_PER_TASK = 2


def _variable_length_bytes_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression estimating a value's size in bytes, excluding its fixed-width slot in the row."""
    if isinstance(data_type, StructType):
        field_sizes = (
            _variable_length_bytes_sql(f"{value_sql}.`{field.name}`", field.dataType)
            for field in data_type
        )
        return " + ".join([str(_SLOT_BYTES * (len(data_type) + 1)), *field_sizes])
    if isinstance(data_type, MapType):
        keys_size = _variable_length_bytes_sql(
            f"map_keys({value_sql})", ArrayType(data_type.keyType)
        )
        return f"{keys_size} + {_variable_length_bytes_sql(f'map_values({value_sql})', ArrayType(data_type.valueType))}"
    if isinstance(data_type, ArrayType):
        element_size = (
            f"{_SLOT_BYTES} + {_variable_length_bytes_sql('x', data_type.elementType)}"
        )
        return f"coalesce(aggregate({value_sql}, {2 * _SLOT_BYTES}L, (total, x) -> total + {element_size}), 0)"
    return (
        f"coalesce(octet_length({value_sql}), 0)"
        if isinstance(data_type, StringType | BinaryType)
        else "0"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a table against ``spark.sql.autoBroadcastJoinThreshold``. It is read once for that."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    struct_df = df.select(struct("*").alias("whole"))
    return (
        struct_df.selectExpr(
            f"coalesce(sum({_variable_length_bytes_sql('whole', df.schema)}), 0)"
        ).first()[0]
        <= threshold
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Run an inner or left join, broadcasting ``lookup_df`` if it is small and otherwise salting hot keys in ``df``.

    Materialize ``lookup_df`` first, since estimating its size takes an extra scan. When looping over tables of
    the same size, call ``fits_broadcast`` once and pass the result as ``small``. The salt is a hash of the
    ``salt_by`` columns, which default to all columns of ``df``.
    """
    if fits_broadcast(lookup_df) if small is None else small:
        return df.join(broadcast(lookup_df), list(on), how)
    return _salted_join(df, lookup_df, list(on), how, salt_by or df.columns)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str, salt_by: Sequence[str]
) -> DataFrame:
    key_counts_df = checkpoint(df.groupBy(*on).agg(count("*").alias("_rows")))
    total_rows = key_counts_df.agg(F.sum("_rows")).first()[0] or 0
    rows_per_salt = (
        total_rows // (_SALTS_PER_TASK * get_shuffle_task_count(df.sparkSession)) + 1
    )
    # Safe to broadcast: at most _SALTS_PER_TASK keys per shuffle task can exceed rows_per_salt.
    hot_keys_df = broadcast(
        key_counts_df.filter(f"_rows > {rows_per_salt}").selectExpr(
            *on, f"ceil(_rows / {rows_per_salt}) AS _salts"
        )
    )
    salt = pmod(xxhash64(*salt_by), expr("coalesce(_salts, 1)"))
    salted_df = df.join(hot_keys_df, on, "left").select(
        *df.columns, salt.alias("_salt")
    )
    exploded_salts = expr("explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt")
    replicated_df = lookup_df.join(hot_keys_df, on, "left").select(
        *lookup_df.columns, exploded_salts
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
