"""Strict parsing of one JSON object per line, against a schema whose leaf fields are all strings.

By default, ``from_json`` ignores content after the first value, reformats numbers (the title id
``11971e5`` becomes ``1.1971E9``) and reads an object in a string field as a string. Each line is therefore
parsed as the first element of an array whose second element must be a sentinel with a random key. The rare
line whose values may have been altered is reparsed with every scalar quoted and prefixed with a marker.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from winnowry.functions.core import let_sql

_JSON_OPTIONS_SQL = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"
_SENTINEL_KEY = f"k{secrets.token_hex(8)}"
_SCALAR_MARKER = "="
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_SKIP_TO_SCALAR_PATTERN = (
    rf'(?:[\s{{}}\[\]:,]++|null|"{_STRING_BODY_PATTERN}"(?=\s*+:))*+'
)
_NEXT_SCALAR_PATTERN = (
    rf'\G({_SKIP_TO_SCALAR_PATTERN})(?:"({_STRING_BODY_PATTERN})"|([-+.\w]++))'
)

# Matches the start of a leaf parsed from a nested value or a float. An unquoted -0 is only detectable in the raw line.
_ALTERED_LEAF_PATTERN = r'\n(?:[\[{"]|-?\d++\.)'
_NEGATIVE_ZERO_PATTERN = r"-0[\s,\]}]"


def is_json_object(text_col: str) -> Column:
    """Return whether ``text_col`` contains exactly one JSON object and nothing else."""
    return expr(_is_object_sql(text_col))


def parse_json_objects(
    lines_df: DataFrame, text_col: str, schema: StructType
) -> DataFrame:
    """Parse ``text_col`` as JSON, adding the columns ``record`` and ``misshapen``.

    ``record`` is null unless the text is a JSON object. Scalars are preserved verbatim, and a value that does
    not match the schema becomes null. ``misshapen`` flags records with such a schema mismatch.
    """
    fields_sql = ", ".join(
        f"get(frame.{_SENTINEL_KEY}, 0).`{name}` AS `{name}`" for name in schema.names
    )
    result_sql = f"""CASE
        WHEN {_is_single_record_sql("frame")} AND NOT {_may_be_altered_sql(f"get(frame.{_SENTINEL_KEY}, 0)", schema, text_col)}
            THEN struct(struct({fields_sql}) AS record, false AS misshapen)
        WHEN {_is_object_sql(text_col)} THEN {_parse_with_markers_sql(text_col, schema)}
        ELSE struct(NULL AS record, false AS misshapen)
    END"""
    return lines_df.selectExpr(
        "*",
        f"inline(array({let_sql('frame', _parse_wrapped_sql(text_col, schema), result_sql)}))",
    )


def _parse_wrapped_sql(text_sql: str, schema: StructType) -> str:
    record_type = StructType(
        [*schema, StructField(_SENTINEL_KEY, StringType())]
    ).simpleString()
    wrapped_sql = f"""concat('{{"{_SENTINEL_KEY}":[', {text_sql}, ',{{"{_SENTINEL_KEY}":""}}]}}')"""
    return f"from_json({wrapped_sql}, '{_SENTINEL_KEY} ARRAY<{record_type}>, error STRING', {_JSON_OPTIONS_SQL})"


def _is_single_record_sql(wrapper_sql: str) -> str:
    records_sql = f"{wrapper_sql}.{_SENTINEL_KEY}"
    return f"({wrapper_sql}.error IS NULL AND get({records_sql}, 0) IS NOT NULL AND get({records_sql}, 1).{_SENTINEL_KEY} IS NOT NULL)"


def _is_object_sql(text_sql: str) -> str:
    return let_sql(
        "probe",
        _parse_wrapped_sql(text_sql, StructType()),
        _is_single_record_sql("probe"),
    )


def _may_be_altered_sql(record_sql: str, schema: StructType, text_sql: str) -> str:
    leaves_sql = f"concat_ws(chr(10), '', {_leaf_text_sql('parsed', schema)}, '')"
    has_zero_sql = "contains(leaves, concat(chr(10), '0', chr(10)))"
    condition_sql = f"leaves RLIKE r'{_ALTERED_LEAF_PATTERN}' OR ({has_zero_sql} AND {text_sql} RLIKE r'{_NEGATIVE_ZERO_PATTERN}')"
    return let_sql("parsed", record_sql, let_sql("leaves", leaves_sql, condition_sql))


def _parse_with_markers_sql(text_sql: str, schema: StructType) -> str:
    marked_text_sql = f"""regexp_replace({text_sql}, r'{_NEXT_SCALAR_PATTERN}', '$1"{_SCALAR_MARKER}$2$3"')"""
    record_sql = f"get(marked.{_SENTINEL_KEY}, 0)"
    schema_mismatch_sql = f"marked.error IS NOT NULL OR ({_has_unmarked_leaf_sql(record_sql, schema)}) IS TRUE"
    result_sql = f"struct({_strip_markers_sql(record_sql, schema)} AS record, {schema_mismatch_sql} AS misshapen)"
    return let_sql("marked", _parse_wrapped_sql(marked_text_sql, schema), result_sql)


def _leaf_text_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that lists all string leaves of a value as arguments to ``concat_ws``."""
    if isinstance(data_type, StructType):
        return ", ".join(
            _leaf_text_sql(f"{value_sql}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, MapType):
        return _leaf_text_sql(
            f"map_values({value_sql})", ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, StringType
    ):
        return f"transform({value_sql}, x -> concat_ws(chr(10), {_leaf_text_sql('x', data_type.elementType)}))"
    return value_sql


def _has_unmarked_leaf_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that checks whether any leaf lacks the scalar marker, meaning it was a JSON array or object."""
    if isinstance(data_type, StructType):
        return " OR ".join(
            _has_unmarked_leaf_sql(f"{value_sql}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, MapType):
        return _has_unmarked_leaf_sql(
            f"map_values({value_sql})", ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        return f"exists({value_sql}, x -> {_has_unmarked_leaf_sql('x', data_type.elementType)})"
    return f"NOT startswith({value_sql}, '{_SCALAR_MARKER}')"


def _strip_markers_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that strips the scalar markers from a value. Unmarked leaves become null."""
    if isinstance(data_type, StructType):
        field_exprs = (
            f"{_strip_markers_sql(f'{value_sql}.`{field.name}`', field.dataType)} AS `{field.name}`"
            for field in data_type
        )
        return f"CASE WHEN {value_sql} IS NOT NULL THEN struct({', '.join(field_exprs)}) END"
    if isinstance(data_type, MapType):
        return f"transform_values({value_sql}, (key, x) -> {_strip_markers_sql('x', data_type.valueType)})"
    if isinstance(data_type, ArrayType):
        return f"transform({value_sql}, x -> {_strip_markers_sql('x', data_type.elementType)})"
    return f"CASE WHEN startswith({value_sql}, '{_SCALAR_MARKER}') THEN substr({value_sql}, 2) END"
