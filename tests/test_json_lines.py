"""Compare the strict JSON parser with Python's json module. All lines are synthetic, and many are deliberately malformed."""

import json
import random

from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tests.support import create_lines_df, collect_dicts
from winnowry.sources.json_lines import parse_json_objects

SCHEMA = "a STRING, l ARRAY<STRING>, p STRUCT<a: STRING, l: ARRAY<STRING>>, m MAP<STRING, STRUCT<a: STRING>>"
SCALARS = [
    "1",
    "-0",
    "1.50",
    "11971e5",
    "1e999",
    "12345678.5",
    "true",
    "null",
    '""',
    '"x"',
    '"{}"',
    '"[1]"',
    '"=a"',
]
SCALARS += [r'"{"', r'"a\"b\\"', r'"\n1.5"', '"é:"', '"null"']


def random_json_value(chance, depth):
    kind = chance.choice("sssalo" if depth else "o") if depth < 4 else "s"
    if kind == "s":
        return chance.choice(SCALARS)
    if kind == "o":
        keys = chance.sample("alpmA", chance.randrange(4))
        return (
            "{"
            + ", ".join(
                f'"{key}" : {random_json_value(chance, depth + 1)}' for key in keys
            )
            + "}"
        )
    elements = (
        random_json_value(chance, 4 if kind == "l" else depth + 1)
        for _ in range(chance.randrange(3))
    )
    return "[" + ",".join(elements) + "]"


def corrupted(chance, line):
    pos = chance.randrange(len(line) + 1)
    return chance.choice(
        [
            line[:pos],
            line[:pos] + chance.choice("\"'{}[],:x ") + line[pos:],
            line + line,
        ]
    )


def between_fragments(chance, line):
    """Surround the line with random JSON tokens that could close and reopen an enclosing array or object."""
    tokens = [
        "]",
        "[",
        "}",
        "{",
        ",",
        "1",
        "null",
        "{}",
        '],"x":[',
        '],"records":[',
        '],"error":null,"x":[',
        '"a":',
    ]
    prefix, suffix = (
        "".join(chance.choices(tokens, k=chance.randrange(4))) for _ in range(2)
    )
    return prefix + line + suffix


def coerce_to_schema(value, data_type, mismatches):
    if value is None:
        return None
    if isinstance(data_type, StringType) and not isinstance(value, list | dict):
        return json.dumps(value) if isinstance(value, bool) else value
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [
            coerce_to_schema(item, data_type.elementType, mismatches) for item in value
        ]
    if isinstance(data_type, MapType) and isinstance(value, dict):
        return [
            (key, coerce_to_schema(item, data_type.valueType, mismatches))
            for key, item in value.items()
        ]
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: coerce_to_schema(
                value.get(field.name), field.dataType, mismatches
            )
            for field in data_type
        }
    mismatches.append(value)
    return None


def expected_record(line, schema):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            line, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None, False
    mismatches = []
    return coerce_to_schema(
        value if isinstance(value, dict) else None, schema, mismatches
    ), bool(mismatches)


def test_parser_matches_stdlib_json(spark):
    rng = random.Random(1)
    schema = StructType.fromDDL(SCHEMA)
    lines = [random_json_value(rng, 0) for _ in range(4000)]
    lines += [
        mutate(rng, line) for line in lines for mutate in (corrupted, between_fragments)
    ]
    lines += [
        '{"a":1}],"x":[1',
        '],"records":[{"a":1}',
        '{"a":1},{}]}',
        '{"a":1},{"x":[1',
    ]
    lines += [
        None,
        "",
        " ",
        "null",
        "17",
        "[]",
        '[{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        "{},{}",
        '{"a":1}] junk',
        " {} ",
    ]
    lines += ['{"a":1,"a":2}', '{"a":1.50,"pad":"' + 'x\\"' * 50_000 + '"}']
    for row in collect_dicts(
        parse_json_objects(create_lines_df(spark, lines), "line", schema)
    ):
        expected, has_type_mismatch = expected_record(row["line"], schema)
        assert row["misshapen"] == has_type_mismatch, row["line"]
        if has_type_mismatch:
            # Spark drops the entire map if any of its values does not match the schema.
            expected["m"] = row["record"]["m"]
        assert row["record"] == expected, row["line"]
