"""Schema and parsers for the video site's JSON event log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from winnowry.functions.dates import epoch_seconds
from winnowry.sources.json_lines import is_json_object, parse_json_objects
from winnowry.sources.parsing import with_pushdown_barrier

# Map each canonical column name to the aliases logged by the web servers, in order of precedence.
ENVELOPE_FIELDS = {
    "user_id": ["user"],
    "session_id": ["sessionID", "session_id"],
    "time_text": ["createdAt", "craetedAt", "created_at"],
    "type": ["type"],
}
PAYLOAD_FIELDS = {
    "item": ["itemId", "item_id"],
    "sub_action": ["subAction"],
    "new_mode": ["new"],
    "marker": ["marker"],
    "rating": ["rating"],
    "length": ["length"],
}
PAYLOAD_LISTS = ["popular", "recommended", "recent", "recs", "results"]

EVENT_COLUMNS = [
    "line_id",
    "repaired",
    "user_id",
    "session_id",
    "ts",
    "type",
    *PAYLOAD_FIELDS,
    *PAYLOAD_LISTS,
]


def _build_string_fields(field_aliases: dict[str, list[str]]) -> list[StructField]:
    return [
        StructField(alias, StringType())
        for aliases in field_aliases.values()
        for alias in aliases
    ]


_PAYLOAD_SCHEMA = StructType(
    _build_string_fields(PAYLOAD_FIELDS)
    + [StructField(name, ArrayType(StringType())) for name in PAYLOAD_LISTS]
)
EVENT_SCHEMA = StructType(
    [*_build_string_fields(ENVELOPE_FIELDS), StructField("payload", _PAYLOAD_SCHEMA)]
)

# The schema cannot distinguish an empty payload from one with only unknown fields, so reparse those as maps.
_IS_EMPTY_PAYLOAD_SQL = " AND ".join(
    [
        "record.payload IS NOT NULL",
        *(f"record.payload.`{name}` IS NULL" for name in _PAYLOAD_SCHEMA.names),
        "size(from_json(json, 'payload MAP<STRING, STRING>').payload) <=> 0",
    ]
)


def _coalesce_aliases(parent: str, field_aliases: dict[str, list[str]]) -> list[str]:
    return [
        f"coalesce({', '.join(f'{parent}.`{alias}`' for alias in aliases)}) AS {name}"
        for name, aliases in field_aliases.items()
    ]


def repair_quotes(lines: DataFrame) -> DataFrame:
    """Add a ``json`` column with doubled quotes collapsed, and a ``repaired`` flag.

    Lines that are already valid JSON objects are left unchanged, because ``""`` there denotes an empty string.
    """
    flagged = lines.withColumn(
        "repaired", col("line").contains('""') & ~is_json_object("line")
    )
    return flagged.withColumn(
        "json", expr("""IF(repaired, replace(line, '""', '"'), line)""")
    )


def parse_events(lines: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse each log line into event columns, normalizing field aliases to their canonical names.

    ``is_json`` is false if the line is not a JSON object even after repair, and ``empty_payload`` is
    true if the payload has no fields.
    """
    events = parse_json_objects(repair_quotes(lines), "json", EVENT_SCHEMA).selectExpr(
        *lines.columns,
        "repaired",
        "record IS NOT NULL AS is_json",
        f"{_IS_EMPTY_PAYLOAD_SQL} AS empty_payload",
        *_coalesce_aliases("record", ENVELOPE_FIELDS),
        *_coalesce_aliases("record.payload", PAYLOAD_FIELDS),
        *(f"record.payload.{name}" for name in PAYLOAD_LISTS),
    )
    return with_pushdown_barrier(
        events, ts=epoch_seconds("time_text", time_formats)
    ).drop("time_text")


def parse_json_events(lines: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Return one row of event columns for each line that is a JSON object."""
    return parse_events(lines, time_formats).filter("is_json").select(*EVENT_COLUMNS)


def explode_field_aliases(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per non-null alias (``spelling``) of each ``field`` that has multiple aliases."""
    alias_exprs = [
        f"nvl2({parent}.`{alias}`, struct('{aliases[0]}' AS field, '{alias}' AS spelling), NULL)"
        for parent, field_aliases in (
            ("record", ENVELOPE_FIELDS),
            ("record.payload", PAYLOAD_FIELDS),
        )
        for aliases in field_aliases.values()
        for alias in aliases
        if len(aliases) > 1
    ]
    records = parse_json_objects(repair_quotes(lines), "json", EVENT_SCHEMA)
    return records.selectExpr(
        *lines.columns, f"inline(array({', '.join(alias_exprs)}))"
    ).filter("field IS NOT NULL")
