"""Parse and write session records as JSON Lines, the format of the archive and of sessionization output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from winnowry.functions.numbers import whole_number
from winnowry.functions.viewing import last_per_item
from winnowry.sources.json_lines import parse_json_objects

IMPRESSION_LISTS = ["popular", "recommended", "recent", "recommendations", "searched"]
INTERACTION_LISTS = ["hover", "queued", "browsed"]
LIST_FIELDS = [*IMPRESSION_LISTS, *INTERACTION_LISTS, "actions"]
ITEM_ENTRY_FIELDS = ["played", "rated", "reviewed"]
COLLECTION_FIELDS = [*LIST_FIELDS, *ITEM_ENTRY_FIELDS]

_STRING_TYPE = StringType()
_REVIEW_SCHEMA = StructType(
    [StructField("rating", _STRING_TYPE), StructField("length", _STRING_TYPE)]
)
SESSION_SCHEMA = StructType(
    [
        *(
            StructField(name, _STRING_TYPE)
            for name in ("user", "session", "start", "end", "kid")
        ),
        *(StructField(name, ArrayType(_STRING_TYPE)) for name in LIST_FIELDS),
        StructField("played", MapType(_STRING_TYPE, _STRING_TYPE)),
        StructField("rated", MapType(_STRING_TYPE, _STRING_TYPE)),
        StructField("reviewed", MapType(_STRING_TYPE, _REVIEW_SCHEMA)),
    ]
)

_ENTRY_FIELDS_FROM_JSON = {
    "played": "x.value AS marker",
    "rated": "x.value AS rating",
    "reviewed": "x.value.rating AS rating, x.value.length AS length",
}
_JSON_FIELDS = {
    "user": "user_id",
    "session": "session_id",
    "start": "string(start_ts)",
    "end": "string(end_ts)",
    "kid": "kid",
    **{name: name for name in LIST_FIELDS},
    "played": "map_from_entries(played)",
    "rated": "map_from_entries(rated)",
    "reviewed": "map_from_arrays(reviewed.item, arrays_zip(reviewed.length, reviewed.rating))",
}


def parse_sessions(lines: DataFrame) -> DataFrame:
    """Validate session JSON and extract its 17 fields. Missing timestamps default to 0 and collections to empty."""

    def parse_epoch_seconds(field: str):
        return whole_number(expr(f"coalesce(record.`{field}`, '0')"), "long")

    known_fields_sql = ", ".join(f"'{name}'" for name in SESSION_SCHEMA.names)
    reason_sql = f"""CASE
        WHEN record IS NULL THEN 'not_json'
        WHEN misshapen THEN 'wrong_shape'
        WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_time'
        WHEN size(array_except(json_object_keys(line), array({known_fields_sql}))) > 0 THEN 'unknown_field'
    END"""
    parsed_df = parse_json_objects(lines, "line", SESSION_SCHEMA)
    return parsed_df.withColumns(
        {"start_ts": parse_epoch_seconds("start"), "end_ts": parse_epoch_seconds("end")}
    ).select(
        *lines.columns,
        expr("record.`user` AS user_id"),
        expr("record.session AS session_id"),
        "start_ts",
        "end_ts",
        expr(
            "CASE record.kid WHEN 'true' THEN true WHEN 'false' THEN false END AS kid"
        ),
        *(expr(f"coalesce(record.{name}, array()) AS {name}") for name in LIST_FIELDS),
        *(
            last_per_item(
                f"transform(map_entries(coalesce(record.{name}, map())), x -> struct(x.key AS item, {fields_sql}))"
            ).alias(name)
            for name, fields_sql in _ENTRY_FIELDS_FROM_JSON.items()
        ),
        expr(reason_sql).alias("reason"),
    )


def write_sessions(sessions_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON object per session. Keys are sorted and an unknown ``kid`` is written as null."""
    output_df = sessions_df.selectExpr(
        *(
            f"{value_sql} AS `{name}`"
            for name, value_sql in sorted(_JSON_FIELDS.items())
        )
    )
    output_df.write.json(path, mode="overwrite", ignoreNullFields=False)
