"""Input table definitions, path resolution, and batch and streaming readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id
from pyspark.sql.types import StructType

from winnowry import filesystem
from winnowry.operators.joins import lookup_join
from winnowry.operators.ordering import with_exclusive_prefix_sums
from winnowry.workspace import checkpoint, materialize, get_shuffle_task_count

# Caps the micro-batch size, so that little work is lost if a stream stops while processing a backlog.
MAX_BATCH_BYTES_SETTING = "spark.winnowry.maxBatchBytes"
_BATCH_BYTES_PER_TASK = 128 * 1024 * 1024
# By default the file source ignores files more than a week older than the newest one.
_NO_AGE_LIMIT = "36500d"

# Inputs in this size range produce too few splits to parse in parallel on all cores.
_REPARTITION_MIN_BYTES = 256 * 1024
_REPARTITION_MAX_BYTES_PER_CORE = 8 * 1024 * 1024


@dataclass(frozen=True)
class Table:
    """An input table. ``row_id`` is the unique key column, set only for tables with text to parse."""

    name: str
    schema: str = "line_id BIGINT, line STRING"
    row_id: str | None = "line_id"

    @property
    def holds_lines(self) -> bool:
        return self.row_id == "line_id"


EVENT_LOG = Table(
    "event_log", "line_id BIGINT, server STRING, received_at TIMESTAMP, line STRING"
)
SESSION_LINES = Table("session_lines")
FLIGHT_LINES = Table("flight_lines")
FLOWER_LINES = Table("flower_lines")
PASSENGER_LINES = Table("passenger_lines")
LEXICON_LINES = Table("lexicon_lines")
LEXICON_EXTRAS = Table("lexicon_extras", "bucket STRING, term STRING", None)
MESSAGES = Table(
    "messages", "message_id BIGINT, arrived_at TIMESTAMP, text STRING", "message_id"
)
PREDICTION_LOG = Table(
    "prediction_log",
    "case_id BIGINT, model STRING, prediction DOUBLE, label DOUBLE",
    None,
)

# Maps each raw line table to the table of corrections submitted for its individual lines.
REPAIR_TABLES = {
    table: Table(
        f"{table.name.partition('_')[0]}_repairs",
        "repair_id BIGINT, line_id BIGINT, line STRING",
        None,
    )
    for table in (
        EVENT_LOG,
        SESSION_LINES,
        FLIGHT_LINES,
        FLOWER_LINES,
        PASSENGER_LINES,
        LEXICON_LINES,
    )
}

TABLES = (
    EVENT_LOG,
    SESSION_LINES,
    FLIGHT_LINES,
    FLOWER_LINES,
    PASSENGER_LINES,
    LEXICON_LINES,
    LEXICON_EXTRAS,
    MESSAGES,
    PREDICTION_LOG,
    *REPAIR_TABLES.values(),
)


def is_socket(source: str) -> bool:
    return source.startswith("tcp://")


def find_table(spark: SparkSession, data_dir: str, table: Table) -> str | None:
    """Return the path of ``NAME.parquet`` or ``NAME`` in ``data_dir``, or None if neither exists."""
    candidates = (
        f"{data_dir.rstrip('/')}/{table.name}{suffix}" for suffix in (".parquet", "")
    )
    return next((path for path in candidates if filesystem.exists(spark, path)), None)


def require_table(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Like ``find_table``, but raise if the table is missing. For multi-table jobs, which need a data directory."""
    path = find_table(spark, data_dir, table)
    if path is None:
        raise FileNotFoundError(f"{data_dir} holds no table named {table.name}")
    return path


def read_table(
    spark: SparkSession, source: str, table: Table, numbered: bool = True
) -> DataFrame:
    """Read a table from a data directory, or directly from ``source``: a file, a directory or a glob.

    Besides Parquet, raw line tables may be plain text and other tables may be TSV. Jobs that do not use
    ``line_id`` can pass ``numbered=False`` to avoid materializing text input just to assign line ids.
    """
    path = _resolve_table_path(spark, source, table)
    if _is_parquet(spark, path):
        df = spark.read.schema(table.schema).parquet(path)
    elif table.holds_lines and numbered:
        df = read_lines(spark, path)
    elif table.holds_lines:
        return spark.read.text(path, recursiveFileLookup=True).selectExpr(
            "bigint(NULL) AS line_id", "value AS line"
        )
    else:
        df = spark.read.csv(path, table.schema, sep="\t", quote="", mode="FAILFAST")
    return _repartition_small_input(df, table, path)


def stream_table(
    spark: SparkSession, source: str, table: Table, spread: bool = True
) -> DataFrame:
    """Read a table as a stream; files added to its directory are picked up in later micro-batches.

    Text files yield ``file, block, line``, the input to ``assign_line_ids``. An empty directory is treated as text
    unless its name ends in ``.parquet``.

    With ``spread``, a small Parquet table is repartitioned across the cores. Disable it if the job does no parsing.
    """
    path = _resolve_table_path(spark, source, table)
    batch_bytes = spark.conf.get(
        MAX_BATCH_BYTES_SETTING, None
    ) or _BATCH_BYTES_PER_TASK * get_shuffle_task_count(spark)
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_NO_AGE_LIMIT
    )
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    parent, separator, name = path.rpartition("/")
    is_file = filesystem.find_data_file(spark, path) == name
    pattern = f"{parent}{separator}{{{name}}}" if is_file else path
    if not _is_parquet(spark, path):
        return _select_lines_with_file_metadata(reader.text(pattern))
    df = reader.schema(table.schema).parquet(pattern)
    return _repartition_small_input(df, table, path) if spread else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id, line``, with consecutive ids starting at 1 across files in path order."""
    return assign_line_ids(
        _select_lines_with_file_metadata(
            spark.read.text(path, recursiveFileLookup=True)
        )
    )


def assign_line_ids(scanned_df: DataFrame) -> DataFrame:
    """Assign a sequential ``line_id`` to ``file, block, line`` rows that come directly from a file scan.

    The ids do not depend on how Spark splits the files, so they can break ties and seed random splits.
    """
    lines_df = materialize(
        scanned_df.withColumn("counter", monotonically_increasing_id())
    )
    splits_df = lines_df.groupBy("file", "block").agg(
        count("*").alias("n_lines"), F.min("counter").alias("first")
    )
    splits_df = with_exclusive_prefix_sums(
        checkpoint(splits_df), [], ["file", "block"], lines_before="n_lines"
    )
    offsets_df = checkpoint(
        splits_df.selectExpr("file", "block", "lines_before + 1 - first AS offset")
    )
    joined_df = lookup_join(
        lines_df, offsets_df, ["file", "block"], salt_by=["counter"]
    )
    return joined_df.selectExpr("counter + offset AS line_id", "line")


def _select_lines_with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def _resolve_table_path(spark: SparkSession, source: str, table: Table) -> str:
    """Resolve the table's path. Raise on the wrong table, which an explicit schema would silently read as nulls."""
    path = source.rstrip("/")
    if any(find_table(spark, path, candidate) for candidate in (table, *TABLES)):
        return require_table(spark, path, table)
    name_matches = path.rpartition("/")[2].removesuffix(".parquet") == table.name
    if not name_matches and _is_parquet(spark, path):
        required_columns = (
            ["line_id", "line"]
            if table.holds_lines
            else StructType.fromDDL(table.schema).names
        )
        if missing_columns := set(required_columns) - set(
            spark.read.parquet(path).columns
        ):
            raise ValueError(
                f"{path} is no {table.name} table: it lacks {', '.join(sorted(missing_columns))}"
            )
    return path


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return path.endswith(".parquet") or (
        filesystem.find_data_file(spark, path) or ""
    ).endswith(".parquet")


def _repartition_small_input(df: DataFrame, table: Table, path: str) -> DataFrame:
    if table.row_id is None:
        return df
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if (
        _REPARTITION_MIN_BYTES
        <= filesystem.size_in_bytes(spark, path)
        < n_cores * _REPARTITION_MAX_BYTES_PER_CORE
    ):
        return df.repartition(n_cores, table.row_id)
    return df
