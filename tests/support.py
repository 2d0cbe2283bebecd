"""Helpers for building small test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from winnowry import definitions
from winnowry.sources import tables

TABLES = {table.name: table for table in tables.TABLES}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def append_rows(data_dir, table_name, rows):
    """Append row tuples to a table as a new Parquet file and return the data directory."""
    columns = [column.split() for column in TABLES[table_name].schema.split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        part_file,
    )
    return str(data_dir)


def append_lines(data_dir, table_name, lines):
    return append_rows(data_dir, table_name, enumerate(lines, start=1))


def make_flight(
    day="2007,1,25",
    weekday=4,
    time=1100,
    delay=-8,
    origin="ORD",
    distance=719,
    cancelled=0,
):
    """Return a synthetic flight record as a CSV line."""
    return f'{day},{weekday},,{time},,,"Air, Line",,,,,,,{delay},{origin},QZK,{distance},,,{cancelled}'


def read_table_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def create_lines_df(spark, lines):
    return spark.createDataFrame(
        list(enumerate(lines, start=1)), "line_id BIGINT, line STRING"
    )


def read_output_lines(output_dir):
    part_files = Path(output_dir).glob("part-*")
    return sorted(
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").split("\n")[:-1]
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def run_reference_query(data_dir, query_name):
    """Run the named SQL definition against ``data_dir`` in DuckDB and return an Arrow table."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection.sql(definitions.build_query(query_name)).to_arrow_table()


def reference_rows(data_dir, query_name):
    return run_reference_query(data_dir, query_name).to_pylist()


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or list of dicts matches a list of dicts, ignoring row order and floating-point error."""

    def sort_key(row):
        return repr(
            [
                f"{value + 0.0:.6g}" if isinstance(value, float) else value
                for _, value in sorted(row.items())
            ]
        )

    actual = actual if isinstance(actual, list) else collect_dicts(actual)
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert left.keys() == right.keys()
        assert all(
            _values_match(left[name], right[name]) for name in left
        ), f"{left} != {right}"


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
