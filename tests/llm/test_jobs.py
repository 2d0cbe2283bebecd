import duckdb
import pytest

from tests.support import assert_same_rows
from winnowry import cli, definitions
from winnowry.llm import jobs


@pytest.mark.parametrize("name", sorted(definitions.names() & set(jobs.__all__)))
def test_cli_job_matches_sql_definition(spark, data, tmp_path, name):
    cli.main(
        [name, data, "--result", str(tmp_path)],
        {job_name: getattr(jobs, job_name) for job_name in jobs.__all__},
    )
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.read_parquet(f"{data}/{table}.parquet").create_view(table)
    expected = (
        connection.sql(definitions.build_query(name)).to_arrow_table().to_pylist()
    )
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)
