"""Compare jobs that have a short SQL equivalent against that query, run in DuckDB on the sample tables."""

from pathlib import Path

import duckdb
import pytest

from tallywire import plans, streaming
from tallywire.cli import discover_jobs
from tallywire.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, arrow_to_dicts, collect_tuples

SQL_FILES = (
    path
    for package in (plans, streaming)
    for path in Path(package.__file__).parent.glob("sql/*.sql")
)
SQL_PATHS = {path.stem: path for path in sorted(SQL_FILES)}


@pytest.fixture(scope="module")
def database(sample_network):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_network.folder}/{name}.parquet'"
            )
        yield connection


@pytest.mark.parametrize("job", SQL_PATHS)
def test_job_matches_reference_query(spark, sample_network, database, job):
    expected = arrow_to_dicts(database.sql(SQL_PATHS[job].read_text()).to_arrow_table())
    assert expected
    assert_same_rows(
        collect_tuples(discover_jobs()[job](spark, sample_network.folder)),
        [tuple(row.values()) for row in expected],
    )
