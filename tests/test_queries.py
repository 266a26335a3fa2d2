from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

from ebbtide.queries import get_query_catalog, get_reference_sql
from tests.support.compare import assert_rows_equal

QUERIES = get_query_catalog()


@pytest.fixture(scope="module", params=["stored", "empty"])
def tables(request, data_dir, tmp_path_factory):
    """Return the directory of the smallest stored dataset, or of empty tables with the same schemas."""
    stored_dir = data_dir / "sf0.001"
    if request.param == "stored":
        return stored_dir
    empty_tables_dir = tmp_path_factory.mktemp("empty", numbered=False)
    for table_path in stored_dir.glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), empty_tables_dir / table_path.name
        )
    return empty_tables_dir


@pytest.fixture(scope="module")
def database(tables):
    with duckdb.connect() as connection:
        for table_path in tables.glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        yield connection


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run the selected queries concurrently, since a single query on such small tables leaves most cores idle."""
    query_names = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, str(tables)).toArrow(), QUERIES[name]
            )
            for name in dict.fromkeys(query_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(tables, results, database, name):
    result = results[name].result()
    expected = database.sql(get_reference_sql(QUERIES[name]))
    assert result.column_names == expected.columns
    assert result.num_rows or tables.name == "empty"
    assert_rows_equal(
        [tuple(row.values()) for row in result.to_pylist()],
        expected.fetchall(),
        tolerance=1e-9,
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not get_reference_sql(query)]
)
def test_query_without_reference_sql_returns_rows_unless_input_is_empty(
    tables, results, name
):
    assert (results[name].result().num_rows == 0) == (tables.name == "empty")
