import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ebbtide.llm import queries
from tests.support.compare import assert_rows_equal

REFERENCE_SQL_BY_QUERY = {
    queries.deduplicated_lines: queries.DEDUPLICATED_LINES_SQL,
    queries.vector_groups: queries.VECTOR_GROUPS_SQL,
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.fixture(scope="module")
def tables(data_dir, tmp_path_factory):
    """Stage the stored documents and embeddings, duplicating some vectors because few are near-duplicates."""
    tables_dir = tmp_path_factory.mktemp("corpus")
    (tables_dir / "documents.parquet").symlink_to(
        data_dir / "sf0.01" / "documents.parquet"
    )
    vectors = pq.read_table(data_dir / "sf0.01" / "embeddings.parquet")
    duplicates = vectors.set_column(0, "vec_id", pc.subtract(-1, vectors["vec_id"]))[
        :40
    ]
    pq.write_table(
        pa.concat_tables([vectors, duplicates]), tables_dir / "embeddings.parquet"
    )
    return tables_dir


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tables, query):
    with duckdb.connect() as connection:
        for table_path in tables.glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result_df = query(spark, str(tables))
        expected = connection.sql(REFERENCE_SQL_BY_QUERY[query])
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_pseudonyms_use_secret_from_session_config(spark, tables):
    default_secret_df = queries.pseudonymised_documents(spark, str(tables))
    spark.conf.set(queries.PSEUDONYM_SECRET_SETTING, "made up for the test")
    custom_secret_df = queries.pseudonymised_documents(spark, str(tables))
    spark.conf.unset(queries.PSEUDONYM_SECRET_SETTING)
    pairs = list(
        zip(sorted(default_secret_df.collect()), sorted(custom_secret_df.collect()))
    )
    assert any(default.n_pseudonyms for default, _ in pairs)
    assert all(
        default.spans == custom.spans
        and (default.text != custom.text) == bool(default.spans)
        for default, custom in pairs
    )
