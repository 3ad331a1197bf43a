"""Tests that each corpus query with an SQL definition returns the same result as that SQL."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plantgauge.llm import queries
from plantgauge.llm.tables import CORPUS_TABLES
from plantgauge.queries import sql_definition
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def rough_corpus(small_data, tmp_path_factory):
    """Copy the sample tables, adding duplicate rows and variants with each column set to null in turn."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in CORPUS_TABLES:
        table = pq.read_table(f"{small_data}/{name}.parquet")
        sample_rows = table.slice(0, 3).to_pylist()
        dirty_rows = sample_rows + [
            {**row, column: None}
            for row in sample_rows
            for column in table.column_names
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(dirty_rows, table.schema)]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.benchmark_contamination,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.rule_verdicts,
    ],
)
def test_query_matches_sql_definition(spark, rough_corpus, query):
    assert_matches_sql(query(spark, rough_corpus), sql_definition(query), rough_corpus)
