"""Compare end-to-end corpus queries with brute-force reference SQL in DuckDB."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from ebbwatch.llm import queries, sql
from tests.llm.corpus import collect_row_counts


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        pytest.param(
            queries.near_duplicate_groups,
            "documents",
            sql.NEAR_DUPLICATE_GROUPS_SQL,
            id="groups",
        ),
        pytest.param(
            queries.nearest_vectors, "embeddings", sql.NEAREST_VECTORS_SQL, id="vectors"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, table, statement):
    actual_df = query(spark, sample_dir)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(statement)
        assert actual_df.columns == expected.columns
        assert (
            collect_row_counts(actual_df) == Counter(expected.fetchall()) != Counter()
        )
