"""Test the pruned top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm import queries, top_k
from tests.llm.corpus import collect_row_counts, write

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "score": pa.string()}
)


def brute_force_top_k(
    query_rows: list[tuple], candidates: list[tuple], k: int
) -> Counter:
    scores = defaultdict(dict)
    for query_id, query in query_rows:
        for vec_id, vector in candidates:
            if vec_id != query_id:
                score = sum(a * b for a, b in zip(query, vector))
                scores[query_id][vec_id] = max(
                    score, scores[query_id].get(vec_id, score)
                )
    return Counter(
        (query_id, rank, *match)
        for query_id, candidate_scores in scores.items()
        for rank, match in enumerate(
            sorted(candidate_scores.items(), key=lambda item: (-item[1], item[0]))[:k],
            1,
        )
    )


def generate_skewed_vectors(n: int) -> list[tuple]:
    rng = np.random.default_rng(7)
    vectors = (
        rng.normal(size=(n, 8)) * [9, 6, 4, 2, 1, 1, 1, 1] * rng.lognormal(size=(n, 1))
    )
    return list(enumerate(vectors.astype(int).tolist()))


@pytest.mark.parametrize("block_values", [top_k.BLOCK_VALUES, 300])
def test_search_handles_ties_zero_vectors_and_duplicate_ids(spark, block_values):
    rows = generate_skewed_vectors(2000) + [(n, [50, 1]) for n in range(2000, 2700)]
    rows += [(3000, [0] * 8), (3050, []), rows[0], (100, [-90, 0, 3])]
    vectors_df = spark.createDataFrame(
        [*rows, (None, [999]), (3100, None)], "vec_id long, vector array<long>"
    )
    result_df = top_k.search_top_k(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, 5, block_values
    )
    assert collect_row_counts(result_df) == brute_force_top_k(
        [row for row in rows if row[0] % 50 == 0], rows, 5
    )


def test_bounds_prune_most_exact_dot_products(monkeypatch):
    product_counts, compute_scores = [], top_k._scores
    monkeypatch.setattr(
        top_k,
        "_scores",
        lambda *args: product_counts.append(len(args[1])) or compute_scores(*args),
    )
    table = pa.table(
        list(map(list, zip(*generate_skewed_vectors(20_000)))), ["vec_id", "vector"]
    )
    top_k.TileSearch(np.eye(8), n_head=3, k=5).run(table[:100], table)
    assert sum(product_counts) < 0.05 * 100 * 20_000


def test_quantizes_embeddings_and_skips_invalid_vectors(spark, tmp_path):
    valid_vectors = {0: [0.5, -0.001], 50: [-0.25, 0.75], 7: [-1.0, -1.0]}
    invalid_vectors = {
        100: None,
        150: [None, 1.0],
        8: [math.nan, 1.0],
        9: [math.inf, 1.0],
        10: [3e38, 0.0],
    }
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in (valid_vectors | invalid_vectors).items()
    ]
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in valid_vectors.items()
    ]
    result_df = queries.nearest_vectors(
        spark, write(tmp_path, "embeddings", rows, EMBEDDING_SCHEMA)
    )
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert collect_row_counts(result_df) == brute_force_top_k(
        quantized_rows[:2], quantized_rows, 5
    )


def test_handles_empty_input(spark, tmp_path):
    assert not queries.nearest_vectors(
        spark, write(tmp_path, "embeddings", [], EMBEDDING_SCHEMA)
    ).collect()
