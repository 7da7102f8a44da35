"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from ebbwatch.llm import components, jaccard, token_groups
from tests.llm.corpus import (
    collect_row_counts,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_edge_case_rows,
    words,
)


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words(text)
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def linked(left: frozenset, right: frozenset, threshold_percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def brute_force_jaccard(
    rows: list[dict], settings: jaccard.SimilarityJoinSettings
) -> Counter:
    shingle_sets = [shingles(row["text"], settings.shingle_words) for row in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if groups[a] is not groups[b] and linked(
            shingle_sets[a], shingle_sets[b], settings.percent
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    component_ids = [
        min({rows[n]["doc_id"] for n in group} - {None}, default=None)
        for group in groups
    ]
    return Counter(
        zip((row["doc_id"] for row in rows), map(len, shingle_sets), component_ids)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = generate_text(rng, 1)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(5)
    base_text = generate_text(rng, 120)
    header = generate_text(rng, 30)
    long_text = generate_text(rng, 20_000)
    texts = [apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(80)]
    texts += [f"{header} {generate_text(rng, rng.randrange(12))}" for _ in range(40)]
    edit_chain = [generate_text(rng, 60)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    exactly_at_threshold = ["a b c d e f g", "a b c d e f g h"]
    below_threshold = ["k l m n o p", "k l m n o p q"]
    texts += [
        *edit_chain,
        *exactly_at_threshold,
        *below_threshold,
        "Few words",
        "few\tWORDS",
        "few",
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 99)]
    rng.shuffle(texts)
    return with_edge_case_rows(make_document_rows(texts))


@pytest.mark.parametrize(
    "settings",
    [
        jaccard.SimilarityJoinSettings(),
        jaccard.SimilarityJoinSettings(group_tokens=500, block_bytes=4000),
        jaccard.SimilarityJoinSettings(shingle_words=1, percent=60, group_tokens=200),
    ],
)
def test_components_match_brute_force(spark, rows, settings):
    assert collect_row_counts(
        jaccard.assign_components(create_documents_df(spark, rows), settings)
    ) == brute_force_jaccard(rows, settings)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows):
    rows = make_document_rows(row["text"] for row in rows)
    shingle_sets = [shingles(row["text"], 5) for row in rows]
    set_ids = [
        shingle_sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(shingle_sets)
    ]
    join_result = jaccard.find_similar_pairs(
        create_documents_df(spark, rows),
        jaccard.SimilarityJoinSettings(group_tokens=2000),
    )
    assert collect_row_counts(join_result.members) == Counter(enumerate(set_ids))
    assert collect_row_counts(join_result.pairs) == Counter(
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(set(set_ids)), 2)
        if linked(shingle_sets[a], shingle_sets[b], 75)
    )


def test_deduplication_keeps_one_unchanged_row_per_component(spark):
    duplicate_text = "a b c d e f g h"
    unique_text = "something else entirely"
    input_rows = [
        (7, duplicate_text),
        (3, duplicate_text + " i"),
        (3, duplicate_text + " i"),
        (None, duplicate_text),
        (3, unique_text),
        (8, None),
        (9, None),
    ]
    docs = create_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in input_rows]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [(3, duplicate_text + " i"), (3, unique_text), (8, None), (9, None)]
    )


def test_handles_empty_input(spark):
    assert not jaccard.assign_components(create_documents_df(spark, [])).count()


def test_long_path_forms_one_connected_component(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = spark.createDataFrame(
        [*zip(path, path[1:]), (100, 101), (101, 100), (200, 200)]
    )
    assert collect_row_counts(components.roots(edges)) == Counter(
        [*((node, 0) for node in range(1, 40)), (101, 100)]
    )


def test_shared_passage_and_large_cluster_yield_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(7)
    passage = generate_text(rng, 84)
    base_text = generate_text(rng, 200)
    dissimilar_texts = [
        f"{passage} {' '.join(f'{n}-{word}' for word in range(20))}" for n in range(300)
    ]
    rows = make_document_rows(
        [
            base_text,
            *(apply_random_edits(rng, base_text, 2) for _ in range(300)),
            *dissimilar_texts,
        ]
    )
    recorded_counts = []
    find_candidate_pairs = token_groups._meetings

    def spy_on_candidate_pairs(groups, percent):
        recorded_counts.append(
            (groups.count(), find_candidate_pairs(groups, percent).count())
        )
        return find_candidate_pairs(groups, percent)

    monkeypatch.setattr(token_groups, "_meetings", spy_on_candidate_pairs)
    components_df = jaccard.assign_components(
        create_documents_df(spark, rows),
        jaccard.SimilarityJoinSettings(group_tokens=1000),
    )
    assert collect_row_counts(components_df, "component_id") == {(0,): 301} | {
        (n,): 1 for n in range(301, 601)
    }
    [(n_groups, n_candidate_pairs)] = recorded_counts
    # Each group pairs with itself or its cluster's few outliers. All pairs within clusters would total 2,000.
    assert n_groups > 80 and n_candidate_pairs < 3 * n_groups
