"""Test the five-stage pipeline end to end. The corpus and its email addresses are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from ebbwatch.llm import bpe, queries
from ebbwatch.sources.tables import read_table
from tests.llm.corpus import (
    SYLLABLES,
    collect_row_counts,
    create_documents_df,
    generate_text,
    write,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(9)
    sources = ["books"] * 8 + ["code"] * 8 + ["news"] * 8 + [None] * 8 + ["web"] * 88
    valid_rows = [
        {
            "doc_id": n,
            "lang": lang,
            "source": source,
            "text": generate_text(rng, 20_000 if n == 5 else 100, lang),
        }
        for n, (source, lang) in enumerate(
            zip(sources, rng.choices(list(SYLLABLES), k=len(sources)))
        )
    ]
    valid_rows[1]["text"] += " write to someone@mail.example"
    valid_rows[2]["lang"] = None
    invalid_rows = [
        {"doc_id": 200 + n, "text": text}
        for n, text in enumerate([None, "", "1234 !!"])
    ]
    near_duplicate = valid_rows[3] | {
        "doc_id": 300,
        "text": valid_rows[3]["text"] + " x",
    }
    duplicate_rows = [valid_rows[0], valid_rows[0] | {"doc_id": None}, near_duplicate]
    docs = create_documents_df(spark, valid_rows + invalid_rows + duplicate_rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), output=f"{tmp_path}/out")
    stage_dfs = [
        read_table(spark, f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    language_filtered_df, deduplicated_df, redacted_df, mixed_df = stage_dfs
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_dfs)
    assert collect_row_counts(language_filtered_df, "doc_id") == Counter(
        (row["doc_id"],) for row in valid_rows + duplicate_rows
    )
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        (row["doc_id"], row["text"]) for row in valid_rows
    )
    expected_texts = [
        row["text"].replace("someone@mail.example", "<EMAIL>") for row in valid_rows
    ]
    assert collect_row_counts(redacted_df, "text", "n_chars") == Counter(
        (text, len(text)) for text in expected_texts
    )
    assert collect_row_counts(redacted_df, "source") - collect_row_counts(
        mixed_df, "source"
    ) == {("web",): 40}
    decoded_df = bpe.decode(encoded_df, queries.load_byte_pair_codec())
    assert collect_row_counts(decoded_df, "doc_id", "decoded") == collect_row_counts(
        mixed_df, "doc_id", "text"
    )


def test_handles_empty_input(spark, tmp_path):
    assert not corpus_pipeline.run(spark, write(tmp_path, "documents", [])).collect()
