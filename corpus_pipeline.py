"""Five-stage pipeline that converts raw documents into token ids for training.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes a session, the previous stage's documents and the data folder. All but the last preserve
their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm import bpe, jaccard, language, mixing, pii, queries
from ebbwatch.llm.tables import materialize
from ebbwatch.runtime import build_session, scratch_scope, ensure_parallelism
from ebbwatch.sources import storage
from ebbwatch.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified with probability above 0.5 as a language learned from the ``lang`` labels.

    Documents whose text is null or has no letters are dropped. Rows with a null ``lang`` are still
    classified, but if every ``lang`` is null there are no known languages and the result is empty.
    """
    docs = ensure_parallelism(docs)
    return language.filter_by_language_confidence(
        docs, language.fit(docs, queries.load_language_pieces())
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per group of exact or near duplicates."""
    return jaccard.drop_near_duplicates(ensure_parallelism(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars``. Keeps all rows; null text stays null."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, capping each at twice the mean source size. Null counts as its own source."""
    return mixing.mix(docs, mixing.build_capped_recipe(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text produces no tokens."""
    return bpe.encode(docs, queries.load_byte_pair_codec()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's result is written to Parquet and read back. It is stored under the stage name in
    ``output``, or in the shared scratch folder if ``output`` is not set.
    """
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if output is None:
            docs = materialize(stage(spark, docs, sf_dir))
        else:
            with scratch_scope(spark):
                docs = write_table(
                    stage(spark, docs, sf_dir), storage.join(output, name)
                )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
