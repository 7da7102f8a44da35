"""Queries that run each corpus operator on the tables in a data folder, using production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm import (
    automaton,
    bpe,
    jaccard,
    kneser_ney,
    language,
    mixing,
    pii,
    quality_rules,
    repeats,
    top_k,
)
from ebbwatch.llm.tables import materialize
from ebbwatch.runtime import ensure_parallelism
from ebbwatch.sources import storage

# Number of trusted documents, sampled by id hash, used to fit the perplexity filter.
PERPLEXITY_SAMPLE_SIZE = 10_000

# Broadcast threshold for trusted ids. Larger sets use a shuffle join, with the same result.
MAX_BROADCAST_IDS = 2**21

QUERY_ID_STEP, NEIGHBOURS = 50, 5
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the named Parquet table from a data folder."""
    return spark.read.parquet(storage.join(folder, f"{table}.parquet"))


def load_byte_pair_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the public 50,257-token byte-level BPE. The directory defaults to ``$TOKENIZER_DIR``."""
    return bpe.BytePairCodec.from_file(
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    )


def load_language_pieces(tokenizer_dir: str | None = None) -> list[bytes]:
    """Load the pieces of a public multilingual vocabulary. The directory defaults to ``$TOKENIZER_DIR``."""
    return language.read_pieces(
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, sample: int | None = None
) -> DataFrame:
    """Return documents whose labels are all good quality and none toxic, optionally limited to ``sample`` ids."""
    approved = F.every(F.col("quality").eqNullSafe(1) & ~F.col("toxic").eqNullSafe(1))
    ids = (
        labels.groupBy("doc_id")
        .agg(approved.alias("approved"))
        .filter("approved")
        .select("doc_id")
    )
    ids = materialize(
        ids
        if sample is None
        else ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    return docs.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", "semi"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's placement in a data mix that caps every source at twice the mean source size."""
    docs = read(spark, folder, "documents")
    scheduled_df = mixing.schedule_mix(
        docs.select("doc_id", "source", "text"), mixing.build_capped_recipe(docs)
    )
    return scheduled_df.select("doc_id", "source", *mixing.PLACEMENT_COLUMNS)


def classify_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it is similar enough to trusted text to keep."""
    docs = read(spark, folder, "documents")
    return quality_rules.evaluate_quality(
        docs, select_trusted_documents(docs, read(spark, folder, "labels"))
    )


def classify_document_perplexity(
    spark: SparkSession, folder: str, sample: int | None = PERPLEXITY_SAMPLE_SIZE
) -> DataFrame:
    """Score perplexity with a model fit on ``sample`` trusted documents, rejecting the worst 10% per language."""
    docs = ensure_parallelism(read(spark, folder, "documents"))
    model = kneser_ney.fit(
        select_trusted_documents(docs, read(spark, folder, "labels"), sample)
    )
    return kneser_ney.classify_by_perplexity(docs, model)


def compute_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded_df = bpe.round_trip(
        ensure_parallelism(read(spark, folder, "documents")), load_byte_pair_codec()
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def summarize_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte count in duplicate 400-byte substrings, and a digest of the remaining bytes."""
    docs = ensure_parallelism(read(spark, folder, "documents").select("doc_id", "text"))
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.remove_repeats(docs).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.75 on 5-word shingles."""
    return jaccard.assign_components(
        ensure_parallelism(read(spark, folder, "documents"))
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding, by inner product after quantization."""
    embeddings = read(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize_vector(F.col("embedding")).alias("vector")
    )
    return top_k.search_top_k(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors, NEIGHBOURS
    )


def score_with_corpus_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log-probability under a trigram model trained on 80% of the corpus."""
    return automaton.score(
        ensure_parallelism(read(spark, folder, "documents")), _in_fold(1, of=5)
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest for the four base kinds, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return pii.find_spans(ensure_parallelism(read(spark, folder, "documents"))).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and its probability, from a model trained on 75% of the corpus."""
    docs = ensure_parallelism(read(spark, folder, "documents"))
    held_out = _in_fold(2, of=4)
    model = language.fit(docs.filter(~held_out), load_language_pieces())
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` among ``of`` deterministic folds. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename
