"""Perplexity filter using an interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998).

Under an interpolated model, a text's log-probability is a sum of one weight per n-gram occurrence:
the n-gram's gain over backing off, plus its backoff cost as the context of the next word. N-grams
absent from the trusted corpus have zero weight. Scoring is therefore a join of each document's
n-gram counts with a weights table, which is sharded by the last two words.

Words are encoded as 32-bit ids and n-grams as two longs. ``tail`` packs the last two word ids, with
the final word in the low bits. ``head`` is the preceding word id, or 0 for unigrams and bigrams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import (
    compress_columns,
    decompress_columns,
    extend_hash,
    owners,
)
from ebbwatch.llm.tables import document_key, materialize, materialize_with_cleanup
from ebbwatch.llm.texts import rebatch_by_size, tokenize
from ebbwatch.operators.ordered import with_running_totals
from ebbwatch.runtime import scratch_scope

ORDER = 3
START, END, UNKNOWN, FIRST_WORD = 1, 2, 3, 4
RADIX = 2**32

SHARD_ENTRIES = 2**19

# Shards are replicated until each replica serves this much text, which also reduces skew from hot n-grams.
TASK_TEXT_BYTES = 2**25

# Total size, across all shards, of the bitmap that filters out most unweighted n-grams before the join.
PRESENCE_BYTES = 2**23

# Weights are fixed-point log10 values with this scale, so sums do not depend on aggregation order.
_WEIGHT_SCALE = 2**20
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class ShardRouter:
    """Model state sent to every task: the vocabulary, unigram weights and presence bitmap."""

    words: pa.Array
    unigram_weights: np.ndarray
    presence: np.ndarray

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count each document's n-grams and pack them into one message per shard and batch."""
        n_shards = len(self.presence)
        for batch in rebatch_by_size(batches):
            heads, tails, bounds = _extract_trigrams(batch["text"], self.words)
            local_totals = [
                np.diff(bounds) - 1,
                np.add.reduceat(self.unigram_weights[tails % RADIX], bounds[:-1]),
            ]
            # Send only the longest suffix that may have a weight. A trigram has a weight only if its tail does.
            should_send = self._may_have_weight(np.zeros_like(heads), tails)
            doc_indices = owners(bounds)[should_send]
            heads = heads[should_send]
            tails = tails[should_send]
            keys, tails, counts = _sum_by_key(
                doc_indices * RADIX + heads * self._may_have_weight(heads, tails), tails
            )
            shard_ids = _get_shard_id(tails, n_shards)
            order = np.argsort(shard_ids, kind="stable")
            shard_bounds = np.searchsorted(shard_ids[order], np.arange(n_shards + 1))
            entries = np.stack([keys, tails, counts])[:, order]
            doc_keys = [batch["id"].to_numpy(), batch["digest"].to_numpy()]
            yield pa.record_batch(
                {
                    "shard": np.arange(n_shards),
                    "documents": [
                        compress_columns(*doc_keys, *np.multiply(local_totals, i == 0))
                        for i in range(n_shards)
                    ],
                    "ngrams": [
                        compress_columns(*entries[:, a:b])
                        for a, b in pairwise(shard_bounds)
                    ],
                }
            )

    def _may_have_weight(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """Test n-grams against the presence bitmap. False positives are possible; false negatives are not."""
        n_shards, n_bytes = self.presence.shape
        bits = _presence_bit(heads, tails, n_bytes)
        return (
            self.presence[_get_shard_id(tails, n_shards), bits >> 3] >> (bits & 7) & 1
        ).astype(bool)


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model: a router and a DataFrame of bigram and trigram weights with one row per shard."""

    router: ShardRouter
    shards: DataFrame


def fit(
    trusted_docs: DataFrame,
    vocabulary_size: int | None = None,
    shard_entries: int = SHARD_ENTRIES,
) -> KneserNeyModel:
    """Fit the model on the ``text`` column of ``trusted_docs``, treating null text as empty.

    The vocabulary contains every word that occurs at least twice, limited to the ``vocabulary_size`` most
    frequent if set. All other words map to one unknown token, whose probability is divided evenly among the
    distinct out-of-vocabulary words in the trusted corpus. Empty input produces a uniform model.
    """
    if vocabulary_size is not None and vocabulary_size < 0:
        raise ValueError("the vocabulary size must not be negative")
    spark = trusted_docs.sparkSession
    texts = materialize(trusted_docs.select("text"))
    with scratch_scope(spark):
        vocabulary, n_unknown = _build_vocabulary(texts, vocabulary_size)
    n_symbols = len(vocabulary) + len([END, UNKNOWN])
    weights = materialize_with_cleanup(
        spark, lambda: _weights(_count_trigrams(texts, vocabulary), n_symbols)
    )
    shards, presence = _build_shards(
        weights.where(F.col("tail") >= RADIX), shard_entries
    )
    return KneserNeyModel(
        ShardRouter(
            vocabulary, _unigram_weights(weights, n_symbols, n_unknown), presence
        ),
        shards,
    )


def compute_perplexities(
    docs: DataFrame, model: KneserNeyModel, task_text_bytes: int = TASK_TEXT_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``n_tokens`` (words plus the end token) and ``perplexity``."""
    keyed_docs = docs.select(
        document_key().alias("key"), "doc_id", "lang", "text"
    ).select("key.*", "*")
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_replicas = text_bytes // (task_text_bytes * len(model.router.presence)) + 1
    messages = (
        keyed_docs.select("id", "digest", "text")
        .mapInArrow(model.router.route, "shard long, documents binary, ngrams binary")
        .withColumn("copy", F.spark_partition_id() % n_replicas)
    )
    shard_replicas = model.shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    partial_sums = (
        messages.groupBy("shard", "copy")
        .cogroup(shard_replicas.groupBy("shard", "copy"))
        .applyInArrow(_score_shard, "id long, digest long, n_tokens long, weight long")
    )
    # Duplicate rows scale both sums equally, so the mean is unchanged.
    perplexity = F.pow(
        F.lit(10.0), -F.sum("weight") / F.sum("n_tokens") / _WEIGHT_SCALE
    )
    scores = partial_sums.groupBy("id", "digest").agg(
        F.max("n_tokens").alias("n_tokens"), perplexity.alias("perplexity")
    )
    return keyed_docs.join(scores, ["id", "digest"]).select(
        "doc_id", "lang", "n_tokens", "perplexity"
    )


def classify_by_perplexity(
    docs: DataFrame, model: KneserNeyModel, keep_percent: int = 90
) -> DataFrame:
    """Return the ``compute_perplexities`` output with a per-language ``threshold`` and a ``kept`` flag.

    The threshold is the smallest perplexity that keeps ``keep_percent`` of a language's rows, computed
    exactly over all of them; ties at the threshold are all kept. A null ``lang`` forms its own group. Null
    text or text without words is not kept and is excluded from the threshold calculation. Duplicate rows
    count separately. Texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    if not 0 < keep_percent <= 100:
        raise ValueError("keep_percent must be above 0 and at most 100")
    scores = materialize(compute_perplexities(docs, model))
    has_words = F.col("n_tokens") > 1
    counts = scores.where(has_words).groupBy("lang", "perplexity").count()
    thresholds = materialize(
        with_running_totals(counts, ["lang"], ["perplexity"], {"n": "count"})
        .where(100 * F.col("n_upto") >= keep_percent * F.col("n_total"))
        .groupBy(F.col("lang").alias("language"))
        .agg(F.min("perplexity").alias("threshold"))
    )
    with_thresholds = scores.join(
        thresholds, F.col("lang").eqNullSafe(F.col("language")), "left"
    ).drop("language")
    return with_thresholds.withColumn(
        "kept", has_words & (F.col("perplexity") <= F.col("threshold"))
    )


def _build_vocabulary(texts: DataFrame, max_size: int | None) -> tuple[pa.Array, int]:
    """Return the vocabulary and the number of distinct out-of-vocabulary words."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            tokens = tokenize(batch["text"])
            yield pa.record_batch({"word": tokens.words, "n": np.bincount(tokens.ids)})

    partial_counts = texts.mapInArrow(count_words, "word string, n long").where(
        "word != ''"
    )
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    frequent_words = counts.where("n > 1").orderBy(F.desc("n"), "word")
    vocabulary = (
        (frequent_words if max_size is None else frequent_words.limit(max_size))
        .toArrow()["word"]
        .combine_chunks()
    )
    return vocabulary, counts.count() - len(vocabulary)


def _extract_trigrams(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's trigram head and tail, and the text offsets. Each text begins with an all-START trigram."""
    tokens = tokenize(texts)
    word_ids = (
        FIRST_WORD
        + pc.index_in(tokens.words, vocabulary)
        .fill_null(UNKNOWN - FIRST_WORD)
        .to_numpy()
    )
    token_ids = word_ids.astype(np.int64)[tokens.ids]
    token_ids[tokens.bounds[1:] - 1] = END
    token_ids = np.insert(token_ids, tokens.bounds[:-1], START)
    bounds = tokens.bounds + np.arange(len(tokens.bounds))
    prev_ids = np.roll(token_ids, 1)
    prev_ids[bounds[:-1]] = START
    heads = np.roll(prev_ids, 1)
    heads[bounds[:-1]] = START
    return heads, prev_ids * RADIX + token_ids, bounds


def _sum_by_key(
    heads: np.ndarray, tails: np.ndarray, values: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the sorted distinct (head, tail) keys with the sum of ``values`` per key, or the count if omitted."""
    order = np.lexsort((tails, heads))
    heads, tails = heads[order], tails[order]
    group_starts = np.flatnonzero(
        np.diff(heads, prepend=-1) | np.diff(tails, prepend=-1)
    )
    values = np.ones_like(heads) if values is None else values[order]
    return [
        heads[group_starts],
        tails[group_starts],
        np.add.reduceat(values, group_starts),
    ]


def _count_trigrams(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            heads, tails, bounds = _extract_trigrams(batch["text"], vocabulary)
            batch_counts = _sum_by_key(
                np.delete(heads, bounds[:-1]), np.delete(tails, bounds[:-1])
            )
            yield pa.record_batch(batch_counts, ["head", "tail", "n"])

    partial_counts = texts.mapInArrow(count_partition, "head long, tail long, n long")
    return partial_counts.groupBy("head", "tail").agg(F.sum("n").alias("n"))


def _weights(trigram_counts: DataFrame, n_symbols: int) -> DataFrame:
    """Return ``head``, ``tail`` and ``weight`` rows for each n-gram's gain and each context's backoff."""
    spark = trigram_counts.sparkSession
    no_word = F.lit(0).cast("long")
    suffixes = {3: F.col("tail"), 2: F.col("tail") % RADIX, 1: no_word}
    counts = {ORDER: materialize(trigram_counts)}
    for n in range(ORDER - 1, 0, -1):
        continuations = counts[n + 1].groupBy(suffixes[n + 1].alias("tail"))
        counts[n] = materialize(continuations.agg(F.count("*").alias("n"))).withColumn(
            "head", no_word
        )

    weight_dfs, lower_order_probs = [], 1 / n_symbols
    for n in range(1, ORDER + 1):
        grams = counts[n].withColumn(
            "context", F.expr(f"head * {RADIX} + tail div {RADIX}")
        )
        count_bucket, discounts = F.least("n", F.lit(3)).cast(
            "int"
        ), _estimate_discounts(grams)
        total_discount = sum(
            discount * F.count_if(count_bucket == k)
            for k, discount in enumerate(discounts, 1)
        )
        contexts = materialize(
            grams.groupBy("context").agg(
                F.sum("n").alias("total"),
                (total_discount / F.sum("n")).alias("backoff"),
            )
        )
        discounted_prob = (
            F.col("n") - F.element_at(F.lit(discounts), count_bucket)
        ) / F.col("total")
        grams = grams.join(contexts, "context").select(
            "head", "tail", discounted_prob.alias("own"), "backoff"
        )
        grams = materialize_with_cleanup(
            spark,
            partial(
                _interpolate_ngrams, grams, suffixes[n], lower_order_probs, n == ORDER
            ),
        )
        if n < ORDER:
            lower_order_probs = grams.select(
                F.col("tail").alias("suffix"), F.col("probability").alias("shorter")
            )
        weight_dfs.append(grams.select("head", "tail", "weight"))
        weight_dfs.append(
            contexts.select(no_word, "context", _to_log_weight(F.col("backoff")))
        )
    return reduce(DataFrame.union, weight_dfs)


def _interpolate_ngrams(
    grams: DataFrame, suffix: Column, shorter: DataFrame | float, longest: bool
) -> DataFrame:
    """Compute each n-gram's gain as ``weight``, plus its ``probability`` if a higher order needs it.

    ``grams`` is materialized first so that only one join's shuffle files are on disk at a time.
    """
    grams = materialize(grams).withColumn("suffix", suffix)
    is_uniform = isinstance(shorter, float)
    grams = (
        grams.withColumn("shorter", F.lit(shorter))
        if is_uniform
        else grams.join(shorter, "suffix")
    )
    backoff_prob = F.col("backoff") * F.col("shorter")
    probability = F.col("own") + backoff_prob
    columns = ["head", "tail", _to_log_weight(probability / backoff_prob)]
    return grams.select(
        columns if longest else [*columns, probability.alias("probability")]
    )


def _to_log_weight(factor: Column) -> Column:
    return F.rint(F.log10(factor) * _WEIGHT_SCALE).cast("long").alias("weight")


def _estimate_discounts(counts: DataFrame) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3 or more, falling back to defaults on sparse data."""
    count_of_counts = dict(counts.where("n <= 4").groupBy("n").count().collect())
    if len(count_of_counts) == 4:
        y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimates = [
            k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
            for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return list(_FALLBACK_DISCOUNTS)


def _unigram_weights(weights: DataFrame, n_symbols: int, n_unknown: int) -> np.ndarray:
    """Return each word's context-independent weight, including backoff to the uniform distribution."""
    unigrams = weights.where(F.col("tail") < RADIX).toArrow()
    word_weights = np.zeros(END + n_symbols, np.int64)
    np.add.at(word_weights, unigrams["tail"].to_numpy(), unigrams["weight"].to_numpy())
    word_weights[END:] += word_weights[0] - round(_WEIGHT_SCALE * math.log10(n_symbols))
    word_weights[UNKNOWN] -= round(_WEIGHT_SCALE * math.log10(max(n_unknown, 1)))
    return word_weights


def _build_shards(
    weights: DataFrame, shard_entries: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the packed weights and the presence bitmap, each with one row per shard."""
    n_shards = weights.count() // shard_entries + 1
    n_bytes = PRESENCE_BYTES // n_shards + 1
    by_shard = weights.withColumn(
        "shard", _get_shard_id(F.col("tail"), n_shards)
    ).groupBy("shard")
    schema = "shard long, weights binary, presence binary"
    shards = materialize(
        by_shard.applyInArrow(lambda entries: _pack_shard(entries, n_bytes), schema)
    )
    presence = np.zeros((n_shards, n_bytes), np.uint8)
    for shard_id, bitmap in shards.select("shard", "presence").collect():
        presence[shard_id] = np.frombuffer(bitmap, np.uint8)
    return shards.drop("presence"), presence


def _get_shard_id(tails: np.ndarray | Column, n_shards: int) -> np.ndarray | Column:
    """Hash the last two words to a shard id, using plain arithmetic so that NumPy and Spark agree."""
    return tails % 2_654_435_761 * 1_000_000_007 % (2**31 - 1) % n_shards


def _presence_bit(heads: np.ndarray, tails: np.ndarray, n_bytes: int) -> np.ndarray:
    """Map each n-gram to a bit index in the presence bitmap using Fibonacci hashing."""
    ngram_hashes = extend_hash(heads.view(np.uint64), tails.view(np.uint64))
    mixed_hashes = ngram_hashes * np.uint64(0x9E3779B97F4A7C15) >> 32
    return (mixed_hashes * (8 * n_bytes) >> 32).view(np.int64)


def _pack_shard(entries: pa.Table, n_bytes: int) -> pa.Table:
    heads, tails, weights = _sum_by_key(
        *(entries[name].to_numpy() for name in ("head", "tail", "weight"))
    )
    presence_bits = np.zeros(8 * n_bytes, bool)
    presence_bits[_presence_bit(heads, tails, n_bytes)] = True
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "weights": [compress_columns(heads, tails, weights)],
            "presence": [np.packbits(presence_bits, bitorder="little").tobytes()],
        }
    )


def _score_shard(messages: pa.Table, shard: pa.Table) -> pa.Table:
    """Compute a partial score per document in ``messages`` by summing n-gram counts times this shard's weights."""
    entries = (
        decompress_columns(shard["weights"][0].as_py())
        if len(shard)
        else np.empty((3, 0), np.int64)
    )
    shard_heads, shard_tails, weights = entries
    # Dictionary-encode the tails so that a tail code and a head fit in one long. Missing tails get a negative code.
    tail_codes, tail_index = pd.Index(shard_tails).factorize()
    ngram_index = pd.Index(tail_codes * RADIX + shard_heads)
    weights = np.append(weights, 0)
    results = [np.empty((4, 0), np.int64)]
    for documents, ngrams in zip(messages["documents"], messages["ngrams"]):
        result = decompress_columns(documents.as_py()).copy()
        keys, tails, counts = decompress_columns(ngrams.as_py())
        doc_indices, heads = np.divmod(keys, RADIX)
        bigram_keys = tail_index.get_indexer(tails) * RADIX
        matched_weights = weights[ngram_index.get_indexer(bigram_keys)]
        matched_weights += weights[ngram_index.get_indexer(bigram_keys + heads)] * (
            heads > 0
        )
        np.add.at(result[-1], doc_indices, counts * matched_weights)
        results.append(result)
    return pa.table(
        list(np.concatenate(results, axis=1)), ["id", "digest", "n_tokens", "weight"]
    )
