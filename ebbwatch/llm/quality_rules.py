"""Heuristic quality filters and a hashed n-gram likelihood ratio (Xie et al., 2023) in native Spark SQL.

Word unigrams and bigrams are hashed into buckets. The trusted and raw corpora each define a
multinomial distribution over the buckets, and a document's score is the mean log ratio of the two
over its n-grams. Text is never shuffled: only bucket counts and one row per document are.

The raw corpus is reweighted to match the language distribution of the trusted corpus. Otherwise a
language underrepresented in the trusted corpus would score low regardless of document quality.

Each document contributes to the raw counts it is scored against. This noticeably lowers its score only
when the raw corpus is smaller than the trusted corpus and too small to fill the buckets; use fewer
buckets in that case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.sql import quoted
from ebbwatch.llm.tables import pushdown_barrier, document_key, materialize

# Characters that indicate decoration or markup rather than prose.
SYMBOLS = "#*$%&|<>"

# Capped because the weights table, with one row per bucket, is broadcast.
MAX_BUCKETS = 2**22

_WHITESPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class QualityRules:
    """Filter thresholds and model settings.

    A document is rejected if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of them are in repeated trigrams. Otherwise it is kept if its score,
    in nats per n-gram, is at least ``min_score``. ``smoothing`` is added to each trusted bucket count,
    and proportionally to the raw counts. ``balance_by`` names the column, present in both inputs, to
    stratify by, with null as its own stratum; ``None`` disables reweighting.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.125
    buckets: int = 2**16
    smoothing: float = 3.0
    balance_by: str | None = "lang"

    def __post_init__(self) -> None:
        if not 0 < self.buckets <= MAX_BUCKETS or self.smoothing <= 0:
            raise ValueError(f"use 1 to {MAX_BUCKETS} buckets and a positive smoothing")


def evaluate_quality(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``compute_text_statistics`` for each row, plus ``base_failed``, ``kept`` and ``log_ratio``.

    A text that is null or has no words fails and gets a null score. Duplicate rows each count towards
    the raw corpus and get the same result. If the trusted corpus has no words, all scores are 0. The score
    threshold is inclusive. Texts are not truncated, other columns are ignored, and empty input gives
    empty output.
    """
    scores = compute_log_ratios(
        docs, compute_bucket_weights(docs, trusted_docs, rules), rules.buckets
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    failed = (F.col("n_words") < max(rules.min_words, 1)) | too_repetitive
    statistics = compute_text_statistics(docs)
    return statistics.join(scores, "key", "left").select(
        *statistics.drop("key").columns,
        failed.alias("base_failed"),
        (~failed & (F.col("log_ratio") >= rules.min_score)).alias("kept"),
        "log_ratio",
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams for each row."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]"))
    tokenized_df = docs.select(
        document_key().alias("key"),
        "doc_id",
        _split_words(text).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
    )
    starts = F.col("repeats")
    newly_covered = F.transform(
        starts, lambda start, i: F.least(F.lit(3), F.get(starts, i + 1) - start)
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.aggregate(newly_covered, F.lit(0), lambda acc, n: acc + n),
    }
    stats = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    stats_df = _with_repeated_windows(tokenized_df).select(
        "key", "doc_id", pushdown_barrier(stats).alias("counts")
    )
    return stats_df.select("key", "doc_id", "counts.*")


def compute_bucket_weights(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return each ``bucket`` with its ``weight``: the trusted-to-raw log probability ratio, scaled by 1e6.

    Weights are integers so that sums are order-independent and results do not depend on partitioning.
    """
    stratum = F.xxhash64(
        quoted(rules.balance_by) if rules.balance_by else F.lit(0)
    ).alias("stratum")

    def count_ngrams(df: DataFrame, count_col: str) -> DataFrame:
        ngrams = _hash_ngrams(df.select(stratum, "text"), rules.buckets, "stratum")
        buckets = ngrams.select(
            "stratum", F.explode(F.array("unigram", "bigram")).alias("bucket")
        )
        return (
            buckets.dropna()
            .groupBy("stratum", "bucket")
            .agg(F.count("*").alias(count_col))
        )

    joined_df = count_ngrams(docs, "raw").join(
        count_ngrams(trusted_docs, "target"), ["stratum", "bucket"], "full"
    )
    counts = materialize(joined_df.fillna(0))
    scaled_raw = F.sum((F.col("raw") * F.col("scale")).cast("decimal(28, 9)")).cast(
        "double"
    )
    ratio = (F.sum("target") + rules.smoothing) / (scaled_raw + rules.smoothing)
    by_bucket = counts.join(_compute_stratum_scales(counts), "stratum").groupBy(
        "bucket"
    )
    return by_bucket.agg(F.round(F.log(ratio) * 1e6).cast("long").alias("weight"))


def compute_log_ratios(
    docs: DataFrame, weights: DataFrame, n_buckets: int
) -> DataFrame:
    """Return ``key`` and ``log_ratio``, the mean n-gram weight, for each document with at least one word."""
    keyed_df = docs.select(document_key().alias("key"), "text").select("key.*", "text")
    ngrams = _hash_ngrams(keyed_df, n_buckets, "id", "digest")
    for ngram_col in ("unigram", "bigram"):
        ngrams = ngrams.join(
            F.broadcast(weights.toDF(ngram_col, f"{ngram_col}_weight")),
            ngram_col,
            "left",
        )
    total = F.sum(F.zeroifnull("unigram_weight") + F.zeroifnull("bigram_weight"))
    mean = total / (F.count("unigram") + F.count("bigram")) / 1e6
    scores = ngrams.groupBy("id", "digest").agg(mean.alias("log_ratio"))
    return scores.select(F.struct("id", "digest").alias("key"), "log_ratio")


def _compute_stratum_scales(counts: DataFrame) -> DataFrame:
    """Return the ``scale`` per ``stratum`` that normalizes raw counts to the size of the trusted corpus.

    Strata present in both corpora are reweighted to the trusted proportions. The rest keep their raw share.
    """
    strata = materialize(
        counts.groupBy("stratum").agg(
            F.sum("raw").alias("raw"), F.sum("target").alias("target")
        )
    )
    in_both = (F.col("raw") > 0) & (F.col("target") > 0)
    overall_ratio, shared_ratio = (
        df.agg(F.try_divide(F.sum("target"), F.sum("raw"))).first()[0]
        for df in (strata, strata.filter(in_both))
    )
    balance_factor = F.when(
        in_both, F.col("target") / F.col("raw") / F.lit(shared_ratio)
    ).otherwise(1.0)
    return strata.select(
        "stratum", (balance_factor * (overall_ratio or 0.0)).alias("scale")
    )


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_WHITESPACE}]"), "")


def _hash_ngrams(docs: DataFrame, n_buckets: int, *passthrough_cols: str) -> DataFrame:
    """Return one row per word, with its unigram bucket and the bucket of the bigram ending at it, if any."""
    words_df = docs.select(
        *passthrough_cols, _split_words(F.col("text")).alias("words")
    )
    tokens = words_df.select(
        *passthrough_cols, "words", F.posexplode_outer("words").alias("at", "word")
    )
    bigram_hash = F.when(
        F.col("at") > 0, F.xxhash64(F.get("words", F.col("at") - 1), "word")
    )
    return tokens.filter(F.isnotnull("word")).select(
        *passthrough_cols,
        F.pmod(F.xxhash64("word"), F.lit(n_buckets)).alias("unigram"),
        F.pmod(bigram_hash, F.lit(n_buckets)).alias("bigram"),
    )


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add ``repeats``: the sorted start positions of trigrams that occur more than once in ``words``.

    Trigrams are first sorted as packed integers, with a hash in the high bits and the start position in
    the low bits. Only those with matching hashes are then compared as strings.
    """

    def get_trigram(first_word: Column, start: Column) -> list[Column]:
        # The last two trigrams are truncated, so they never match another.
        return [first_word, F.get("words", start + 1), F.get("words", start + 2)]

    def pack_hash_and_start(word: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(word, start)), 32) + start

    def matches_previous_hash(i: Column) -> Column:
        return F.shiftright(F.get("tags", i).bitwiseXOR(F.get("tags", i - 1)), 32) == 0

    def build_candidate(i: Column) -> Column:
        start = F.get("tags", i).bitwiseAND(2**32 - 1).cast("int")
        text = F.concat_ws(" ", *get_trigram(F.get("words", start), start))
        return F.struct(text.alias("text"), start.alias("start"))

    def is_duplicate(candidate: Column, i: Column) -> Column:
        return candidate["text"].isin(
            F.get("suspects", i - 1)["text"], F.get("suspects", i + 1)["text"]
        )

    candidate_indices = F.array_union(
        "seconds", F.transform("seconds", lambda i: i - 1)
    )
    return (
        df.withColumn("tags", F.sort_array(F.transform("words", pack_hash_and_start)))
        .withColumn(
            "seconds",
            F.filter(F.sequence(F.lit(0), F.size("tags")), matches_previous_hash),
        )
        .withColumn(
            "suspects", F.sort_array(F.transform(candidate_indices, build_candidate))
        )
        .withColumn(
            "repeats", F.sort_array(F.filter("suspects", is_duplicate)["start"])
        )
    )
