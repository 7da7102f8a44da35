"""Document scoring with a weighted backoff automaton (Allauzen, Mohri and Roark, 2003).

Each n-gram in the training text is an arc from the state for its context, and each state has a
failure arc to the context one word shorter. The full automaton is too large for a single task, so
each block of documents fetches the global counts of its own n-grams, builds the subgraph reachable
from its text, and traverses it from left to right.

Probabilities use two-stage smoothing (Zhai and Lafferty, 2002), which requires only counts:

    P(w | h) = (1 - mix) * (c(h w) + prior * P(w | h')) / (c(h) + prior) + mix * P(w | h')

where ``h'`` is ``h`` without its first word. The recursion ends at the add-one-half unigram model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import (
    lengths_to_bounds,
    extend_hash,
    positions_within_runs,
    owners,
    find_run_bounds,
)
from ebbwatch.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)
_ROOT = 0
_LANE_TOKENS = 64


@dataclass(frozen=True)
class SmoothingSettings:
    """The n-gram order, and the interpolation weight and Dirichlet prior strength of the lower-order model."""

    order: int = 3
    mix: float = 0.5
    prior: float = 100.0

    def __post_init__(self) -> None:
        if self.order < 2 or not 0 <= self.mix < 1 or self.prior <= 0:
            raise ValueError(
                "use an order of at least 2, a mix in [0, 1) and a positive prior"
            )


class BackoffAutomaton:
    """The states and arcs reachable from one block. Weights are log10 probabilities.

    The root has an arc for every word in the block, including out-of-vocabulary words, so backoff always
    terminates. The end token's state is also the start state.
    """

    def __init__(
        self,
        block: Block,
        counts: Sequence[np.ndarray],
        mass: float,
        smoothing: SmoothingSettings,
    ) -> None:
        """``counts`` has one array per n-gram order, sorted by hash; ``mass`` normalizes the unigram counts."""
        self._n_words = len(block.hashes)
        self._memory = smoothing.order - 1
        self._failures = np.array([_ROOT])
        self._failure_weights = np.zeros(1)
        self.word_counts = np.empty_like(counts[0])
        self.word_counts[np.argsort(block.hashes)] = counts[0]

        # For each order, track the n-gram ID ending at each token, and each n-gram's count, probability and state.
        prev_ids = block.ids
        prev_counts = self.word_counts
        probability = (prev_counts + 0.5) / mass
        state = self._add_states(
            prev_counts, np.full(len(prev_counts), _ROOT), smoothing
        )
        arcs = [(np.arange(self._n_words), state, np.log10(probability))]
        for n, ngram_counts in enumerate(counts[1:], 2):
            ngram_ids, end_positions = _index_ngrams(block, n)
            context = prev_ids[end_positions - 1]
            suffix = prev_ids[end_positions]
            word = block.ids[end_positions]
            count_weight, backoff_weight = _interpolation_weights(
                prev_counts[context], smoothing
            )
            probability = (
                count_weight * ngram_counts + backoff_weight * probability[suffix]
            )
            arc_keys = state[context] * self._n_words + word
            is_context = (n < smoothing.order) & (word != block.ids[-1])
            state = self._add_states(
                ngram_counts * is_context, state[suffix], smoothing
            )
            seen = ngram_counts > 0
            arcs.append((arc_keys[seen], state[seen], np.log10(probability[seen])))
            prev_ids, prev_counts = ngram_ids, ngram_counts
        arc_keys, self._targets, self._weights = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(arc_keys)

    def traverse(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the log probability of each token in a sequence of complete documents.

        The sequence is split into fixed-size lanes that advance in lockstep. A state depends only on the
        last ``order - 1`` tokens, so each lane recovers its initial state from the tokens preceding it.
        """
        lane_starts = np.arange(0, len(token_ids), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        scores = []
        for step in range(-self._memory, _LANE_TOKENS):
            scores.append(
                self._advance(states, token_ids.take(lane_starts + step, mode="wrap"))
            )
        return np.stack(scores[self._memory :], axis=1).ravel()[: len(token_ids)]

    def _advance(self, states: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        """Advance each state in place, following failure arcs until its token matches, and return the weights."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._n_words + token_ids[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            log_probs[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            log_probs[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failures[states[pending]]
        return log_probs

    def _add_states(
        self,
        counts: np.ndarray,
        backoff_states: np.ndarray,
        smoothing: SmoothingSettings,
    ) -> np.ndarray:
        """Add a state and failure arc for each context with a nonzero count; others reuse their backoff state."""
        seen = np.flatnonzero(counts)
        states = backoff_states.copy()
        states[seen] = len(self._failures) + np.arange(len(seen))
        self._failures = np.append(self._failures, backoff_states[seen])
        _, backoff_weight = _interpolation_weights(counts[seen], smoothing)
        self._failure_weights = np.append(
            self._failure_weights, np.log10(backoff_weight)
        )
        return states


def score(
    docs: DataFrame,
    held_out: Column,
    smoothing: SmoothingSettings = SmoothingSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every row with a model trained on the rows where ``held_out`` is false or null.

    Tokens are the words, with A-Z lower-cased, plus an end token; null or empty text has only the end
    token. Rows are not deduplicated. The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, and the text's log10 probability under the unigram model
    (``base_score``) and under the automaton (``score``). Both scores are 0 if there are no training rows.
    Texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    held_out_col = F.coalesce(held_out, F.lit(False)).alias("held_out")
    corpus = BlockedCorpus(
        docs.select(F.col("doc_id").cast("long"), held_out_col, "text"), block_bytes
    )
    count_dfs = [
        corpus.count(partial(_count_training_ngrams, n=n))
        for n in range(1, smoothing.order + 1)
    ]
    vocab_size, n_tokens = corpus.totals(count_dfs[0])
    mass = n_tokens + 0.5 * (vocab_size + 1)

    def score_block(block: Block, *counts: np.ndarray) -> pa.Table:
        automaton = BackoffAutomaton(block, counts, mass, smoothing)
        sum_per_doc = partial(np.add.reduceat, indices=block.bounds[:-1])
        return pa.table(
            {
                "doc_id": block.rows.field("doc_id"),
                "held_out": block.rows.field("held_out"),
                "n_tokens": np.diff(block.bounds),
                "n_known": sum_per_doc(np.sign(automaton.word_counts)[block.ids]),
                "train_tokens": np.full(len(block.rows), n_tokens),
                "base_score": sum_per_doc(
                    np.log10((automaton.word_counts + 0.5) / mass)[block.ids]
                ),
                "score": sum_per_doc(automaton.traverse(block.ids)),
            }
        )

    return corpus.map(score_block, _SCORES_SCHEMA, *count_dfs)


def _interpolation_weights(
    context_counts: np.ndarray, smoothing: SmoothingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability mass per count and the backoff weight for each context."""
    count_weight = (1 - smoothing.mix) / (context_counts + smoothing.prior)
    return count_weight, smoothing.mix + count_weight * smoothing.prior


def _hash_ngrams(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's end position and hash. The preceding end token acts as a document's start token."""
    token_hashes = block.hashes[block.ids]
    hashes = token_hashes
    for _ in range(n - 1):
        hashes = extend_hash(np.roll(hashes, 1), token_hashes)
    end_positions = np.flatnonzero(positions_within_runs(block.bounds) >= n - 2)
    return end_positions, hashes[end_positions]


def _index_ngrams(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign IDs to distinct n-grams in hash order. Return the ID at each token and one end position per ID."""
    end_positions, hashes = _hash_ngrams(block, n)
    sort_order = np.argsort(hashes)
    end_positions = end_positions[sort_order]
    run_bounds = find_run_bounds(hashes[sort_order])
    ngram_ids = np.zeros(len(block.ids), np.int32)
    ngram_ids[end_positions] = owners(run_bounds)
    return ngram_ids, end_positions[run_bounds[:-1]]


def _count_training_ngrams(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all distinct n-gram hashes in a block, and their counts in its training documents."""
    end_positions, hashes = _hash_ngrams(block, n)
    is_training = np.repeat(
        ~np.asarray(block.rows.field("held_out")), np.diff(block.bounds)
    )
    sort_order = np.argsort(hashes)
    hashes = hashes[sort_order]
    run_bounds = find_run_bounds(hashes)
    return hashes[run_bounds[:-1]], np.diff(
        lengths_to_bounds(is_training[end_positions][sort_order])[run_bounds]
    )
