"""Language identification with unigram models that marginalise over all segmentations.

Each language has its own probability distribution over a shared, fixed vocabulary of subword pieces.
A word's likelihood is the sum over all of its segmentations, computed with the forward algorithm, and
the probabilities are fitted by expectation maximisation (EM). Pieces never cross word boundaries, so a
text's likelihood is the product of its word likelihoods and each distinct word is scored only once.

Text is lower-cased. A word is a run of ASCII letters and non-ASCII characters, prefixed with a space.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.arrays import (
    owners,
    pack_binary,
    find_run_bounds,
    count_unique,
    unpack_binary,
)
from ebbwatch.llm.tables import pushdown_barrier, materialize
from ebbwatch.llm.texts import (
    Tokens,
    map_slices,
    rebatch_by_size,
    iter_slices,
    tokenize,
)
from ebbwatch.llm.trie import PieceTrie
from ebbwatch.runtime import scratch_scope

UNDETERMINED = "und"

# The probability matrix is shipped to every task. This limit allows 1,300 languages with 50,000 pieces.
MAX_MODEL_BYTES = 2**28

# Prior probability that a text is in none of the trained languages.
OTHER_LANGUAGE_PRIOR = 0.01

_LATTICE_BYTES = 2**17
_LANGUAGES_PER_BATCH = 8
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def read_pieces(path: str | Path) -> list[bytes]:
    """Read the vocabulary from a rank file with one base64-encoded piece and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return [
        piece for line in lines if line and (piece := base64.b64decode(line.split()[0]))
    ]


class SegmentationLattice:
    """Segmentation graph for a batch of words, with a node per word position and an edge per matching piece."""

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data, offsets = unpack_binary(words, np.uint8)
        matches = [
            (starts, starts + length, pieces)
            for length, starts, pieces in trie.matches(data, offsets)
        ]
        starts, ends, self.pieces = map(np.concatenate, zip(*matches))
        self.words = owners(offsets)[starts]
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))
        self._tails, self._heads = starts + self.words, ends + self.words

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood, given one row of log-weights per edge."""
        return self._path_sums(self._tails, self._heads, self._first, log_weights)[
            self._last
        ]

    def edge_posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is part of its word's segmentation."""
        forward = self._path_sums(self._tails, self._heads, self._first, log_weights)
        backward = self._path_sums(self._heads, self._tails, self._last, log_weights)
        log_joint = forward[self._tails] + log_weights + backward[self._heads]
        return np.exp(log_joint - forward[self._last][self.words])

    def _path_sums(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        origins: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths from each word's origin to each node, vectorised across words."""
        keys = np.abs(targets - origins[self.words]) << 32 | targets
        order = np.argsort(keys)
        keys = keys[order]
        sources = sources[order]
        log_weights = log_weights.take(order, axis=0)
        edge_offsets = find_run_bounds(keys)
        distances, nodes = np.divmod(keys[edge_offsets[:-1]], 2**32)
        log_sums = np.zeros((self._last[-1] + 1, *log_weights.shape[1:]))
        for start, end in pairwise(find_run_bounds(distances).tolist()):
            edges = slice(edge_offsets[start], edge_offsets[end])
            incoming = log_sums.take(sources[edges], axis=0) + log_weights[edges]
            log_sums[nodes[start:end]] = np.logaddexp.reduceat(
                incoming, edge_offsets[start:end] - edges.start
            )
        return log_sums


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model holding the log-probability of each piece (rows) in each language (columns)."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely trained language for each text and its posterior probability.

        The posterior includes a uniform background model in which all pieces are equally likely. A text
        that fits the background model better than any trained language scores near 0.
        """
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.asarray(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            log_priors = np.append(self.log_priors, np.log(OTHER_LANGUAGE_PRIOR))
            log_joint = (self.log_likelihoods(texts) + log_priors)[has_letters]
            predictions[has_letters] = np.array(self.languages, object)[
                log_joint[:, :-1].argmax(axis=1)
            ]
            scores[has_letters] = np.exp(
                log_joint[:, :-1].max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
            )
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods by text (rows) and language (columns), with the background model last."""
        words, word_ids, offsets = _tokenize_with_space_prefix(texts)
        text_scores = []
        for start in range(0, len(self.languages) + 1, _LANGUAGES_PER_BATCH):
            log_probs = self.log_probabilities[:, start : start + _LANGUAGES_PER_BATCH]
            if log_probs.shape[1] < _LANGUAGES_PER_BATCH:
                log_probs = np.pad(
                    log_probs, [(0, 0), (0, 1)], constant_values=-np.log(len(log_probs))
                )
            lattices = (
                SegmentationLattice(self.trie, words[rows])
                for rows in iter_slices(words, _LATTICE_BYTES)
            )
            word_scores = np.concatenate(
                [
                    lattice.log_likelihoods(log_probs[lattice.pieces])
                    for lattice in lattices
                ]
            )
            word_scores[np.asarray(pc.equal(words, " "))] = 0
            text_scores += [
                np.add.reduceat(column.copy()[word_ids], offsets[:-1])
                for column in word_scores.T
            ]
        return np.stack(text_scores, axis=1)

    def expected_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute the expected count of each (piece, language) cell from per-language word counts (E-step)."""
        log_weights = self.log_probabilities.ravel()
        counts = np.zeros(len(log_weights))
        for batch in rebatch_by_size(batches, _LATTICE_BYTES):
            lattice = SegmentationLattice(self.trie, batch["text"])
            language_ids = pc.index_in(
                batch["lang"], pa.array(self.languages)
            ).to_numpy()
            cells = lattice.pieces * len(self.languages) + language_ids[lattice.words]
            edge_counts = (
                lattice.edge_posteriors(log_weights[cells])
                * batch["n"].to_numpy()[lattice.words]
            )
            np.add.at(counts, cells, edge_counts)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})


def fit(
    docs: DataFrame,
    pieces: Sequence[bytes],
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train a model on the rows where both ``text`` and ``lang`` are non-null.

    All single bytes are added to ``pieces`` so that every word can be segmented. ``smoothing`` is the
    probability mass spread uniformly over all pieces. Without labelled rows, the model has no languages.
    """
    vocabulary = list(dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))]))
    labelled_df = docs.select("lang", F.make_valid_utf8("text").alias("text")).dropna()
    doc_counts = _count_documents_per_language(
        labelled_df, MAX_MODEL_BYTES // (4 * len(vocabulary))
    )
    model = LanguageModel(
        PieceTrie({piece: piece_id for piece_id, piece in enumerate(vocabulary)}),
        list(doc_counts),
        np.log([n / sum(doc_counts.values()) for n in doc_counts.values()]),
        np.full(
            (len(vocabulary), len(doc_counts)), -np.log(len(vocabulary)), np.float32
        ),
    )
    if not doc_counts:
        return model
    with scratch_scope(docs.sparkSession):
        partial_counts_df = labelled_df.mapInArrow(
            _count_words, "lang string, text string, n long"
        )
        word_counts_df = materialize(
            partial_counts_df.groupBy("lang", "text").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            model = _run_em_step(model, word_counts_df, smoothing)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from ``text``, returning ``doc_id``, ``lang_pred`` and the posterior ``score``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has
    no languages. Ties go to the language that sorts first. Texts are not truncated, duplicate rows each
    get a prediction, other columns are ignored, and empty input gives empty output.
    """
    return docs.select(
        "doc_id", pushdown_barrier(_predict_language(model)).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language has a probability above ``min_score``."""
    return docs.filter(_predict_language(model)["score"] > min_score)


def _predict_language(model: LanguageModel) -> Column:
    return map_slices(
        model.predict, F.make_valid_utf8("text"), "lang_pred string, score double"
    )


def _tokenize_with_space_prefix(texts: pa.Array) -> Tokens:
    """Split texts into space-prefixed words. A single-space token marks the end of each text."""
    data, offsets = unpack_binary(pc.utf8_lower(texts), np.uint8)
    letters = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
    tokens = tokenize(pack_binary(letters, offsets))
    return tokens._replace(words=pc.binary_join_element_wise("", tokens.words, " "))


def _count_documents_per_language(
    labelled_df: DataFrame, max_languages: int
) -> dict[str, int]:
    doc_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"'lang' has over {max_languages} values; a model of them would not fit into a task"
        )
    return doc_counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        words, word_ids, offsets = _tokenize_with_space_prefix(batch["text"])
        labels = batch["lang"].dictionary_encode()
        token_labels = np.repeat(
            labels.indices.to_numpy().astype(np.int64), np.diff(offsets)
        )
        keys, counts = count_unique(
            np.delete(token_labels << 32 | word_ids, offsets[1:] - 1)
        )
        label_idx, word_idx = np.divmod(keys, 2**32)
        yield pa.record_batch(
            {
                "lang": labels.dictionary.take(label_idx),
                "text": words.take(word_idx),
                "n": counts,
            }
        )


def _run_em_step(
    model: LanguageModel, words: DataFrame, smoothing: float
) -> LanguageModel:
    """Run one EM iteration, collecting at most one row per (piece, language) cell to the driver."""
    partial_counts_df = words.mapInArrow(model.expected_counts, "cell long, n double")
    cell_totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(model.log_probabilities.shape)
    counts.ravel()[cell_totals["cell"].to_numpy()] = cell_totals["n"].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    smoothed_log_probs = np.log((1 - smoothing) * probs + smoothing / len(counts))
    return replace(model, log_probabilities=smoothed_log_probs.astype(np.float32))
