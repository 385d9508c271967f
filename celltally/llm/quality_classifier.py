"""Train a document quality classifier with weak supervision (data programming; Ratner et al., 2016).

Heuristic labelling functions vote good or bad on each document, or abstain. Expectation-maximisation
uses their agreement across the corpus to estimate each function's accuracy and the probability that
each document is good. These soft labels train a logistic regression on hashed features, which also
generalises to documents where the labelling functions abstain or conflict.
"""

import math
import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.llm.corpus import (
    BLOCK_BYTES,
    assign_block,
    select_texts_with_id,
    per_text,
    estimate_row_bytes,
    select_texts,
)
from celltally.llm.measures import Measures
from celltally.llm.words import Words, to_string_array, mix64, find_runs
from celltally.parameters import validate_positive_int
from celltally.storage.scratch import materialize_and_measure, release

LabellingFunction = Callable[[Measures], np.ndarray]

_FEATURE_BITS = 18
_MAX_EM_STEPS, _EM_TOLERANCE = 1000, 1e-9
_DESCENT_STEPS = 200
_LEARNING_RATE = 1.0
_MOMENTUM = 0.95
_RIDGE = 1e-4


def vote(good: np.ndarray | bool = False, bad: np.ndarray | bool = False) -> np.ndarray:
    """Encode boolean masks as votes: 1 for good, -1 for bad and 0 for abstain."""
    return np.where(bad, -1, np.where(good, 1, 0)).astype(np.int8)


def _has_diverse_vocabulary(measures: Measures) -> np.ndarray:
    """Check vocabulary size against Heaps' law: in prose, it grows as a power of the text length."""
    return measures.n_distinct_words > measures.n_words**0.75


STANDARD_LABELLERS: Mapping[str, LabellingFunction] = {
    "length": lambda m: vote(bad=m.n_words < 10),
    "symbols": lambda m: vote(bad=5 * m.n_symbols > m.n_words),
    "capitals": lambda m: vote(bad=3 * m.n_capitals > m.word_chars),
    "repetition": lambda m: vote(bad=2 * m.n_repeat_words > m.n_words),
    "vocabulary": lambda m: vote(bad=~_has_diverse_vocabulary(m)),
    "punctuation": lambda m: vote(
        good=(12 * m.n_punctuation < m.word_chars)
        & (m.n_punctuation > 0)
        & _has_diverse_vocabulary(m),
        bad=8 * m.n_punctuation > m.word_chars,
    ),
    "function_words": lambda m: vote(
        good=(6 * m.n_function_words > m.n_words) & _has_diverse_vocabulary(m),
        bad=20 * m.n_function_words < m.n_words,
    ),
    "sentences": lambda m: vote(
        good=(30 * m.n_sentences > m.n_words) & (m.n_words >= 10),
        bad=40 * m.n_sentences < m.n_words,
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene (1979) label model that also treats abstentions as evidence.

    ``prior`` is the fraction of good documents. ``if_good`` and ``if_bad`` hold each labelling function's
    probabilities of voting bad, abstaining and voting good, conditional on the document's class.
    """

    prior: float
    if_good: np.ndarray
    if_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model by EM on distinct vote patterns and their counts, initialised from a majority vote."""
        one_hot_votes = votes[:, :, None] == np.array([-1, 0, 1])

        def estimate_vote_probs(class_counts: np.ndarray) -> np.ndarray:
            return (np.tensordot(class_counts, one_hot_votes, 1) + 1) / (
                class_counts.sum() + 3
            )

        p_good = _sigmoid(2.0 * votes.sum(axis=1))
        for _ in range(_MAX_EM_STEPS):
            prior = (counts @ p_good + 1) / (counts.sum() + 2)
            model = cls(
                float(prior),
                estimate_vote_probs(counts * p_good),
                estimate_vote_probs(counts * (1 - p_good)),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < _EM_TOLERANCE:
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function, excluding abstentions."""
        joint_good = self.prior * self.if_good
        joint_bad = (1 - self.prior) * self.if_bad
        return (joint_good[:, 2] + joint_bad[:, 0]) / (
            1 - joint_good[:, 1] - joint_bad[:, 1]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each row of votes."""
        log_likelihood_ratios = np.log(self.if_good / self.if_bad)[
            np.arange(votes.shape[1]), votes + 1
        ]
        return _sigmoid(
            math.log(self.prior / (1 - self.prior)) + log_likelihood_ratios.sum(axis=1)
        )


@dataclass(frozen=True)
class QualityModel:
    """A label model and the logistic regression weights trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``quality_score`` (0 to 1) and ``kept`` (score >= threshold) for each input row.

        Texts that are null or have no words score 0. Texts are never truncated. Rows are scored
        independently, so ids may be null or duplicated.
        """
        weights = self.weights

        def score_batch(texts: pa.Array) -> dict:
            words = Words(texts)
            return {
                "score": _sigmoid(_HashedFeatures(words).times(weights))
                * (words.counts > 0)
            }

        score = F.round(per_text(score_batch, "score double")["score"], 6)
        scored = select_texts(docs).select("doc_id", score.alias("quality_score"))
        return scored.withColumn("kept", F.col("quality_score") >= threshold)


def train(
    docs: DataFrame,
    labellers: Mapping[str, LabellingFunction] = STANDARD_LABELLERS,
    max_training_docs: int = 20_000,
) -> QualityModel:
    """Fit the label model on all documents, and the classifier on a sample of at most ``max_training_docs`` ids.

    Sampling uses a hash of the id, so rows with a null id only contribute to the label model. Blocks of
    the sample are fitted in parallel and their weights averaged. Empty input gives all-zero weights.
    """
    label_model = fit_label_model(docs, labellers)

    def fit_block(block: pa.Table) -> pa.Table:
        texts = to_string_array(block.sort_by("doc_id")["text"])
        weights = _fit_logistic(
            _HashedFeatures(Words(texts)),
            label_model.posterior(_apply_labellers(texts, labellers)),
        )
        nonzero = np.flatnonzero(weights)
        return pa.table(
            {
                "feature": nonzero,
                "weight": weights[nonzero] * block["size"].to_numpy().sum(),
            }
        )

    texts = select_texts_with_id(docs)
    ids = (
        texts.select("doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(validate_positive_int(max_training_docs, "max_training_docs"))
    )
    sample = texts.join(F.broadcast(ids), "doc_id", "left_semi").withColumn(
        "size", estimate_row_bytes()
    )
    sample, sample_bytes = materialize_and_measure(sample, F.sum("size"))
    avg_weights = (
        sample.withColumn(
            "block",
            assign_block(max(math.ceil(sample_bytes / BLOCK_BYTES), 1), "doc_id"),
        )
        .groupBy("block")
        .applyInArrow(fit_block, "feature long, weight double")
        .groupBy("feature")
        .agg((F.sum("weight") / max(sample_bytes, 1)).alias("weight"))
        .toArrow()
    )
    release(sample)
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    weights[avg_weights["feature"].to_numpy()] = avg_weights["weight"].to_numpy()
    return QualityModel(label_model, weights)


def fit_label_model(
    docs: DataFrame, labellers: Mapping[str, LabellingFunction] = STANDARD_LABELLERS
) -> LabelModel:
    """Fit the label model. Only vote pattern counts are collected, at most ``3 ** len(labellers)`` rows."""

    def compute_votes(texts: pa.Array) -> dict:
        return {"votes": list(_apply_labellers(texts, labellers))}

    votes = per_text(compute_votes, "votes array<tinyint>")["votes"].alias("votes")
    pattern_counts = sorted(docs.select(votes).groupBy("votes").count().collect())
    return LabelModel.fit(
        np.array([row["votes"] for row in pattern_counts], np.int8).reshape(
            -1, len(labellers)
        ),
        np.array([row["count"] for row in pattern_counts]),
    )


class _HashedFeatures:
    """Sparse document-feature matrix of hashed words, word shapes and text length.

    A shape encodes a word's length, the character classes of its first and last byte, and whether it repeats
    the previous word. Values are square roots of relative frequencies, which normalises for text length.
    """

    def __init__(self, words: Words):
        self.n_texts = len(words.counts)
        char_classes = np.minimum(np.arange(256), 0x80)
        for alphabet in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
            char_classes[list(alphabet.encode())] = ord(alphabet[0])
        is_repeat = np.zeros(len(words.starts), np.int64)
        is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
            words.owner[1:] == words.owner[:-1]
        )
        shape_bits = (
            char_classes[words.data[words.starts]] << 9
            | char_classes[words.data[words.ends - 1]] << 1
            | is_repeat
        )
        shapes = np.minimum((words.ends - words.starts + 3) // 4, 6) << 17 | shape_bits
        length_buckets = np.frexp(words.counts)[1][words.owner]
        feature_hashes = (
            words.hashes,
            mix64(shapes.astype(np.uint64)),
            mix64(length_buckets.astype(np.uint64)),
        )
        feature_indices = [
            (hashes >> (64 - _FEATURE_BITS)).view(np.int64) for hashes in feature_hashes
        ]
        flat_indices = np.sort(
            np.concatenate(
                [words.owner << _FEATURE_BITS | indices for indices in feature_indices]
            )
        )
        run_starts, counts = find_runs(flat_indices)
        self.rows, self.columns = np.divmod(
            flat_indices[run_starts], 1 << _FEATURE_BITS
        )
        self.values = np.sqrt(counts / words.counts[self.rows])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_texts)

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * errors[self.rows], 1 << _FEATURE_BITS
        )


def _apply_labellers(
    texts: pa.Array, labellers: Mapping[str, LabellingFunction]
) -> np.ndarray:
    measures = Measures(texts)
    return np.column_stack([labeller(measures) for labeller in labellers.values()])


def _fit_logistic(features: _HashedFeatures, targets: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression to soft labels using gradient descent with momentum."""
    weights = np.zeros(1 << _FEATURE_BITS)
    velocity = np.zeros(1 << _FEATURE_BITS)
    for _ in range(_DESCENT_STEPS):
        errors = (_sigmoid(features.times(weights)) - targets) / len(targets)
        velocity *= _MOMENTUM
        velocity -= _LEARNING_RATE * (
            features.transposed_times(errors) + _RIDGE * weights
        )
        weights += velocity
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
