"""A linear-chain conditional random field (CRF) that tags each word as clean (0) or toxic (1)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from keepline.llm.support.arrow import sizes_to_offsets
from keepline.llm.support.optimize import minimize
from keepline.llm.support.words import Words

PREFIX_LENGTHS = range(3, 9)
MAX_VALUES_PER_FEATURE = 50_000
_MAX_SCORE = 100.0


def _forward_messages(factors: np.ndarray) -> np.ndarray:
    """Compute the normalised forward message into each factor in a chain of 2 x 2 factors.

    Adjacent factors are multiplied in pairs, and the pairs solved recursively. This vectorises the
    standard forward recursion as a prefix scan, so the cost per word does not grow with text length.
    """
    count = factors.shape[2]
    messages = np.full((2, count), 0.5)
    if count > 1:
        even = factors[:, :, 0 : count - 1 : 2]
        odd = factors[:, :, 1::2]
        pairs = np.concatenate(
            [
                even[:, :1] * odd[0] + even[:, 1:] * odd[1],
                factors[:, :, count - count % 2 :],
            ],
            axis=2,
        )
        messages[:, 0::2] = incoming = _forward_messages(pairs / pairs.sum(axis=(0, 1)))
        outgoing = (
            incoming[0, : count // 2] * even[0] + incoming[1, : count // 2] * even[1]
        )
        messages[:, 1::2] = outgoing / outgoing.sum(axis=0)
    return messages


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the pairwise marginals ``[previous tag, tag, word]`` and log partition function of concatenated chains.

    ``scores`` holds each word's emission score for tag 1. No transition applies to a chain's first word.
    """
    factors = np.repeat(np.exp(transitions)[:, :, None], len(scores), axis=2)
    factors[:, :, is_first] = 1.0
    factors[:, 1] *= np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    forward = _forward_messages(factors)[:, None] * factors
    joint = forward * _forward_messages(factors.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1]
    return joint / joint.sum(axis=(0, 1)), np.log(forward.sum(axis=(0, 1))).sum()


def _extract_features(words: Words) -> Iterator[np.ndarray]:
    """Yield hashes of each word, its two neighbours and its prefixes, which generalise a stem to unseen suffixes."""
    word_hashes = words.hashes()
    is_first = words.is_first
    yield word_hashes
    yield np.where(is_first, np.uint64(0), np.roll(word_hashes, 1))
    yield np.roll(np.where(is_first, np.uint64(0), word_hashes), -1)
    yield from map(words.hashes, PREFIX_LENGTHS)


def _active_features(
    words: Words, vocabularies: Sequence[pd.Index]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse feature matrix as the word index and weight index of each in-vocabulary value."""
    rows, columns = [], []
    offsets = sizes_to_offsets(
        np.array([len(vocabulary) for vocabulary in vocabularies])
    )
    for values, vocabulary, offset in zip(
        _extract_features(words), vocabularies, offsets
    ):
        indices = vocabulary.get_indexer(values)
        rows.append(np.flatnonzero(indices >= 0))
        columns.append(offset + indices[rows[-1]])
    return np.concatenate(rows), np.concatenate(columns)


@dataclass(frozen=True, eq=False)
class Tagger:
    """A fitted CRF with one weight per feature value seen on a toxic word, capped by ``MAX_VALUES_PER_FEATURE``."""

    vocabularies: Sequence[pd.Index]
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's probability of being toxic, given its whole text."""
        rows, columns = _active_features(words, self.vocabularies)
        scores = self.bias + np.bincount(rows, self.weights[columns], len(words))
        return (
            forward_backward(scores, self.transitions, words.is_first)[0][:, 1]
            .sum(axis=0)
            .clip(0, 1)
        )

    @classmethod
    def fit(
        cls,
        words: Words,
        tags: np.ndarray,
        penalty: float = 0.3,
        max_iterations: int = 60,
    ) -> "Tagger":
        """Maximise the conditional log-likelihood of ``tags``, with L2 regularisation of strength ``penalty``."""
        vocabularies = [
            pd.Series(values[tags == 1]).value_counts().index[:MAX_VALUES_PER_FEATURE]
            for values in _extract_features(words)
        ]
        rows, columns = _active_features(words, vocabularies)
        n_weights = sum(map(len, vocabularies))
        is_first = words.is_first
        has_previous = (~is_first).astype(float)
        transition_counts = np.bincount(2 * np.roll(tags, 1) + tags, has_previous, 4)
        # Words should default to clean, so regularise the bias towards a negative value rather than 0.
        prior = np.concatenate([np.zeros(4), [-8.0], np.zeros(n_weights)])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            transitions = params[:4]
            bias = params[4]
            weights = params[5:]
            scores = (bias + np.bincount(rows, weights[columns], len(words))).clip(
                -_MAX_SCORE, _MAX_SCORE
            )
            joint, log_partition = forward_backward(
                scores, transitions.reshape(2, 2), is_first
            )
            residuals = joint[:, 1].sum(axis=0) - tags
            transition_grad = (joint @ has_previous).ravel() - transition_counts
            gradient = np.concatenate(
                [
                    transition_grad,
                    [residuals.sum()],
                    np.bincount(columns, residuals[rows], n_weights),
                ]
            )
            loss = log_partition - scores @ tags - transitions @ transition_counts
            return loss + penalty / 2 * np.sum(
                (params - prior) ** 2
            ), gradient + penalty * (params - prior)

        params = minimize(objective, prior, max_iterations, tolerance=1e-3)
        return cls(vocabularies, params[5:], float(params[4]), params[:4].reshape(2, 2))
