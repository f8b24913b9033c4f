"""A linear-chain conditional random field over hashed word features.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). Sequences are concatenated
in flat arrays and processed as a batch, one position at a time. Throughout, `local` holds the
emission potentials and `moves` the transition potentials.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pageworth.llm.batches import (
    enumerate_runs,
    counts_to_offsets,
    rolling_hashes,
    mix_hash,
)

FEATURE_BITS = 16
NGRAM_LENGTHS = (1, 2, 3)
AFFIX_LENGTHS = (1, 2, 3, 4)

# Long sequences are split into segments of this many words. The cost per word is cubic in the label
# count, so this only helps with few labels. Neither setting affects results beyond rounding.
_STRETCH_WORDS = 2048
_MAX_SEGMENT_LABELS = 24

_EPOCHS = 30
_LEARNING_RATE = 0.15
_TRANSITION_RATE = 0.5
_PENALTY = 1.0

# Parallel arrays for one feature type: word indices and their hashed feature indices.
Features = tuple[np.ndarray, np.ndarray]


class NormalizedWords:
    """A batch of words, lowercased and stripped of non-letter characters."""

    def __init__(self, words: pa.Array) -> None:
        joined = " ".join([*words.to_numpy(zero_copy_only=False), ""]).lower()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        self._letters = code_points[is_letter].astype(np.uint64)
        self._ends = np.cumsum(is_letter)[code_points == ord(" ")]
        self.lengths = np.diff(self._ends, prepend=0)
        self._starts = self._ends - self.lengths
        self.hashes = rolling_hashes(self._letters, self._starts, self._ends)

    def features(self, lexicons: Sequence[np.ndarray]) -> Iterator[Features]:
        """Yield character n-gram, prefix, suffix and lexicon membership (by word hash) features."""
        word_ids = np.repeat(np.arange(len(self.lengths)), self.lengths)
        ngrams = np.zeros(len(word_ids) + 1, np.uint64)
        for length in range(1, max(*NGRAM_LENGTHS, *AFFIX_LENGTHS) + 1):
            ngrams = mix_hash(ngrams[:-1] + self._letters[length - 1 :])
            if length in NGRAM_LENGTHS:
                within_word = np.flatnonzero(
                    word_ids[: len(ngrams)] == word_ids[length - 1 :]
                )
                yield word_ids[within_word], _feature_indices(
                    ngrams[within_word], kind=0
                )
            if length in AFFIX_LENGTHS:
                words = np.flatnonzero(self.lengths >= length)
                yield words, _feature_indices(ngrams[self._starts[words]], kind=1)
                yield words, _feature_indices(
                    ngrams[self._ends[words] - length], kind=2
                )
        for lexicon_id, lexicon in enumerate(lexicons):
            words = np.flatnonzero(np.isin(self.hashes, lexicon))
            yield words, _feature_indices(
                np.full(len(words), lexicon_id, np.uint64), kind=3
            )


class LinearChainCRF(NamedTuple):
    """The learned parameters of a linear-chain CRF."""

    weights: np.ndarray  # indexed by [label, feature]
    transitions: np.ndarray  # indexed by [label, next label]

    def marginals(
        self, features: Iterable[Features], word_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the marginal probability of each label at each position, given its sequence.

        `word_ids` maps each position to one of the words described by `features`.
        """
        forward, local, backward = self.messages(features, word_ids, lengths)
        return _normalize_rows(forward * local * backward)

    def messages(
        self, features: Iterable[Features], word_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the forward message, emission potentials and backward message at each position."""
        local = self.evidence(features, word_ids)
        moves = np.exp(self.transitions).astype(np.float32)
        backward = _forward_messages(local[::-1], lengths[::-1], moves.T)[::-1]
        return _forward_messages(local, lengths, moves), local, backward

    def evidence(
        self, features: Iterable[Features], word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the emission potential of each label at each position, ignoring context."""
        scores = np.zeros((len(self.weights), word_ids.max(initial=-1) + 1))
        for words, feature_ids in features:
            for score, weights in zip(scores, self.weights):
                score += np.bincount(words, weights[feature_ids], len(score))
        return (
            np.exp(scores - scores.max(axis=0))
            .T.astype(np.float32, order="C")
            .take(word_ids, 0)
        )

    def marginals_in_pieces(
        self, get_emissions: Callable[[int], np.ndarray], n_chunks: int
    ) -> Iterator[np.ndarray]:
        """Yield the exact `marginals` of one long sequence, one chunk at a time.

        An initial backward pass stores only the message each chunk receives from later chunks.
        """
        moves = np.exp(self.transitions).astype(np.float32)

        def propagate(
            local: np.ndarray, incoming: np.ndarray, moves: np.ndarray
        ) -> tuple:
            seeded = np.concatenate([local[:1] * incoming, local[1:]])
            messages = _forward_messages(seeded, np.array([len(local)]), moves)
            messages[0] = incoming
            return messages, _normalize_rows((messages[-1:] * local[-1:]) @ moves)[0]

        fwd_message = np.ones(len(moves), np.float32)
        bwd_messages = [fwd_message]
        for chunk in reversed(range(1, n_chunks)):
            bwd_messages.append(
                propagate(get_emissions(chunk)[::-1], bwd_messages[-1], moves.T)[1]
            )
        for local in map(get_emissions, range(n_chunks)):
            forward, fwd_message = propagate(local, fwd_message, moves)
            backward, _ = propagate(local[::-1], bwd_messages.pop(), moves.T)
            yield _normalize_rows(forward * local * backward[::-1])


def fit_crf(
    features: Sequence[Features],
    word_ids: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
) -> LinearChainCRF:
    """Fit a CRF with AdaGrad, maximizing the L2-regularized conditional likelihood of `labels`."""
    model = LinearChainCRF(
        np.zeros((n_labels, 2**FEATURE_BITS)), np.zeros((n_labels, n_labels))
    )
    sq_grad_sums = [np.full_like(params, 1.0) for params in model]
    one_hot = np.eye(n_labels)[labels]
    non_initial = np.flatnonzero(enumerate_runs(lengths)[1])
    for _ in range(_EPOCHS):
        forward, local, backward = model.messages(features, word_ids, lengths)
        errors = _normalize_rows(forward * local * backward) - one_hot
        weight_grad = np.zeros_like(model.weights)
        for grad, error in zip(weight_grad, errors.T):
            word_errors = np.bincount(word_ids, error)
            for words, feature_ids in features:
                grad += np.bincount(feature_ids, word_errors[words], len(grad))

        moves = np.exp(model.transitions)
        left = (forward * local)[non_initial - 1]
        right = (local * backward)[non_initial]
        left = left / np.sum(left @ moves * right, axis=1, keepdims=True)
        trans_grad = (
            moves * (left.T @ right) - one_hot[non_initial - 1].T @ one_hot[non_initial]
        )

        steps = zip(
            model,
            (weight_grad, trans_grad),
            sq_grad_sums,
            (_LEARNING_RATE, _TRANSITION_RATE),
        )
        for params, grad, sq_grad_sum, rate in steps:
            grad += _PENALTY * params
            sq_grad_sum += grad**2
            params -= rate * grad / np.sqrt(sq_grad_sum)
    return model


def _forward_messages(
    local: np.ndarray, lengths: np.ndarray, moves: np.ndarray
) -> np.ndarray:
    """Return the scaled forward message at each position of each sequence.

    A long sequence would need one NumPy call per word, so it is split into segments. Each segment's
    incoming message is computed first, and then all segments are processed as a batch.
    """
    sequence_idx, segment_idx = enumerate_runs(-(-lengths // _STRETCH_WORDS))
    starts = counts_to_offsets(lengths)[sequence_idx] + segment_idx * _STRETCH_WORDS
    bounds = starts[segment_idx > 0]
    if not len(bounds) or len(moves) > _MAX_SEGMENT_LABELS:
        return _sweep_together(local, lengths, moves)
    incoming = _boundary_messages(
        local, bounds, segment_idx[segment_idx > 0] == 1, moves
    )
    seeded = local.copy()
    seeded[bounds] *= incoming
    messages = _sweep_together(seeded, np.diff(starts, append=len(local)), moves)
    messages[bounds] = incoming
    return messages


def _boundary_messages(
    local: np.ndarray, bounds: np.ndarray, is_first: np.ndarray, moves: np.ndarray
) -> np.ndarray:
    """Return the message at each boundary, using the preceding segment's transfer matrix."""
    labels = len(moves)
    matrices = np.tile(np.eye(labels, dtype=local.dtype), (len(bounds), 1, 1))
    for step in range(-_STRETCH_WORDS, 0):
        propagated = (matrices * local[bounds + step, None]).reshape(-1, labels) @ moves
        matrices = _normalize_rows(propagated.reshape(len(bounds), -1)).reshape(
            matrices.shape
        )
    messages = np.empty((len(bounds), labels), local.dtype)
    for i, matrix in enumerate(matrices):
        unnormalized = matrix.sum(axis=0) if is_first[i] else messages[i - 1] @ matrix
        messages[i] = unnormalized / unnormalized.sum()
    return messages


def _sweep_together(
    local: np.ndarray, lengths: np.ndarray, moves: np.ndarray
) -> np.ndarray:
    """Run a batched forward pass, with one step per word of the longest sequence."""
    sequence_idx, step = enumerate_runs(lengths)
    # Order by step, then by descending sequence length, so each step is a contiguous slice.
    offsets = counts_to_offsets(np.bincount(step))
    packed_idx = offsets[step] + np.argsort(np.argsort(-lengths))[sequence_idx]
    order = np.empty_like(packed_idx)
    order[packed_idx] = np.arange(len(packed_idx))
    emissions = local.take(order, 0)
    messages = np.ones(local.shape, local.dtype)
    moves_with_sums = np.column_stack([moves, moves.sum(axis=1)])
    prev_start = 0
    for start, end in pairwise(offsets[1:].tolist()):
        prev_step = slice(prev_start, prev_start + end - start)
        unnormalized = np.dot(
            messages[prev_step] * emissions[prev_step], moves_with_sums
        )
        np.divide(unnormalized[:, :-1], unnormalized[:, -1:], out=messages[start:end])
        prev_start = start
    return messages.take(packed_idx, 0)


def _feature_indices(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (mix_hash(hashes + np.uint64(kind << 32)) >> 64 - FEATURE_BITS).view(
        np.int64
    )


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / (values @ np.ones((values.shape[1], 1), values.dtype))
