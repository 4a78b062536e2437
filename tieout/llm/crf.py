"""A linear-chain conditional random field (CRF) for word-level language identification.

A word's features are its character 1- to 3-grams, its prefixes and suffixes of 2 to 4 characters, the word itself
and its lexicon entry, all hashed into one weight table. Learned transition weights model dependencies between adjacent
labels, and the forward-backward algorithm computes each word's marginal probability for every language.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from tieout.llm.arrays import (
    HASH_MULTIPLIER,
    RollingHash,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

FEATURE_BITS = 18

# Each text is one chain, processed in chunks of this many words. Inference is vectorized across all chunks in a batch.
STRETCH_WORDS = 256

_WORD_SEPARATOR = 1
_AFFIX_LENGTHS = (2, 3, 4)
_LEXICON_MIN_COUNT = 5
_KNOWN_TRIGRAM_MIN_COUNT = 3

_MEAN_RUN_WORDS = 24
_TRAINING_CHAIN_WORDS = 32
_WORDS_PER_STEP = 8192
_MIN_STEPS = 30
_LEARNING_RATE = 0.15


class Words(NamedTuple):
    """Word spans (runs of letters and combining marks) in the concatenated texts.

    ``codes`` holds lowercase code points, with ``_WORD_SEPARATOR`` between words.
    """

    codes: np.ndarray
    hashes: RollingHash
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray

    def take(self, indices: np.ndarray) -> "Words":
        return self._replace(
            starts=self.starts[indices],
            ends=self.ends[indices],
            texts=self.texts[indices],
        )


class _Features(NamedTuple):
    """Feature indices of the distinct words: ``grams`` per character, delimited by ``offsets``; ``traits`` per word."""

    distinct_of_word: np.ndarray
    grams: np.ndarray
    offsets: np.ndarray
    traits: np.ndarray


class Posteriors(NamedTuple):
    """Forward-backward output: per-word ``marginals`` and expected transition counts (``steps``) per label pair.

    For each chain, ``forward`` is the outgoing message to a following chain, and ``backward`` to a preceding one.
    """

    marginals: np.ndarray
    steps: np.ndarray
    forward: np.ndarray
    backward: np.ndarray


class Labelling(NamedTuple):
    """Label ``probabilities`` (a column per word), known-trigram fractions (``familiar``) and boundary messages."""

    probabilities: np.ndarray
    familiar: np.ndarray
    forward: np.ndarray | float
    backward: np.ndarray | float


@dataclass
class Crf:
    """A CRF model with per-language feature weights, transition weights and a lexicon sorted by hash."""

    weights: np.ndarray
    transitions: np.ndarray
    lexicon_hashes: np.ndarray
    lexicon_entries: np.ndarray
    is_familiar: np.ndarray

    def label(
        self,
        words: Words,
        chain_ids: np.ndarray,
        before: np.ndarray | float = 1.0,
        after: np.ndarray | float = 1.0,
    ) -> Labelling:
        """Compute per-word language probabilities. Adjacent words with equal ``chain_ids`` belong to one text.

        ``before`` and ``after`` are incoming messages from any words of the first and last text outside this batch.
        Chunks exchange messages with their neighbours and are recomputed until convergence. This yields the marginals
        of the full chain, and takes two passes unless the language of an entire chunk is ambiguous.
        """
        if not len(chain_ids):
            return Labelling(
                np.zeros((len(self.weights), 0)), np.zeros(0), before, after
            )
        features = self._features(words)
        transitions = np.exp(self.transitions)
        potentials = self._potentials(features)
        positions = np.arange(len(chain_ids)) - np.searchsorted(chain_ids, chain_ids)
        chunk_starts = np.flatnonzero(positions % STRETCH_WORDS == 0)
        lengths = np.diff(chunk_starts, append=len(positions))
        successors = np.flatnonzero(positions[chunk_starts] > 0)

        marginals = np.empty_like(potentials)
        stale = np.arange(len(chunk_starts))
        incoming, outgoing = np.ones((2, 2, len(self.weights), len(chunk_starts)))
        incoming[0, :, 0], incoming[1, :, -1] = before, after
        while len(stale):
            word_idx = concat_ranges(chunk_starts[stale], lengths[stale])
            posteriors = forward_backward(
                potentials.take(word_idx, 1),
                transitions,
                lengths[stale],
                *incoming[:, :, stale]
            )
            marginals[:, word_idx], outgoing[:, :, stale], previous = (
                posteriors.marginals,
                posteriors[2:],
                incoming.copy(),
            )
            incoming[0][:, successors], incoming[1][:, successors - 1] = (
                outgoing[0][:, successors - 1],
                outgoing[1][:, successors],
            )
            stale = np.flatnonzero(
                (abs(incoming - previous) > 1e-12 * previous).any(axis=(0, 1))
            )

        known_fraction = segment_sums(
            self.is_familiar[features.grams[-1]], features.offsets
        ) / np.diff(features.offsets)
        return Labelling(
            marginals,
            known_fraction[features.distinct_of_word],
            outgoing[0, :, -1],
            outgoing[1, :, 0],
        )

    def gradients(
        self, words: Words, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients with respect to the feature weights and transition weights."""
        features = self._features(words)
        positions = np.arange(len(labels))
        lengths = np.bincount(positions // _TRAINING_CHAIN_WORDS)
        posteriors = forward_backward(
            self._potentials(features), np.exp(self.transitions), lengths
        )
        residuals = -posteriors.marginals
        transition_grad = -posteriors.steps
        residuals[labels, positions] += 1
        successors = positions[positions % _TRAINING_CHAIN_WORDS > 0]
        np.add.at(transition_grad, (labels[successors - 1], labels[successors]), 1)

        feature_idx = np.r_[features.grams.ravel(), features.traits.ravel()]
        weight_grad = np.empty_like(self.weights)
        for language, errors in enumerate(residuals):
            per_word = np.bincount(features.distinct_of_word, errors)
            per_ngram = np.repeat(per_word, np.diff(features.offsets))
            contributions = np.r_[
                np.tile(per_ngram, len(features.grams)),
                np.tile(per_word, len(features.traits)),
            ]
            weight_grad[language] = np.bincount(
                feature_idx, contributions, 2**FEATURE_BITS
            )
        return weight_grad, transition_grad

    def note_trigrams(self, words: Words) -> None:
        """Mark character trigrams as known if they occur at least ``_KNOWN_TRIGRAM_MIN_COUNT`` times in ``words``."""
        features = self._features(words)
        counts = np.repeat(
            np.bincount(features.distinct_of_word), np.diff(features.offsets)
        )
        self.is_familiar = (
            np.bincount(features.grams[-1], counts, 2**FEATURE_BITS)
            >= _KNOWN_TRIGRAM_MIN_COUNT
        )

    def _potentials(self, features: _Features) -> np.ndarray:
        scores = np.empty((len(self.weights), features.traits.shape[1]))
        for language, weights in enumerate(self.weights):
            ngram_scores = np.add.reduceat(
                weights.take(features.grams).sum(axis=0), features.offsets[:-1]
            )
            scores[language] = ngram_scores + weights.take(features.traits).sum(
                axis=0, dtype=np.float64
            )
        return np.exp(scores - scores.max(axis=0)).take(
            features.distinct_of_word, axis=1
        )

    def _features(self, words: Words) -> _Features:
        hashes, inverse = np.unique(
            words.hashes.between(words.starts, words.ends), return_inverse=True
        )
        representatives = np.empty(len(hashes), np.int64)
        representatives[inverse] = np.arange(len(inverse))
        starts = words.starts[representatives]
        ends = words.ends[representatives]

        # An n-gram starts at the leading separator or inside the word, and never extends past the trailing separator.
        ngram_starts = concat_ranges(starts - 1, ends - starts + 1)
        first = words.codes[ngram_starts].astype(np.uint64)
        second = words.codes[ngram_starts + 1]
        bigrams = first << np.uint64(21) | second
        trigrams = bigrams << np.uint64(21) | np.where(
            second == _WORD_SEPARATOR, second, words.codes[ngram_starts + 2]
        )

        word_features = [hashes, self._look_up(hashes)]
        for length in _AFFIX_LENGTHS:
            word_features.append(
                words.hashes.between(starts, np.minimum(starts + length, ends))
            )
            word_features.append(
                words.hashes.between(np.maximum(ends - length, starts), ends)
            )
        word_features = [
            _feature_indices((values + np.uint64(kind << 32)) * HASH_MULTIPLIER)
            for kind, values in enumerate(word_features, 1)
        ]
        ngram_features = np.array(
            [
                _feature_indices(first),
                _feature_indices(bigrams),
                _feature_indices(trigrams),
            ]
        )
        return _Features(
            inverse,
            ngram_features,
            lengths_to_offsets(ends - starts + 1),
            np.array(word_features),
        )

    def _look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the lexicon entry for each word hash, or 0 if there is none."""
        indices = np.searchsorted(self.lexicon_hashes, hashes)
        in_lexicon = np.append(self.lexicon_hashes, np.uint64(0))[indices] == hashes
        return np.append(self.lexicon_entries, np.uint64(0))[indices] * in_lexicon


def split_words(texts: Sequence[str]) -> Words:
    """Split texts into words. Each word contains at least one letter."""
    joined = " ".join(["", *texts, "", ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lowercase_table, is_mark = _character_tables()
    codes = lowercase_table.take(code_points, mode="clip")
    in_word = codes != _WORD_SEPARATOR
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    mark_positions = np.flatnonzero(is_mark.take(code_points, mode="clip"))
    has_letter = (
        np.searchsorted(mark_positions, ends) - np.searchsorted(mark_positions, starts)
        < ends - starts
    )
    starts = starts[has_letter]
    ends = ends[has_letter]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
    )
    return Words(codes, RollingHash(codes), text_starts, starts, ends, text_idx)


def forward_backward(
    potentials: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    before: np.ndarray | float = 1.0,
    after: np.ndarray | float = 1.0,
) -> Posteriors:
    """Run the forward-backward algorithm on a batch of chains with the given ``lengths``.

    ``potentials`` has one row per label and one column per word. ``before`` and ``after`` hold the incoming boundary
    messages, one column per chain.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    steps = [starts[:count] + position for position, count in enumerate(active_counts)]
    emissions = [potentials.take(step, axis=1) for step in steps]
    forward, backward = (
        np.broadcast_to(msg, (len(potentials), len(order))).take(order, 1)
        for msg in (before, after)
    )

    alphas = []
    for emission in emissions:
        alpha = emission * forward[:, : emission.shape[1]]
        alphas.append(alpha / alpha.sum(axis=0))
        forward[:, : emission.shape[1]] = transitions.T @ alphas[-1]

    marginals = np.empty_like(potentials)
    pair_sums = np.zeros_like(transitions)
    weighted_beta = potentials[:, :0]
    for step, emission, alpha in zip(steps[::-1], emissions[::-1], alphas[::-1]):
        beta = backward[:, : len(step)]
        alpha = alpha / (alpha * beta).sum(axis=0)
        marginals[:, step] = alpha * beta
        pair_sums += alpha[:, : weighted_beta.shape[1]] @ weighted_beta.T
        weighted_beta = emission * beta
        weighted_beta /= weighted_beta.sum(axis=0)
        beta[:] = transitions @ weighted_beta
    return Posteriors(
        marginals,
        pair_sums * transitions,
        forward[:, order.argsort()],
        backward[:, order.argsort()],
    )


def train(
    texts: Sequence[str], labels: np.ndarray, n_labels: int, epochs: int, seed: int
) -> Crf:
    """Train a CRF on monolingual texts by maximizing the log-likelihood with AdaGrad.

    Monolingual texts contain no language switches, so runs of words are shuffled into synthetic code-switched text
    from which the transition weights are learned.
    """
    words = split_words(texts)
    labels = labels[words.texts]
    weights = np.zeros((n_labels, 2**FEATURE_BITS), np.float32)
    lexicon = _build_lexicon(words, labels, n_labels)
    is_known_trigram = np.zeros(2**FEATURE_BITS, bool)
    model = Crf(weights, np.zeros((n_labels, n_labels)), *lexicon, is_known_trigram)
    if not len(labels):
        return model
    model.note_trigrams(words)
    params = (model.weights, model.transitions)
    rng = np.random.default_rng(seed)
    accumulators = [np.ones_like(param) for param in params]
    steps_per_epoch = -(-len(labels) // _WORDS_PER_STEP)
    for _ in range(max(epochs, _MIN_STEPS // steps_per_epoch)):
        run_starts = np.flatnonzero(
            run_start_mask(words.texts)
            | (rng.random(len(labels)) < 1 / _MEAN_RUN_WORDS)
        )
        order = rng.permutation(len(run_starts))
        shuffled_idx = concat_ranges(
            run_starts[order], np.diff(run_starts, append=len(labels))[order]
        )
        for batch in np.array_split(shuffled_idx, steps_per_epoch):
            for param, accumulator, grad in zip(
                params, accumulators, model.gradients(words.take(batch), labels[batch])
            ):
                accumulator += grad**2
                param += _LEARNING_RATE * grad / np.sqrt(accumulator)
    return model


def _build_lexicon(
    words: Words, labels: np.ndarray, n_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return frequent words' hashes, and entries encoding each word's dominant language and that language's share."""
    hashes, inverse, totals = np.unique(
        words.hashes.between(words.starts, words.ends),
        return_inverse=True,
        return_counts=True,
    )
    pairs, counts = np.unique(inverse * n_labels + labels, return_counts=True)
    order = np.lexsort((-counts, pairs // max(n_labels, 1)))
    word_ids, languages = np.divmod(pairs[order], max(n_labels, 1))
    is_dominant = run_start_mask(word_ids)
    share_bins = 4 * counts[order][is_dominant] // totals
    entries = 1 + 5 * languages[is_dominant] + share_bins
    is_frequent = totals >= _LEXICON_MIN_COUNT
    return hashes[is_frequent], entries[is_frequent].astype(np.uint64)


def _feature_indices(values: np.ndarray) -> np.ndarray:
    return (values * HASH_MULTIPLIER >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


@lru_cache(maxsize=1)
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build a lowercase lookup table and a combining-mark mask, both indexed by code point.

    Non-word characters map to ``_WORD_SEPARATOR``. Unicode has no letters beyond the range these tables cover.
    """
    characters = list(map(chr, range(0x40000)))
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    lower = np.array([ord(character.lower()[0]) for character in characters], np.uint32)
    return (
        np.where(
            (categories == "L") | (categories == "M"), lower, np.uint32(_WORD_SEPARATOR)
        ),
        categories == "M",
    )
