"""Word shingle sets, represented as sorted 64-bit hashes."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tieout.llm.arrays import (
    balanced_slices,
    mixed,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from tieout.llm.workers import split_on_whitespace

_PIECE_BYTES = 2**20


def shingle_sets(
    texts: pa.BinaryArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words produces one shingle, and a text with no words produces none.
    """
    word_hashes, word_counts = _word_hashes(texts)
    # Zero padding after each text stops shingles from crossing text boundaries and completes a short text's shingle.
    padding = shingle_words - 1
    word_hashes = np.insert(
        word_hashes, np.repeat(lengths_to_offsets(word_counts)[1:], padding), 0
    )
    hashes = np.zeros(max(len(word_hashes) - padding, 0), np.uint64)
    for position in range(shingle_words):
        hashes = mixed(hashes + word_hashes[position : position + len(hashes)])

    shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
    hashes = hashes[
        concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], shingle_counts)
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for segment in np.split(hashes, offsets[1:-1]):
        segment.sort()
    is_first = run_start_mask(segment_ids(shingle_counts), hashes)
    return hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def _word_hashes(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes and each text's word count. Word strings are materialized one chunk at a time."""
    chunks_by_text = [
        list(split_on_whitespace(text, _PIECE_BYTES)) for text in texts.to_pylist()
    ]
    chunks = pa.array(chain.from_iterable(chunks_by_text), pa.binary()).view(
        pa.string()
    )
    hashes = [np.zeros(0, np.uint64)]
    counts = [np.zeros(0, np.int64)]
    for batch_slice in balanced_slices(
        pc.binary_length(chunks).to_numpy(), _PIECE_BYTES
    ):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(chunks[batch_slice]))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        words = tokens.values.view(pa.binary()).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        hashes.append(vocab_hashes[words.indices.to_numpy()[is_word]])
        counts.append(segment_sums(is_word, tokens.offsets.to_numpy()))
    return np.concatenate(hashes), segment_sums(
        np.concatenate(counts), lengths_to_offsets(list(map(len, chunks_by_text)))
    )
