"""Prefix-free parsing and suffix sorting for a text corpus.

Based on Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019). A rolling hash selects short strings as
triggers, and each trigger ends a phrase. Every corpus suffix is then a phrase suffix followed by a suffix of the
parse. No such phrase suffix is a proper prefix of another, so sorting by the dictionary's suffix array and then by
the parse's gives the corpus suffix order, and repeated text adds nothing to either.

Two changes allow the algorithm to run distributed:

* Only the first ``depth`` bytes of a suffix are compared. Each phrase is therefore shuffled with the few following
  bytes of the parse that its suffixes extend into. The phrase and those bytes form its *context*.
* A suffix's trigger is its minimizer (the substring with the smallest hash in those ``depth`` bytes), rather than the
  next string whose hash has a given remainder. Every suffix thus has a trigger, and suffixes that are equal up to
  that depth have the same one. The phrases of each trigger are prefix-free and can be sorted independently.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tieout.llm.arrays import (
    RollingHash,
    from_binary,
    merge_spans,
    factorize,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    to_binary,
)
from tieout.llm.suffix_arrays import TextBuffer

# Location of a context. Its first suffix covers ``length`` bytes from ``start``, which exceeds the depth if the context
# repeats contiguously. ``variant`` distinguishes documents that share an id. A row with a ``size`` of 0 has had its
# context dropped and marks that byte range as a duplicate.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("shard", "<i4"),
        ("size", "<i2"),
        ("phrase_size", "<i2"),
    ]
)

_CHUNK_BYTES = 2**16
_POSITION_MASK = np.uint64(2**20 - 1)


class Parse(NamedTuple):
    """Phrase occurrences, each with a context and a ``LOCATION_DTYPE`` record."""

    contexts: pa.BinaryArray
    places: np.ndarray

    @classmethod
    def concatenate(cls, parts: Sequence["Parse"]) -> "Parse":
        locations = np.concatenate([part.places.view(np.uint8) for part in parts]).view(
            LOCATION_DTYPE
        )
        return cls(pa.concat_arrays([part.contexts for part in parts]), locations)

    @classmethod
    def of_repeats(cls, locations: np.ndarray) -> "Parse":
        """Mark ``locations`` as duplicates in place and return them with empty contexts."""
        locations["size"] = locations["phrase_size"] = 0
        return cls(pa.repeat(b"", len(locations)), locations)

    def take(self, indices: np.ndarray) -> "Parse":
        return Parse(self.contexts.take(indices), self.places.take(indices))


@dataclass(frozen=True)
class PrefixFreeParser:
    """Splits texts into phrases and assigns each to a shard, so that equal suffixes are co-located.

    Phrases are sharded by trigger hash. ``hot_triggers`` is a sorted array of skewed triggers whose phrases would
    overload a single shard. For these, each suffix becomes its own phrase and is sharded by a hash of all its bytes.
    """

    depth: int
    trigger_bytes: int
    shards: int = 1
    hot_triggers: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    def parse(self, batch: pa.RecordBatch) -> Iterator[tuple[Parse, np.ndarray]]:
        """Parse a batch of ``doc_id``, ``variant`` and ``text``, yielding phrases and trigger hashes per chunk."""
        data, offsets = from_binary(batch["text"].cast(pa.binary()))
        doc_ids = batch["doc_id"].to_numpy()
        variants = batch["variant"].to_numpy()
        for base in range(0, len(data) - self.depth + 1, _CHUNK_BYTES):
            chunk = data[base : base + _CHUNK_BYTES + self.depth - 1]
            hashes = RollingHash(chunk)
            boundaries = (
                offsets[(offsets > base) & (offsets < base + len(chunk))] - base
            )
            starts, counts, triggers = self._phrases(hashes, boundaries)
            trigger_hashes = hashes.between(triggers, triggers + self.trigger_bytes)

            shard_keys = trigger_hashes
            is_hot = self._is_hot(trigger_hashes)
            if is_hot.any():
                copies = np.where(is_hot, counts, 1)
                starts = concat_ranges(starts, copies)
                phrases = segment_ids(copies)
                counts = (counts // copies)[phrases]
                triggers = triggers[phrases]
                trigger_hashes = shard_keys[phrases]
                shard_keys = np.where(
                    is_hot[phrases],
                    hashes.between(starts, starts + self.depth),
                    trigger_hashes,
                )

            rows = np.searchsorted(offsets, base + starts, side="right") - 1
            sizes = counts + self.depth - 1
            locations = np.empty(len(starts), LOCATION_DTYPE)
            locations["doc_id"], locations["variant"] = doc_ids[rows], variants[rows]
            locations["start"], locations["length"] = (
                base + starts - offsets[rows],
                self.depth,
            )
            locations["size"], locations["phrase_size"] = (
                sizes,
                triggers + self.trigger_bytes - starts,
            )
            locations["shard"] = (shard_keys >> 16) % self.shards
            yield Parse(self._contexts(chunk, starts, sizes), locations), trigger_hashes

    def _phrases(
        self, hashes: RollingHash, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each phrase's start offset, suffix count and trigger position."""
        minimizers = hashes.windows(self.trigger_bytes) & ~_POSITION_MASK
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        width = 1
        target_width = self.depth - self.trigger_bytes + 1
        while step := min(width, target_width - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        triggers = (minimizers & _POSITION_MASK).view(np.int64)

        # Exclude suffixes that would cross a document boundary.
        crossing = concat_ranges(
            boundaries - self.depth + 1, np.full(len(boundaries), self.depth - 1)
        )
        triggers[crossing[(crossing >= 0) & (crossing < len(triggers))]] = -1
        starts = np.flatnonzero(run_start_mask(triggers))
        counts = np.diff(starts, append=len(triggers))
        is_valid = triggers[starts] >= 0
        return starts[is_valid], counts[is_valid], triggers[starts[is_valid]]

    def _is_hot(self, trigger_hashes: np.ndarray) -> np.ndarray:
        if not len(self.hot_triggers):
            return np.zeros(len(trigger_hashes), bool)
        return (
            self.hot_triggers.take(
                np.searchsorted(self.hot_triggers, trigger_hashes), mode="clip"
            )
            == trigger_hashes
        )

    def _contexts(
        self, chunk: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> pa.BinaryArray:
        width = 2 * self.depth - self.trigger_bytes
        windows = np.lib.stride_tricks.sliding_window_view(
            np.concatenate([chunk, np.zeros(width, np.uint8)]), width
        )
        in_context = np.arange(width, dtype=np.int16) < sizes.astype(np.int16)[:, None]
        return to_binary(windows[starts][in_context], lengths_to_offsets(sizes))


def deduplicate_contexts(parse: Parse, depth: int) -> Parse:
    """Deduplicate whole contexts: if a context occurs in an earlier document, all its suffixes are duplicates.

    Duplicate rows drop their context, and overlapping or adjacent rows with the same document and context are merged.
    This can be applied to any subset of the corpus, any number of times, without changing the final result.
    """
    context_ids, n_contexts = factorize(parse.contexts)
    is_shared = np.bincount(context_ids, minlength=n_contexts)[context_ids] > 1
    rows = np.flatnonzero(is_shared)
    context_ids = context_ids[rows]
    locations = parse.places.take(rows)

    min_doc_ids = np.full(n_contexts, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, context_ids, locations["doc_id"])
    is_duplicate = (locations["doc_id"] > min_doc_ids[context_ids]) & (
        locations["size"] > 0
    )
    locations["length"] += np.where(is_duplicate, locations["size"] - depth, 0)
    context_ids[is_duplicate | (locations["size"] == 0)] = -1

    order = np.lexsort(
        (locations["start"], locations["variant"], locations["doc_id"], context_ids)
    )
    rows = rows[order]
    context_ids = context_ids[order]
    locations = locations.take(order)
    is_run_start = run_start_mask(
        context_ids, locations["doc_id"], locations["variant"]
    )
    starts = locations["start"].astype(np.int64)
    first_rows, ends = merge_spans(is_run_start, starts, starts + locations["length"])
    locations = locations.take(first_rows)
    locations["length"] = ends - starts[first_rows]

    n_resolved = np.searchsorted(context_ids[first_rows], 0)
    unresolved = Parse(
        parse.contexts.take(rows[first_rows[n_resolved:]]), locations[n_resolved:]
    )
    return Parse.concatenate(
        [
            parse.take(np.flatnonzero(~is_shared)),
            unresolved,
            Parse.of_repeats(locations[:n_resolved]),
        ]
    )


def find_repeated_locations(parse: Parse, depth: int, trigger_bytes: int) -> np.ndarray:
    """Return the spans whose suffixes also occur in an earlier document. Requires all phrases of each input trigger."""
    parse = deduplicate_contexts(parse, depth)
    is_unresolved = parse.places["size"] > 0
    resolved = parse.take(np.flatnonzero(~is_unresolved))
    parse = parse.take(np.flatnonzero(is_unresolved))
    rows, suffix_offsets, is_run_start = sort_corpus_suffixes(
        parse, depth, trigger_bytes
    )
    if not len(rows):
        return resolved.places
    doc_ids = parse.places["doc_id"][rows]
    is_duplicate = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    )

    # The suffixes of a phrase overlap, so one span from its first to its last duplicate covers all its duplicates.
    first = np.full(len(parse.places), depth)
    last = np.full(len(parse.places), -1)
    np.minimum.at(first, rows[is_duplicate], suffix_offsets[is_duplicate])
    np.maximum.at(last, rows[is_duplicate], suffix_offsets[is_duplicate])
    duplicate_rows = np.flatnonzero(last >= 0)
    locations = parse.places.take(duplicate_rows)
    locations["start"] += first[duplicate_rows]
    locations["length"] += last[duplicate_rows] - first[duplicate_rows]
    return np.concatenate([resolved.places, locations])


def sort_corpus_suffixes(
    parse: Parse, depth: int, trigger_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the phrases' suffixes, skipping those that the two suffix arrays show to be unique.

    Returns each suffix's row index, its offset within the phrase, and whether it differs from the previous suffix
    in the first ``depth`` bytes.
    """
    data, offsets = from_binary(parse.contexts)
    text = TextBuffer(data)
    starts = offsets[:-1]
    ends = offsets[1:]
    phrase_ends = starts + parse.places["phrase_size"]

    # The parse suffix starts at the phrase's trigger, because consecutive phrases overlap by the trigger.
    parse_suffixes = text.suffix_array(phrase_ends - trigger_bytes, ends)
    forward_lcp = (
        text.longest_matches(phrase_ends - trigger_bytes, ends, parse_suffixes.order)
        - trigger_bytes
    )

    # Sorting the reversed phrases maps equal phrases to one dictionary entry and makes common suffixes adjacent.
    reversed_text = TextBuffer(data[::-1])
    reversed_spans = (len(data) - phrase_ends, len(data) - starts)
    dictionary = reversed_text.suffix_array(*reversed_spans)
    backward_lcp = reversed_text.longest_matches(*reversed_spans, dictionary.order)

    # A suffix can equal another only if both its phrase part and its parse part are shared.
    min_lengths = np.maximum(depth - forward_lcp, trigger_bytes)
    counts = np.maximum(backward_lcp - min_lengths + 1, 0)
    rows = segment_ids(counts)
    lengths = concat_ranges(min_lengths, counts)

    unique_keys, suffix_ids = np.unique(
        dictionary.ranks[rows] * (depth + 1) + lengths, return_inverse=True
    )
    suffix_ends = np.empty_like(unique_keys)
    suffix_ends[suffix_ids] = phrase_ends[rows]
    dictionary_ranks = text.suffix_array(
        suffix_ends - unique_keys % (depth + 1), suffix_ends
    ).ranks[suffix_ids]

    order = np.argsort(dictionary_ranks * len(starts) + parse_suffixes.ranks[rows])
    rows, lengths = rows[order], lengths[order]
    is_run_start = run_start_mask(dictionary_ranks[order])
    tail_starts = phrase_ends[rows]
    remaining = depth - lengths
    tied = np.flatnonzero(~is_run_start)
    is_run_start[tied] = (
        text.common_prefixes(tail_starts[tied - 1], tail_starts[tied], remaining[tied])
        < remaining[tied]
    )
    return rows, parse.places["phrase_size"][rows] - lengths, is_run_start
