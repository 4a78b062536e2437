"""Encoding texts with a public tokenizer file, in batches of even size in bytes.

The ids are those that the file's own library gives for the whole text: ``tokenizers`` for ``.json``, and
``sentencepiece`` for ``.model``. Nothing is added, padded or truncated, and special strings inside a text are handled
as that library does by default. Bytes that are not UTF-8 count as the replacement character.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tieout.errors import ConfigError, require_choice
from tieout.llm.arrays import (
    balanced_slices,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_binary,
)
from tieout.llm.workers import BATCH_BYTES

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_PIECE_BYTES = 64 * 2**10
_CONTEXT_BYTES = 64
_RUN_CONTEXT_BYTES = 2048
_MAX_BOUNDARY_ATTEMPTS = 8
_MAX_TOKEN_LENGTH = 128
_BYTES_PER_CALL = 2**17
_CACHED_WORDS = 500_000
_WORDS_PER_CALL = 64
_IDS_PER_COPY = 2**17

_SINGLE_SPACE_PATTERN = re.compile(rb"(?<=\S)[ \n](?=\S)")
# Where a word, a run of letters or a number ends.
_BOUNDARY_PATTERN = re.compile(r"(?<=\S)\s|(?<=[^\W\d_])[\W\d_]|(?<=\d)\D")


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a tokenizer file. It travels with the tasks, so executors need no copy of the file."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | os.PathLike | None = None) -> "TokenizerFile":
        """Read a local file; by default the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ConfigError("name a tokenizer file, or set TOKENIZER_DIR")
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
        require_choice("tokenizer file type", path.suffix, (".json", ".model"))
        return cls(path.suffix, path.read_bytes())

    def encoder(self) -> "Encoder":
        """The encoder of this process, which lives on from task to task."""
        return _load(self)

    def id_type(self, end_id: int) -> str:
        """The narrowest little-endian type that holds the vocabulary and the end id."""
        return "<u2" if max(self.encoder().id_count - 1, end_id) < 2**16 else "<u4"


class Encoder:
    """Encodes any number of texts of any length, a few megabytes at a time."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], id_count: int):
        self._call = encode
        self.id_count = id_count

    def count(self, texts: pa.BinaryArray) -> np.ndarray:
        """The number of tokens of each text."""
        pieces, offsets = self._pieces(texts)
        return segment_sums(
            np.concatenate([offsets[:0], *map(self._count, self._batches(pieces))]),
            offsets,
        )

    def encode(
        self, texts: pa.BinaryArray, end_id: int, id_type: str | np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and their offsets."""
        pieces, offsets = self._pieces(texts)
        ends_text = np.isin(np.arange(1, len(pieces) + 1), offsets)
        content, counts = bytearray(), offsets[:0]
        for ids, sizes in map(self._encode, self._batches(pieces)):
            is_last = ends_text[len(counts) :][: len(sizes)]
            content += np.insert(
                ids.astype(id_type), np.cumsum(sizes)[is_last], end_id
            ).data
            counts = np.r_[counts, sizes + is_last]
        return np.frombuffer(content, id_type), lengths_to_offsets(counts)[offsets]

    def split(self, text: bytes | memoryview) -> Iterator[tuple[int, int]]:
        """Where to cut a long text, and where to go on after each cut, so that the pieces' ids are those of the whole.

        A tokenizer that puts a space before every text can only be cut at a space. Others can be cut in any text.
        """
        start, search = 0, _PIECE_BYTES
        while search + _PIECE_BYTES < len(text):
            cuts = (
                (cut, self._safe_resumption(text, cut))
                for cut in _borders(text, search)
            )
            found = next((both for both in cuts if both[1] is not None), None)
            if not found and search <= start + 2 * _PIECE_BYTES:
                found = self._cut_inside_run(text, start, search)
            if found:
                yield found
                start = search = found[1]
            search += _PIECE_BYTES

    def _count(self, pieces: pa.BinaryArray) -> np.ndarray:
        return self._encode(pieces)[1]

    def _encode(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        return _encode_in_batches(self._ask_library, pieces)

    def _ask_library(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._call(
            pieces.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    @staticmethod
    def _batches(pieces: pa.BinaryArray) -> Iterator[pa.BinaryArray]:
        return (
            pieces[part]
            for part in balanced_slices(
                pc.binary_length(pieces).to_numpy(), BATCH_BYTES * 5 // 4
            )
        )

    def _pieces(self, texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """The texts with the long ones cut up, and the offsets of each text's pieces. Pieces share the texts' bytes."""
        data, offsets = from_binary(_ensure_valid_utf8(texts))
        long = np.flatnonzero(np.diff(offsets) > _PIECE_BYTES)
        found = [
            (row, *both)
            for row in long
            for both in self.split(data[offsets[row] : offsets[row + 1]].data)
        ]
        rows, cuts, resumptions = np.array(found, np.int64).reshape(-1, 3).T
        starts = np.insert(offsets, rows + 1, offsets[rows] + resumptions)
        skipped = (offsets[rows] + cuts)[resumptions > cuts]
        if len(skipped):
            data, starts = np.delete(data, skipped), starts - np.searchsorted(
                skipped, starts
            )
        return to_binary(data, starts), lengths_to_offsets(
            np.bincount(rows, minlength=len(texts)) + 1
        )

    def _safe_resumption(self, text: bytes | memoryview, cut: int) -> int | None:
        """Where to go on after a cut at a border, so that the tokens around it stay the same; None if nowhere.

        Some tokenizers need a space at the head of the next piece, and others put one there themselves.
        """
        start = cut - _CONTEXT_BYTES
        end = cut + _CONTEXT_BYTES
        parts = (text[start:end], text[start:cut], text[cut:end], text[cut + 1 : end])
        whole, left, right, without_space = self._call(list(map(_decoded, parts)))
        if whole == left + right:
            return cut
        return (
            cut + 1 if text[cut] == ord(" ") and whole == left + without_space else None
        )

    def _cut_inside_run(
        self, text: bytes | memoryview, start: int, search: int
    ) -> tuple[int, int] | None:
        """A cut between two tokens of an endless word. They depend on its start, so the piece is encoded whole."""
        stretch = _decoded(text[start : search + _RUN_CONTEXT_BYTES])
        first = len(_decoded(text[start:search]))
        (whole,) = self._call([stretch])
        for at in range(first, min(first + _MAX_TOKEN_LENGTH, len(stretch))):
            (right,) = self._call([stretch[at:]])
            if (
                whole[len(whole) - len(right) :] == right
                and whole == self._call([stretch[:at]])[0] + right
            ):
                cut = start + len(stretch[:at].encode())
                return cut, cut
        return None


class CachedWordEncoder(Encoder):
    """For byte-level BPE, whose tokens never reach from a word into the white space after it.

    The library is asked only about words that this process does not remember, which makes it several times faster.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], token_bytes: np.ndarray
    ):
        super().__init__(encode, len(token_bytes))
        self._token_bytes = token_bytes
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._counts = np.zeros(0, np.int64)
        self._uses = np.zeros(0, np.int64)

    def _count(self, pieces: pa.BinaryArray) -> np.ndarray:
        words, offsets = self._look_up(pieces)
        return segment_sums(self._counts[words], offsets)

    def _encode(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = self._look_up(pieces)
        return self._ids_of(words), segment_sums(self._counts[words], offsets)

    def _ids_of(self, words: np.ndarray) -> np.ndarray:
        starts = lengths_to_offsets(self._counts)[words]
        counts = self._counts[words]
        portions = (
            self._ids[concat_ranges(starts[part], counts[part])]
            for part in balanced_slices(counts, _IDS_PER_COPY)
        )
        return np.concatenate([self._ids[:0], *portions])

    def _look_up(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word among the remembered ones, and the offsets of each piece's words."""
        if (
            len(self._words) > _CACHED_WORDS
            or self._words.nbytes + self._ids.nbytes > 48 * _CACHED_WORDS
        ):
            self._forget_rare_words()
        data, offsets = from_binary(pieces)
        is_cut = _word_end_mask(data)
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        known = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, to_binary(data, cuts)]
        ).dictionary_encode()
        ids, counts = _encode_in_batches(self._encode_words, encoded.dictionary[known:])
        words = encoded.indices.to_numpy()[known:].astype(np.int64)
        uses = np.bincount(words, minlength=len(encoded.dictionary))
        uses[:known] += self._uses
        self._words, self._uses = encoded.dictionary, uses
        self._ids, self._counts = np.r_[self._ids, ids], np.r_[self._counts, counts]
        return words, np.searchsorted(cuts, offsets)

    def _encode_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words strung together wherever that is safe, and tell their ids apart by the bytes they cover."""
        data, offsets = from_binary(words)
        apart = ~_word_end_mask(data)[offsets]
        apart[::_WORDS_PER_CALL] = True
        ids, _ = self._ask_library(to_binary(data, offsets[apart]))
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _forget_rare_words(self) -> None:
        worth = np.where(pc.binary_length(self._words).to_numpy() <= 64, self._uses, 0)
        kept = np.argsort(-worth)[: min(_CACHED_WORDS // 2, np.count_nonzero(worth))]
        self._ids, self._counts = self._ids_of(kept), self._counts[kept]
        self._words, self._uses = self._words.take(kept), self._uses[kept]


@lru_cache(maxsize=1)
def _load(file: TokenizerFile) -> Encoder:
    if file.suffix == ".model":
        processor = SentencePieceProcessor(model_proto=file.content)
        return Encoder(
            lambda texts: processor.encode(texts, num_threads=1), processor.vocab_size()
        )

    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    id_count = max(vocabulary.values()) + 1
    settings = json.loads(file.content)
    if not _is_plain_byte_level(settings):
        return Encoder(encode, id_count)
    # Such a vocabulary spells each byte as one character; only added tokens are written out as text.
    token_bytes = np.zeros(id_count, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token in settings["added_tokens"]:
        token_bytes[token["id"]] = len(token["content"].encode())
    return CachedWordEncoder(encode, token_bytes)


def _is_plain_byte_level(settings: dict) -> bool:
    """Whether the tokens cover a text's bytes as they are, and none joins a word to the white space after it."""
    splitter = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and (splitter.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in settings["added_tokens"]
        )
    )


def _encode_in_batches(
    encode: Callable, texts: pa.BinaryArray
) -> tuple[np.ndarray, np.ndarray]:
    """The ids and counts of some texts, a few at a time: the library needs over a hundred bytes for each token."""
    parts = (
        encode(texts[part])
        for part in balanced_slices(pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL)
    )
    return tuple(
        map(
            np.concatenate, zip((np.zeros(0, np.uint32), np.zeros(0, np.int64)), *parts)
        )
    )


def _borders(text: bytes | memoryview, search: int) -> Iterator[int]:
    """A few places soon after ``search`` where tokenizers tend to part words: a lone space, then the end of any run."""
    if space := _SINGLE_SPACE_PATTERN.search(text, search, search + _PIECE_BYTES):
        yield space.start()
    while text[search] & 0xC0 == 0x80:
        search += 1
    stretch = _decoded(text[search : search + _PIECE_BYTES])
    for border in islice(_BOUNDARY_PATTERN.finditer(stretch), _MAX_BOUNDARY_ATTEMPTS):
        yield search + len(stretch[: border.start()].encode())


def _decoded(text: bytes | memoryview) -> str:
    """The text without the characters that are cut off at either end."""
    return str(text, "utf-8", "ignore")


def _ensure_valid_utf8(texts: pa.BinaryArray) -> pa.BinaryArray:
    try:
        texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.binary()
        )
    return texts


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """For each position up to the end, whether a space or line feed stands there that follows no white space."""
    ends = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
    ends[2:][spaces] = ~_whitespace_suffix_table()[data[spaces], data[1:][spaces]]
    return ends


@lru_cache(maxsize=1)
def _whitespace_suffix_table() -> np.ndarray:
    """For any two bytes, whether a white-space character can end in them."""
    endings = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x10000))):
        *head, last = space.encode()
        endings[head[-1] if head else slice(None), last] = True
    return endings
