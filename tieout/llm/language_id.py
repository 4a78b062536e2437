"""Word-level language identification with support for code-switched text.

A conditional random field (``tieout.llm.crf``) is fitted to a bounded sample of labelled documents. It is then sent
to the executors, which label every word of every text without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    row_number,
    substr,
    try_element_at,
)

from tieout.errors import ConfigError
from tieout.llm import crf
from tieout.llm.arrays import (
    balanced_slices,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
)
from tieout.llm.frames import require_range, hash_uniform, with_struct_fields
from tieout.llm.workers import map_column_batches, split_on_whitespace, text_bytes

UNDETERMINED = "und"

_PIECE_BYTES = 2**17
_BYTES_TIMES_LANGUAGES = 6 * 2**18


class _LabelledWords(NamedTuple):
    """Per-word batch row indices, character offsets within the text, and model outputs."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    probabilities: np.ndarray
    familiar: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model, with 1 MB of weights per language regardless of corpus size."""

    languages: tuple[str, ...]
    field: crf.Crf

    def predict(self, texts: pa.BinaryArray) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``familiarity`` for each text."""
        expected_counts, familiarity_sums = np.zeros(
            (1 + len(self.languages), len(texts))
        ), np.zeros(len(texts))
        for words in self._label(texts):
            expected_counts[1:] += [
                np.bincount(words.rows, probs, len(texts))
                for probs in words.probabilities
            ]
            familiarity_sums += np.bincount(words.rows, words.familiar, len(texts))
        shares, familiarity = (
            np.round(sums / np.maximum(expected_counts.sum(axis=0), 0.5), 6)
            for sums in (expected_counts, familiarity_sums)
        )
        predicted = pa.array([UNDETERMINED, *self.languages]).take(
            shares.argmax(axis=0)
        )
        fields = {
            "lang_pred": predicted,
            "score": shares.max(axis=0),
            "familiarity": familiarity,
        }
        return pa.record_batch(fields).to_struct_array()

    def spans(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return the spans of consecutive same-language words in each text."""
        runs = [
            _merge_label_runs(*words[:3], words.probabilities.argmax(axis=0))
            for words in self._label(texts)
        ]
        rows, starts, ends, labels = _merge_label_runs(
            *np.hstack([np.zeros((4, 0), np.int64), *runs])
        )
        languages = pa.array(self.languages, pa.string()).take(labels)
        spans = pa.StructArray.from_arrays(
            [starts, ends, languages], ["start", "end", "lang"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))), spans
        )

    def _label(self, texts: pa.BinaryArray) -> Iterator[_LabelledWords]:
        """Label all words in batches linked by forward-backward messages. More languages mean smaller batches."""
        if not self.languages:
            return
        pieces_by_text = [
            list(split_on_whitespace(text, _PIECE_BYTES)) for text in texts.to_pylist()
        ]
        counts = list(map(len, pieces_by_text))
        pieces = [
            piece.decode(errors="replace")
            for parts in pieces_by_text
            for piece in parts
        ]
        rows = segment_ids(counts)
        offsets = lengths_to_offsets(list(map(len, pieces)))
        piece_starts = offsets[:-1] - offsets[lengths_to_offsets(counts)[rows]]
        batches = balanced_slices(
            np.diff(offsets), _BYTES_TIMES_LANGUAGES // max(len(self.languages), 4)
        )

        def label_batch(batch: slice, forward: dict, backward: dict) -> _LabelledWords:
            """Label one batch, updating each text's latest ``forward`` and ``backward`` message in place."""
            words = crf.split_words(pieces[batch])
            word_rows = rows[batch][words.texts]
            shift = (piece_starts[batch] - words.text_starts[:-1])[words.texts]
            first_row, last_row = word_rows[[0, -1]] if len(word_rows) else (None, None)
            *outputs, forward[last_row], backward[first_row] = self.field.label(
                words, word_rows, forward.get(first_row, 1), backward.get(last_row, 1)
            )
            return _LabelledWords(
                word_rows, words.starts + shift, words.ends + shift, *outputs
            )

        # First process the batches that start mid-text in reverse order, to compute their backward messages.
        forward, backward, backward_stack = {}, {}, []
        for batch in reversed(batches):
            backward_stack.append(dict(backward))
            if piece_starts[batch.start]:
                label_batch(batch, {}, backward)
        for batch in batches:
            yield label_batch(batch, forward, backward_stack.pop())


def fit_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 2000,
    passage_chars: int = 1000,
    max_languages: int = 200,
    epochs: int = 2,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring duplicates and rows with a null language or no letters.

    The training sample has at most ``max_documents``, with an equal quota per language. Each document contributes one
    passage of ``passage_chars`` at a random offset. The sample depends only on the rows and the seed. Raises
    ``ConfigError`` if there are more languages than ``max_languages`` or ``max_documents``. Empty input produces a
    model with no languages.
    """
    require_range("max_documents", max_documents, 1)
    docs = labelled_docs.select(col("lang").cast("string"), col("text").cast("string"))
    docs = docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}")).withColumn(
        "draw", hash_uniform(seed, "text")
    )
    doc_counts = docs.groupBy("lang").agg(
        greatest(approx_count_distinct("draw"), lit(1)).alias("size")
    )
    language_limit = min(max_languages, max_documents)
    doc_counts = dict(doc_counts.orderBy("lang").take(language_limit + 1))
    if len(doc_counts) > language_limit:
        raise ConfigError(
            f"the labels name over {language_limit} languages; clean them, or raise the bounds on the sample"
        )
    languages = tuple(sorted(doc_counts))
    quota = max_documents // max(len(doc_counts), 1)

    # Downsample each language to a few times its quota first, to keep the ranking window cheap.
    rates = lit(
        [2 * (quota + 10) / doc_counts[language] for language in languages]
    ).cast("array<double>")
    rates = map_from_arrays(lit(list(languages)).cast("array<string>"), rates)
    start = 1 + hash_uniform(seed + 1, "text") * greatest(
        length("text") - passage_chars, lit(0)
    )
    passage = make_valid_utf8(
        substr("text", start.cast("int"), lit(passage_chars))
    ).alias("passage")
    sample = (
        docs.filter(col("draw") < try_element_at(rates, "lang"))
        .select("lang", "draw", passage)
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "passage"))
    sample = sorted(
        sample.withColumn("rank", rank).filter(col("rank") <= quota).collect()
    )

    labels = np.array([languages.index(row.lang) for row in sample], np.int64)
    return LanguageModel(
        languages,
        crf.train(
            [row.passage for row in sample], labels, len(languages), epochs, seed
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the largest expected share of a text's words, and that share as ``score``.

    The shares sum to 1 even for text in an unseen language. Use ``familiarity`` to detect such text: it is the mean
    fraction of each word's character trigrams that were seen in training.

    Only ``text`` is read, and each row is labelled independently as a single chain of any length. The result is ``und``
    with both metrics 0 if the text is null or has no letters, or if the model has no languages. Ties go to the language
    that sorts first. Existing columns with an output name are overwritten. Empty input produces empty output.
    """
    schema = "lang_pred string, score double, familiarity double"
    return with_struct_fields(
        docs, map_column_batches(docs.sparkSession, model.predict, text_bytes(), schema)
    )


def with_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``: same-language word spans with ``start``, ``end`` (0-based character offsets) and ``lang``."""
    return_type = "array<struct<start: long, end: long, lang: string>>"
    return docs.withColumn(
        "lang_spans",
        map_column_batches(docs.sparkSession, model.spans, text_bytes(), return_type),
    )


def _merge_label_runs(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Merge adjacent spans with the same row and label."""
    is_run_start = run_start_mask(rows, labels)
    return np.array(
        [
            rows[is_run_start],
            starts[is_run_start],
            ends[np.roll(is_run_start, -1)],
            labels[is_run_start],
        ]
    )
