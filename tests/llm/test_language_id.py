"""Tests for the language identification CRF, using exhaustive enumeration of label sequences and held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import sample_dir, read_sample_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    untouched,
    with_conflicting_columns,
)
from tieout.errors import ConfigError
from tieout.llm import crf, jobs, language_id
from tieout.llm.language_id import (
    fit_language_model,
    identify_languages,
    with_language_spans,
)

# Two synthetic languages that share the word "na".
SYLLABLES = {"aa": "ta ne ri mo su ke na", "bb": "zü gor ßch wix öl fyb na"}


def random_language_text(language: str, n_words: int, seed: int) -> str:
    return random_text(n_words, seed, SYLLABLES[language])


def training_rows() -> list[tuple]:
    languages = ["aa"] * 200 + ["bb"] * 30
    return [
        (doc_id, random_language_text(language, 150, doc_id), language)
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "cc"),
        (900, "123", "dd"),
        (901, "words without a label", None),
    ]
    return fit_language_model(
        documents(spark, [*training_rows(), *invalid_rows]), max_documents=40
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 4])
    potentials = rng.random((3, 12))
    transitions = rng.random((3, 3))
    marginals = np.zeros((3, 12))
    transition_counts = np.zeros((3, 3))
    for word_indices in np.split(np.arange(12), np.cumsum(lengths)[:-1]):
        paths = [np.array(path) for path in product(range(3), repeat=len(word_indices))]
        scores = np.array(
            [
                potentials[path, word_indices].prod()
                * transitions[path[:-1], path[1:]].prod()
                for path in paths
            ]
        )
        for path, probability in zip(paths, scores / scores.sum()):
            marginals[path, word_indices] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = crf.forward_backward(potentials, transitions, lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_model_favors_same_language_transitions(model):
    assert model.languages == ("aa", "bb")
    assert model.field.transitions.diagonal().min() > max(
        model.field.transitions[0, 1], model.field.transitions[1, 0]
    )


def test_model_is_independent_of_ids_sources_and_partitioning(spark, model):
    docs = documents(spark, training_rows()[::-1]).withColumns(
        {"doc_id": lit(1), "source": col("lang")}
    )
    assert np.array_equal(
        fit_language_model(docs.repartition(3), max_documents=40).field.weights,
        model.field.weights,
    )


def test_detects_language_switches_and_labels_shared_words_from_context(spark, model):
    parts = [
        f"{random_language_text('aa', 30_000, 1)} na tamori",
        f"Gorwix na {random_language_text('bb', 10_000, 2)} fybzü",
        "kesuta na mori",
    ]
    docs = documents(spark, [", ".join(parts), None])
    mixed_doc, null_doc = with_language_spans(
        identify_languages(docs, model), model
    ).collect()
    assert [
        mixed_doc.text[span.start : span.end] for span in mixed_doc.lang_spans
    ] == parts
    assert [span.lang for span in mixed_doc.lang_spans] == ["aa", "bb", "aa"]
    assert (mixed_doc.lang_pred, mixed_doc.score) == (
        "aa",
        pytest.approx(0.75, abs=0.01),
    )
    assert null_doc.lang_spans == []
    assert all(
        span.end < next_span.start for span, next_span in pairwise(mixed_doc.lang_spans)
    )


@pytest.mark.parametrize(
    "stretch_words, piece_bytes", [(1, 40), (3, 300), (256, 2**17)]
)
def test_chunked_marginals_match_full_sequence_marginals(
    model, monkeypatch, stretch_words, piece_bytes
):
    segments = (
        f"{random_language_text('ab'[i % 2] * 2, i % 5, i)} {'na ' * (i % 9)}{'1 ' * 400 * (i == 7)}"
        for i in range(150)
    )
    texts = [
        "na na",
        " ".join(segments),
        "",
        random_language_text("bb", 300, 1) + " 0" * 300,
        "na",
    ]
    transitions = np.exp(model.field.transitions)
    expected = []
    for text in filter(None, texts):
        potentials = model.field._potentials(
            model.field._features(crf.split_words([text]))
        ).T
        forward, backward = [potentials[0]], [np.ones(2)]
        for forward_potential, backward_potential in zip(
            potentials[1:], potentials[:0:-1]
        ):
            forward.append(
                forward[-1] @ transitions * forward_potential / forward[-1].sum()
            )
            backward.append(
                transitions @ (backward_potential * backward[-1]) / backward[-1].sum()
            )
        expected += [a * b / (a @ b) for a, b in zip(forward, backward[::-1])]

    monkeypatch.setattr(crf, "STRETCH_WORDS", stretch_words)
    monkeypatch.setattr(language_id, "_PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(language_id, "_BYTES_TIMES_LANGUAGES", 12 * piece_bytes)
    actual = np.hstack(
        [words.probabilities for words in model._label(pa.array(texts, pa.binary()))]
    )
    assert np.allclose(actual.T, expected, rtol=1e-9, atol=0)


def test_unseen_scripts_and_gibberish_have_low_familiarity(spark, model):
    texts = [
        random_language_text("aa", 50, 999),
        "это совсем другой язык",
        "هذه لغة أخرى تماما",
        "qjvp dlqqh pvjd hhqpl",
    ]
    known_score, *unknown_scores = (
        row.familiarity
        for row in identify_languages(documents(spark, texts), model).collect()
    )
    assert known_score > 0.95 and max(unknown_scores) < 0.2


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ConfigError, match="over 1 languages"):
        fit_language_model(documents(spark, training_rows()), max_languages=1)


def test_handles_edge_case_rows(spark, model):
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, edge_case_rows()), "score"), model
    ).collect()
    assert len(predictions) == len(edge_case_rows()) and all(
        map(untouched, predictions)
    )
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_model_without_training_data_predicts_undetermined(spark):
    predictions = identify_languages(
        documents(spark, ["words"]), fit_language_model(documents(spark, []))
    )
    assert predictions.select("lang_pred", "score").collect() == [("und", 0)]


def test_held_out_accuracy_on_sample_data(spark):
    table = read_sample_table("documents")
    true_labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    predictions = jobs.language_identification(spark, str(sample_dir())).collect()
    held_out_matches = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(true_labels)
        and 0.2 < len(held_out_matches) / len(predictions) < 0.3
    )
    assert np.mean(held_out_matches) >= 0.98
