"""End-to-end pipeline tests, checking that each stage is applied to the previous stage's output."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.helpers import run_concurrently
from tests.llm.corpus import (
    documents,
    library_ids,
    edge_case_rows,
    random_text,
    untouched,
    with_conflicting_columns,
)
from tieout.llm.encoded import encode_documents
from tieout.storage import materialize

CONFLICTING_COLUMNS = (
    "document",
    "score",
    "lang_pred",
    "familiarity",
    "n_removed",
    "epoch",
    "position",
    "fingerprint",
)
BOILERPLATE_LINE = "tane rimo suke ladi"


def planted(spark):
    """Build valid documents 0 to 119, a third of them from one source, plus documents the stages must filter out."""
    rows = [
        (i, f"{BOILERPLATE_LINE}\n{random_text(300, i)}", "en", f"s{i % 3 and i % 8}")
        for i in range(120)
    ]
    rows += [
        (200, "12 34 !!"),
        (201, None),
        (202, BOILERPLATE_LINE),
        (203, rows[5][1].upper().partition("\n")[2]),
    ]
    rows += [
        (204, "это совсем другой язык", None),
        (205, "qjvx wfqqh zvjb hhqcz", None),
    ]
    return documents(spark, rows).withColumn("n_chars", length("text").cast("long"))


def unpack_sequences(sequences: list) -> dict[int, list[int]]:
    """Reconstruct each document's token ids from packed sequences, asserting that only the last one has padding."""
    segments, ids_by_doc = [], defaultdict(list)
    for sequence_id, row in enumerate(sorted(sequences)):
        *ids, padding = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        assert (row.sequence_id, row.n_tokens + len(padding)) == (
            sequence_id,
            2048,
        ) and set(padding) <= {1}
        assert not len(padding) or sequence_id == len(sequences) - 1
        segments += zip(row.starts, row.doc_ids, ids)
    for _, doc_id, ids in sorted(segments, key=lambda segment: segment[0]):
        ids_by_doc[doc_id] += ids.tolist()
    return ids_by_doc


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    planted(spark).write.parquet(str(folder / "documents.parquet"))

    def run_stages(docs):
        stage_outputs = []
        for _, stage_fn in corpus_pipeline.STAGES:
            docs = materialize(stage_fn(spark, docs, str(folder)))
            stage_outputs.append((docs.dtypes, docs.collect()))
        return stage_outputs

    return run_concurrently(
        {
            "planted": lambda: run_stages(planted(spark)),
            "odd": lambda: run_stages(
                with_conflicting_columns(
                    documents(spark, edge_case_rows()), *CONFLICTING_COLUMNS
                )
            ),
            "empty": lambda: run_stages(documents(spark, [])),
            "run": lambda: corpus_pipeline.run(spark, str(folder)).collect(),
        }
    )


def test_each_stage_filters_expected_documents_and_keeps_valid_ones(spark, results):
    schemas, (identified, cleaned, deduplicated, mixed, sequences) = zip(
        *results["planted"].result()
    )
    assert all(schema == planted(spark).dtypes for schema in schemas[:-1])
    assert sorted(row.doc_id for row in identified) == [*range(120), 202, 203]
    assert sorted(row.doc_id for row in cleaned) == [*range(120), 203]
    assert [row.doc_id for row in cleaned if row.text.startswith(BOILERPLATE_LINE)] == [
        0
    ]
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert sorted(row.doc_id for row in deduplicated) == list(range(120))

    dropped_by_source = Counter(row.source for row in deduplicated) - Counter(
        row.source for row in mixed
    )
    assert len({row.doc_id for row in mixed}) == len(mixed) == pytest.approx(108, abs=3)
    assert dropped_by_source["s0"] >= 0.8 * dropped_by_source.total()
    assert unpack_sequences(sequences) == {
        row.doc_id: [*library_ids(row.text), 1] for row in mixed
    }


def test_packing_reuses_token_ids_from_mixing(spark, tmp_path):
    corpus_pipeline.mix_to_target_weights(spark, planted(spark), "").write.parquet(
        str(tmp_path / "mixed")
    )
    mixed_df = spark.read.parquet(str(tmp_path / "mixed"))
    assert (
        encode_documents(mixed_df, end_id=1).table.count()
        == planted(spark).count()
        > mixed_df.count()
    )


def test_run_matches_stage_by_stage_execution(results):
    assert sorted(results["run"].result()) == sorted(results["planted"].result()[-1][1])


def test_run_resumes_from_failed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    executed_stages = []
    failures = [RuntimeError("stopped")]

    def make_stage(name: str):
        def drop_first(spark, docs, sf_dir):
            executed_stages.append(name)
            if name == "second" and failures:
                raise failures.pop()
            return docs.orderBy("doc_id").offset(1)

        return name, drop_first

    def run_pipeline(texts: str) -> list[str]:
        documents(spark, texts).write.parquet(
            str(tmp_path / "documents.parquet"), "overwrite"
        )
        return [
            row.text
            for row in corpus_pipeline.run(
                spark, str(tmp_path), str(tmp_path / "out")
            ).collect()
        ]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        run_pipeline("abc")
    assert run_pipeline("abc") == ["c"] and executed_stages == [
        "first",
        "second",
        "second",
    ]
    assert run_pipeline("abd") == ["d"] and executed_stages[3:] == ["first", "second"]


def test_handles_edge_case_rows_and_conflicting_columns(results):
    *filter_outputs, (_, sequences) = results["odd"].result()
    assert all(
        rows and all(untouched(row, *CONFLICTING_COLUMNS) for row in rows)
        for _, rows in filter_outputs
    )
    assert unpack_sequences(sequences).keys() == {
        row.doc_id for row in filter_outputs[-1][1]
    }


def test_handles_empty_input(results):
    assert [rows for _, rows in results["empty"].result()] == [[]] * 5
