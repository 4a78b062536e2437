"""Tests for boilerplate removal, using hand-written cases and an exact-count reference implementation."""

from collections import Counter, defaultdict

from pyspark.sql.functions import format_string, lit, parse_url

from tests.helpers import bag, connect_duckdb, sample_dir, read_sample_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    untouched,
    with_conflicting_columns,
)
from tieout.llm import jobs, jobs_sql
from tieout.llm.line_dedup import remove_boilerplate

ROWS = [
    (1, "Accept cookies\nown a\n\nshared by two", "en", "a"),
    (2, "own b\n  Accept cookies\r\n\nshared by two\nAccept cookies", "en", "b"),
    (3, "Accept cookies", "en", None),
    (4, "accept cookies\n", "en", None),
    *[(doc_id, "only one site, many times", "en", "a") for doc_id in range(10, 30)],
]


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    cleaned_df = remove_boilerplate(documents(spark, ROWS), min_sites=3)
    actual = {
        row.doc_id: (row.text, row.n_lines, row.n_removed)
        for row in cleaned_df.collect()
    }
    assert [actual[doc_id] for doc_id in (1, 2, 3, 4, 10)] == [
        ("own a\n\nshared by two", 4, 1),
        ("own b\n\nshared by two", 5, 2),
        ("", 1, 1),
        ("accept cookies\n", 2, 0),
        ("only one site, many times", 1, 0),
    ]
    assert "Python" not in cleaned_df._jdf.queryExecution().executedPlan().toString()


def test_keep_first_preserves_lines_in_first_document(spark):
    removed_counts = dict(
        remove_boilerplate(documents(spark, ROWS), 3, keep_first=True)
        .select("doc_id", "n_removed")
        .collect()
    )
    assert (removed_counts[1], removed_counts[2], removed_counts[3]) == (0, 2, 1)


def test_falls_back_to_exact_count_when_sketch_is_inconclusive(spark):
    texts = [
        "\n".join(
            f"on {n_sites} sites" for n_sites in range(190, 211) if site < n_sites
        )
        for site in range(210)
    ]
    docs = documents(spark, texts).withColumn(
        "url", format_string("https://site%d.example/page", "doc_id")
    )
    cleaned_df = remove_boilerplate(
        docs, min_sites=200, site=parse_url("url", lit("HOST")), precision=4
    )
    assert cleaned_df.filter("doc_id = 0").first().text == "\n".join(
        f"on {n_sites} sites" for n_sites in range(190, 200)
    )


def test_handles_edge_case_rows_and_text_with_many_lines(spark):
    rows = [
        (doc_id, text and f"menu\n{text}", lang, source)
        for doc_id, text, lang, source in edge_case_rows()
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (99, "menu\nbody\n" * 100_000)]),
        "line",
        "site",
        "n_lines",
    )
    actual = remove_boilerplate(docs, min_sites=3).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        [*(row[:2] for row in edge_case_rows()), (99, "body\n" * 100_000)]
    )
    assert all(untouched(row, "line", "site") for row in actual)
    assert remove_boilerplate(documents(spark, [])).collect() == []


def reference_line_dedup(docs: list[dict], min_sites: int):
    docs_by_line = defaultdict(list)
    for doc in docs:
        for line in doc["text"].split("\n"):
            docs_by_line[line.strip()].append(doc)
    boilerplate = {
        line: line_docs
        for line, line_docs in docs_by_line.items()
        if len({doc["source"] for doc in line_docs}) >= min_sites
    }
    first_doc_ids = {
        line: min(doc["doc_id"] for doc in line_docs)
        for line, line_docs in boilerplate.items()
        if line
    }
    for doc in docs:
        lines = doc["text"].split("\n")
        retained_lines = [
            line
            for line in lines
            if first_doc_ids.get(line.strip(), doc["doc_id"]) == doc["doc_id"]
        ]
        yield doc["doc_id"], doc["source"], "\n".join(retained_lines), len(lines), len(
            lines
        ) - len(retained_lines)


def test_job_matches_python_and_sql_references_and_keeps_a_copy_of_every_line(spark):
    actual = jobs.cross_site_line_dedup(spark, str(sample_dir())).collect()
    docs = read_sample_table("documents").to_pylist()
    assert bag(actual) == bag(reference_line_dedup(docs, 5)) and any(
        row.n_removed for row in actual
    )
    assert bag(actual) == bag(
        connect_duckdb(sample_dir())
        .sql(jobs_sql.TEXTS_WITHOUT_CROSS_SITE_LINES)
        .fetchall()
    )
    remaining_lines = {line.strip() for row in actual for line in row.text.split("\n")}
    assert all(
        line.strip() in remaining_lines
        for doc in docs
        for line in doc["text"].split("\n")
    )
