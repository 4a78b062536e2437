"""Five-stage pipeline that turns raw documents into padded training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages but the last
preserve the input schema and never overwrite extra columns, whatever their names. Nulls, duplicate rows and duplicate
ids are handled as documented by each stage's operator, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tieout.jobs.staging import Run, Stage
from tieout.llm.cli import run_command
from tieout.llm.encoded import encode_documents
from tieout.llm.jobs import PACKING_END_ID, is_held_out
from tieout.llm.language_id import fit_language_model, identify_languages
from tieout.llm.line_dedup import remove_boilerplate
from tieout.llm.mixing import mix_sources
from tieout.llm.packing import assemble_sequences, pack_documents
from tieout.llm.simhash import drop_near_duplicates
from tieout.operators.schema import with_pushdown_barrier
from tieout.sources.tables import read_table
from tieout.storage import materialize, scratch_folder, eager_shuffle_cleanup

_USED_COLUMNS = ("doc_id", "text", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents where one language covers at least half of the words and spelling familiarity is at least 0.5.

    This drops texts with no letters, gibberish, and scripts absent from the labelled documents. If there is no labelled
    training data outside the 25% held-out split, only texts with no letters are dropped.
    """
    model = fit_language_model(docs.filter(~is_held_out()))
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return _restore_extra_columns(
        identify_languages(_protect_extra_columns(docs), model).filter(
            "score >= 0.5 AND familiarity >= 0.5"
        ),
        docs,
    )


def remove_cross_site_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by five or more sources, except from the first document that contains them.

    Documents left blank are dropped and ``n_chars`` is recomputed for modified texts. Null and empty texts pass through.
    """
    cleaned_df = remove_boilerplate(
        _protect_extra_columns(docs), min_sites=5, keep_first=True
    )
    is_unchanged = col("n_removed") == 0
    filtered_df = with_pushdown_barrier(cleaned_df, text=col("text")).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        text_length = length("text").try_cast(docs.schema["n_chars"].dataType)
        filtered_df = filtered_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(text_length)
        )
    return _restore_extra_columns(filtered_df, docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster of SimHash fingerprints connected by Hamming distance <= 3."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample 90% of the tokens using the most uniform source mixture possible without repeating a document.

    The token ids computed here are reused by the packing stage, so the corpus is only tokenized once.
    """
    encoded = encode_documents(docs, PACKING_END_ID)
    mixed_df = mix_sources(
        _protect_extra_columns(docs),
        epochs=0.9,
        target_entropy=1.0,
        max_epochs=1,
        tokens=encoded,
    )
    return encoded.noted_on(_restore_extra_columns(mixed_df, docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences that follow the source mixture; return one row per sequence with its segments."""
    segments_df = pack_documents(docs, PACKING_END_ID, window_tokens=2048)
    return assemble_sequences(segments_df, pad_id=PACKING_END_ID, window_tokens=2048)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_cross_site_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("temperature_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet for the next stage.

    If ``output_dir`` is set, stage outputs are persisted there, and a rerun on the same documents resumes after the
    last completed stage.
    """
    with scratch_folder(spark) as scratch_dir, eager_shuffle_cleanup(spark):
        if output_dir:
            pipeline_run = Run(
                spark,
                "pipeline",
                sf_dir,
                output_dir,
                rules=[name for name, _ in STAGES],
            )
            stages = []
            for name, stage_fn in STAGES:
                stages.append(
                    _chain_stage(stages[-1] if stages else None, name, stage_fn)
                )
            pipeline_run.adopt(pipeline_run.reusable_stages())
            return pipeline_run.execute(*stages)
        docs = read_table(spark, sf_dir, "documents")
        *filter_stages, (_, pack_fn) = STAGES
        for _, stage_fn in filter_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir), scratch_dir)
        return materialize(pack_fn(spark, docs, sf_dir))


def _chain_stage(
    previous: Stage | None,
    name: str,
    stage_fn: Callable[[SparkSession, DataFrame, str], DataFrame],
) -> Stage:
    def build_plan(run: Run) -> DataFrame:
        return stage_fn(
            run.spark,
            run.result(previous) if previous else run.table("documents"),
            run.data_dir,
        )

    return Stage(name, build_plan)


def _protect_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename extra columns to placeholders so that operator output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in _USED_COLUMNS else f"further_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_extra_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Project an operator's result back to the columns of ``docs``, restoring their original names."""
    return result.select(_protect_extra_columns(docs).columns).toDF(*docs.columns)


if __name__ == "__main__":
    raise SystemExit(run_command({"run": run}))
