"""Fuzzy-join names within an edit distance of two, without a cross join."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    flatten,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from tieout.operators.joins import flag_keys
from tieout.storage import materialize

MAX_EDIT_DISTANCE = 2

_NUM_SEGMENTS = 6


def find_similar_names(
    probe_df: DataFrame, indexed_df: DataFrame, skew_threshold: int = 50
) -> DataFrame:
    """Return all pairs of ``probe`` and ``indexed`` names within two edits, with their exact ``distance``.

    Each input has a single column; pass the larger one as ``indexed_df``. Each indexed name is split into six segments.
    Two edits affect at most two of them, so each segment pair yields a signature of the text before, between and after
    the pair, and a similar probe matches at least one signature. This extends the partition scheme of Pass-Join
    (Li, Deng, Wang and Feng, 2011), whose single segments are not selective enough for names.

    Names that differ only in a number or a last word all share a signature. A signature shared by more than
    ``skew_threshold`` names is split into sub-buckets by deleting up to two characters from the edited segments.
    Similar names always share one of these deletion variants, so no match is missed and skewed signatures avoid an
    all-pairs comparison.
    """
    index_signatures_df = _with_signatures(
        _with_edited_segment_pairs(indexed_df), F.length("name"), lit(0)
    )

    # In the probe, each of the two edited segments differs in length by at most one character.
    length_delta = explode(lit([-1, 0, 1]))
    shifted_df = (
        _with_edited_segment_pairs(probe_df)
        .withColumn("shift", length_delta)
        .withColumn("later_shift", length_delta)
    )
    probe_signatures_df = _with_signatures(
        shifted_df, expr("length(name) - shift - later_shift"), col("shift")
    )

    skewed_keys_df = materialize(
        index_signatures_df.groupBy("signature")
        .count()
        .filter(col("count") > skew_threshold)
        .select("signature")
    )
    candidates_df = _assign_buckets(probe_signatures_df, skewed_keys_df, "probe").join(
        _assign_buckets(index_signatures_df, skewed_keys_df, "indexed"), "bucket"
    )
    distance = levenshtein("probe", "indexed", MAX_EDIT_DISTANCE).alias("distance")
    return (
        candidates_df.select("probe", "indexed", distance)
        .filter("distance >= 0")
        .distinct()
    )


def _with_edited_segment_pairs(names_df: DataFrame) -> DataFrame:
    segment_pairs = ", ".join(
        f"struct({first}, {second})"
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
    )
    return (
        names_df.toDF("name")
        .dropna()
        .distinct()
        .selectExpr("name", f"inline(array({segment_pairs})) AS (first, second)")
    )


def _with_signatures(names_df: DataFrame, length: Column, shift: Column) -> DataFrame:
    """Compute each name's ``signature`` and edited text (``spoilt``), segmented as an indexed name of ``length``."""

    def segment_offset(segment: Column) -> Column:
        return (segment * length / _NUM_SEGMENTS).cast("int")

    def slice_name(start: Column, end: Column) -> Column:
        return substring("name", start + 1, end - start)

    first = col("first")
    second = col("second")
    end = F.length("name")
    bounds = [
        lit(0),
        segment_offset(first),
        segment_offset(first + 1) + shift,
        segment_offset(second) + shift,
        end - length + segment_offset(second + 1),
        end,
    ]
    # Treat adjacent edited segments as a single span, regardless of which one changed length.
    bounds[2:4] = [
        when(second == first + 1, bounds[1]).otherwise(bound) for bound in bounds[2:4]
    ]
    prefix, first_edited, middle, second_edited, suffix = map(
        slice_name, bounds, bounds[1:]
    )
    signature = xxhash64(length, first, second, prefix, middle, suffix)
    return names_df.select(
        "name",
        signature.alias("signature"),
        concat(first_edited, second_edited).alias("spoilt"),
    )


def _assign_buckets(
    signatures_df: DataFrame, skewed_keys_df: DataFrame, name: str
) -> DataFrame:
    def generate_deletions(text: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(text) + 1),
            lambda pos: overlay(text, lit(""), pos, 1),
        )

    deletion_variants = array_distinct(
        flatten(transform(generate_deletions(col("spoilt")), generate_deletions))
    )
    exploded_df = flag_keys(
        signatures_df, "signature", crowded=skewed_keys_df
    ).withColumn("remainder", explode_outer(when(col("crowded"), deletion_variants)))
    return exploded_df.select(
        col("name").alias(name), xxhash64("signature", "remainder").alias("bucket")
    )
