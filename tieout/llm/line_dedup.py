"""Boilerplate removal by cross-site line deduplication. Runs entirely in the JVM.

Raw line frequency is a weak signal, since a single site can repeat a line any number of times. Boilerplate is instead
identified by the number of distinct sites containing the line. That count is estimated for every line with a mergeable
HyperLogLog sketch, and computed exactly for the few lines whose estimate is too close to the threshold.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    equal_null,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from tieout.functions.text import ColumnOrName, as_column
from tieout.llm.frames import document_key, require_range, unused_prefix, null_safe_join
from tieout.operators.joins import lookup_join
from tieout.storage import materialize, scratch_folder

# Lines are keyed by a 128-bit hash, since 64 bits would produce collisions at a trillion lines.
_LINE_KEY_COLUMNS = ["line_hash", "line_check"]
_TRIM_CHARS = " \t\r\x0b\x0c"

_MARGIN_IN_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    site: ColumnOrName = "source",
    keep_first: bool = False,
    precision: int = 12,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and compared after trimming ASCII whitespace. Blank lines are always kept. With
    ``keep_first``, a boilerplate line is kept in the document with the lowest id, so no text is lost entirely.
    Each sketch has at most ``2 ** precision`` registers; a lower precision only means more lines are counted exactly.

    All rows are returned, including those with null or duplicate ids. A null text stays null and has zero lines, and
    a text with all lines removed becomes empty. Rows with a null site count as a single site. Existing columns with
    an output name are overwritten. Empty input produces empty output.
    """
    require_range("min_sites", min_sites, 2)
    key, prefix = document_key(), unused_prefix(docs)
    removed_col = f"{prefix}removed"
    lines_col = f"{prefix}lines"
    with scratch_folder(docs.sparkSession) as folder:
        occurrences = materialize(_explode_lines(docs, site), folder)
        matches = lookup_join(
            occurrences,
            _find_boilerplate_lines(occurrences, min_sites, precision, folder),
            _LINE_KEY_COLUMNS,
            "inner",
        )
        if keep_first:
            matches = matches.filter(~equal_null("doc_id", "first_doc_id"))
        removals = materialize(
            matches.groupBy(*key).agg(collect_set("line_number").alias(removed_col))
        )

    joined = null_safe_join(docs, key, removals).withColumn(
        lines_col, split("text", "\n")
    )
    retained_indices = array_except(
        sequence(lit(0), array_size(lines_col) - 1), removed_col
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda index: get(lines_col, index)), "\n"
    )
    output_cols = {
        "text": when(isnull(removed_col), col("text")).otherwise(cleaned_text),
        "n_lines": coalesce(array_size(lines_col), lit(0)).cast("long"),
        "n_removed": coalesce(array_size(removed_col), lit(0)).cast("long"),
    }
    return joined.withColumns(output_cols).drop(removed_col, lines_col)


def _explode_lines(docs: DataFrame, site: ColumnOrName) -> DataFrame:
    """Return one row per non-blank line, with hashes in place of the text to keep rows narrow."""
    key = document_key()
    texts = docs.select(
        *(expr.alias(name) for name, expr in key.items()),
        as_column(site).alias("site"),
        "text",
    )
    lines = texts.select(
        *key, "site", posexplode(split("text", "\n")).alias("line_number", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(_TRIM_CHARS))).filter(
        "line != ''"
    )
    hashes = {
        name: xxhash64(lit(seed), "line") for seed, name in enumerate(_LINE_KEY_COLUMNS)
    }
    return lines.withColumns(hashes).drop("line")


def _find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, precision: int, folder: str
) -> DataFrame:
    """Return the key and ``first_doc_id`` of each line that occurs on at least ``min_sites`` sites."""
    margin = math.ceil(
        min_sites * _MARGIN_IN_STANDARD_ERRORS * 1.04 / math.sqrt(2**precision)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), precision))
    site_counts = occurrences.groupBy(*_LINE_KEY_COLUMNS).agg(
        estimate.alias("estimate"), F.min("doc_id").alias("first_doc_id")
    )
    site_counts = materialize(
        site_counts.filter(col("estimate") >= min_sites - margin), folder
    )

    is_above_margin = col("estimate") > min_sites + margin
    borderline = lookup_join(
        occurrences.select(*_LINE_KEY_COLUMNS, "site"),
        site_counts.filter(~is_above_margin),
        _LINE_KEY_COLUMNS,
        "inner",
    )
    exact_counts = (
        borderline.distinct().groupBy(*_LINE_KEY_COLUMNS, "first_doc_id").count()
    )
    confirmed = exact_counts.filter(col("count") >= min_sites).drop("count")
    return materialize(
        site_counts.filter(is_above_margin).drop("estimate").unionByName(confirmed),
        folder,
    )
