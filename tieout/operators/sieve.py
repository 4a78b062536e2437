"""Pre-filter rows that cannot match in a join or duplicate check, without shuffling them."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tieout.storage import materialize

_BITMAP_WORDS = 2**19
_WORD = f"(_hash & {_BITMAP_WORDS - 1})"
_BIT = "int(shiftrightunsigned(_hash, 58))"


class Sieve(NamedTuple):
    """A single-hash Bloom filter over 64-bit hashes. The ``words`` bitmap is bounded in size, so it can be broadcast.

    There are no false negatives, but bit collisions cause false positives (3% for a million hashes), so an exact
    check must follow. A saturated filter matches every row, which affects performance but not correctness.
    """

    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, hash_expr: Column) -> "Sieve":
        """Build a filter from the hashes of the given rows."""
        grouped_by_word = rows.select(hash_expr.alias("_hash")).groupBy(
            expr(f"{_WORD} AS _word")
        )
        return cls(grouped_by_word.agg(expr(f"bit_or(shiftleft(1L, {_BIT})) AS _bits")))

    @classmethod
    def of_repeats(
        cls,
        rows: DataFrame,
        hash_expr: Column,
        odd: str = "false",
        folder: str | None = None,
    ) -> "Sieve":
        """Build a filter of duplicate hashes and hashes of rows matching ``odd``, materialized in ``folder``."""
        weights_df = rows.groupBy(hash_expr.alias("hash")).agg(
            expr(f"sum(if({odd}, 2, 1)) AS weight")
        )
        return cls(
            materialize(
                cls.of(weights_df.filter("weight > 1"), col("hash")).words, folder
            )
        )

    def caught(self, rows: DataFrame, hash_expr: Column) -> DataFrame:
        """Return the rows whose hash may be in the filter."""
        return self._joined(rows, hash_expr, "left_semi")

    def rest(self, rows: DataFrame, hash_expr: Column) -> DataFrame:
        """Return the rows whose hash is definitely not in the filter."""
        return self._joined(rows, hash_expr, "left_anti")

    def _joined(self, rows: DataFrame, hash_expr: Column, how: str) -> DataFrame:
        is_bit_set = expr(f"{_WORD} = _word AND getbit(_bits, {_BIT}) = 1")
        return (
            rows.withColumn("_hash", hash_expr)
            .join(broadcast(self.words), is_bit_set, how)
            .drop("_hash")
        )
