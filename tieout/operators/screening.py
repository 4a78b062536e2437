"""Chain validators in a single query plan, applying each to the rows that passed the previous ones."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tieout.functions.text import ColumnOrName, is_true, quoted
from tieout.operators.joins import flag_keys, flag_unique_keys, lookup_join
from tieout.operators.schema import find_column
from tieout.storage import materialize, observe_metrics, scratch_folder

# Temporary column that a validator's ``prepare`` step may add for its predicate to read.
HELPER_COLUMN = "_helper"

_PASSED_PREFIX = "_passed_"
_VERDICT_COLUMN = "_verdict"


@dataclass(frozen=True)
class Validator:
    """A named row-level check. ``prepare`` runs first, for checks that need a join or that clean values."""

    name: str
    passes: Callable[[DataFrame], Column]
    prepare: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def of(cls, name: str, condition: Column) -> "Validator":
        """Create a validator that passes rows where ``condition`` is true."""
        return cls(name, lambda rows: condition)

    @classmethod
    def present(
        cls, name: str, key: ColumnOrName, keys_df: DataFrame, unique: bool = False
    ) -> "Validator":
        """Create a validator that passes rows whose key (optionally ``unique``) is in the single-column ``keys_df``."""
        flag_fn = flag_unique_keys if unique else flag_keys
        return cls(
            name,
            lambda rows: col(HELPER_COLUMN),
            lambda rows: flag_fn(rows, key, **{HELPER_COLUMN: keys_df}),
        )

    @classmethod
    def absent(
        cls, name: str, key: ColumnOrName, keys_df: DataFrame, unique: bool = False
    ) -> "Validator":
        """Create a validator that passes rows whose key is null or not in the single-column ``keys_df``."""
        return cls(
            name,
            lambda rows: ~col(HELPER_COLUMN),
            cls.present(name, key, keys_df, unique).prepare,
        )

    def once_per_value(self, column: str) -> "Validator":
        """Return a validator that evaluates this single-column check once per distinct value.

        Use it for expensive checks on low-cardinality columns. The results are materialized, so Spark knows their
        size before the join and the check stays out of the query plan.
        """

        def add_check_results(rows: DataFrame) -> DataFrame:
            if not (name := find_column(rows, column)):
                return self.flag(rows, _VERDICT_COLUMN).withColumnRenamed(
                    _VERDICT_COLUMN, HELPER_COLUMN
                )
            results_df = self.flag(
                filter_passing_rows(rows).select(quoted(name)).distinct(),
                _VERDICT_COLUMN,
            )
            return lookup_join(
                rows,
                materialize(
                    results_df.withColumnRenamed(_VERDICT_COLUMN, HELPER_COLUMN)
                ),
                [name],
            )

        return Validator(self.name, lambda rows: col(HELPER_COLUMN), add_check_results)

    def flag(
        self, rows: DataFrame, flag_column: str, only_if: str | None = None
    ) -> DataFrame:
        """Add a non-null pass/fail flag. Rows where ``only_if`` is false fail without being checked."""
        if self.prepare:
            rows = self.prepare(rows)
        passed = is_true(self.passes(rows))
        flagged_df = rows.withColumn(
            flag_column, col(only_if) & passed if only_if else passed
        )
        return flagged_df.drop(HELPER_COLUMN) if self.prepare else flagged_df

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows that pass this validator."""
        return apply_validators(rows, [self]).survivors


@dataclass(frozen=True)
class ValidationResult:
    """The result of a validator chain, exposed as valid rows, per-row outcomes or per-step counts.

    ``selective`` indicates that the checks before the first join filter out most rows.
    """

    source: DataFrame
    validators: tuple[Validator, ...]
    selective: bool = False

    @cached_property
    def rows(self) -> DataFrame:
        """All rows, with a cumulative flag per step that is true if the row passed that step and all earlier ones."""
        df = self.source
        for validator, (previous_flag, flag) in zip(
            self.validators, pairwise([None, *self._flags])
        ):
            df = validator.flag(df, flag, only_if=previous_flag)
        return df

    @property
    def steps(self) -> list[str]:
        """The names of the validators."""
        return [validator.name for validator in self.validators]

    @property
    def survivors(self) -> DataFrame:
        """The rows that passed every step. Spark pushes each predicate down as far as possible."""
        return filter_passing_rows(self.rows).drop(*self._flags)

    @property
    def verdicts(self) -> DataFrame:
        """All rows, with a ``valid`` flag and the ``failed_step`` and ``failed_validator`` of the first failure."""
        failures = [
            when(~col(flag), step_no) for step_no, flag in enumerate(self._flags, 1)
        ]
        failed_step = coalesce(*failures, lit(None).cast("int"))
        failed_validator = try_element_at(
            lit(self.steps).cast("array<string>"), failed_step
        )
        result_columns = {
            "valid": failed_step.isNull(),
            "failed_step": failed_step,
            "failed_validator": failed_validator,
        }
        return self.rows.withColumns(result_columns).drop(*self._flags)

    def tally(
        self, write: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, list[dict]]:
        """Write the valid rows and collect step counts in the same pass. Return the result of ``write`` and the counts.

        Counting carries failed rows through to the write stage, where a task retry cannot double-count them. When the
        checks are selective, their output is therefore materialized first, so only passing rows reach the joins.
        """
        pre_join_validators = tuple(
            takewhile(lambda validator: not validator.prepare, self.validators)
        )
        remaining_validators = self.validators[len(pre_join_validators) :]
        if self.selective and pre_join_validators and remaining_validators:
            with scratch_folder(self.source.sparkSession) as temp_dir:
                filtered_df, pre_join_counts = ValidationResult(
                    self.source, pre_join_validators
                ).tally(partial(materialize, folder=temp_dir))
                written_df, remaining_counts = ValidationResult(
                    filtered_df, remaining_validators
                ).tally(write)
            return written_df, pre_join_counts + remaining_counts
        observed_df, observation = observe_metrics(self.rows, self._measures)
        return write(
            filter_passing_rows(observed_df).drop(*self._flags)
        ), self.step_counts(observation.get)

    def verdict_measures(self) -> dict[str, str]:
        """Return SQL aggregates over ``verdicts`` that count the input rows and the rows remaining after each step."""
        return {
            f"left_{step}": f"count_if(valid OR failed_step > {step})"
            for step in range(len(self.steps) + 1)
        }

    def step_counts(self, metrics: Mapping[str, int]) -> list[dict]:
        """Convert aggregated metrics into input, removed and output row counts for each step."""
        row_counts = [metrics[name] for name in self._measures]
        return [
            {
                "step": step,
                "entering": input_count,
                "removed": input_count - output_count,
                "leaving": output_count,
            }
            for step, (input_count, output_count) in zip(
                self.steps, pairwise(row_counts)
            )
        ]

    def funnel(self, start_label: str) -> DataFrame:
        """Return one row per step with the remaining ``titles`` and ``percent_kept``. ``start_label`` names step 0."""
        metrics = self._measures
        totals_df = self.rows.agg(
            *(expr(f"{count_expr} AS {name}") for name, count_expr in metrics.items())
        )
        output_counts = [col(name) for name in metrics]
        input_counts = [lit(None).cast("long"), *output_counts]
        step_structs = [
            struct(
                lit(name).alias("step"),
                output_counts[step_no].alias("titles"),
                try_divide(output_counts[step_no] * 100.0, input_counts[step_no]).alias(
                    "percent_kept"
                ),
            )
            for step_no, name in enumerate((start_label, *self.steps))
        ]
        return totals_df.select(
            posexplode(array(*step_structs)).alias("step_no", "counts")
        ).select("step_no", "counts.*")

    @property
    def _measures(self) -> dict[str, str]:
        return {
            f"left_{step}": f"count_if({flag})"
            for step, flag in enumerate(["true", *self._flags])
        }

    @property
    def _flags(self) -> list[str]:
        return [
            f"{_PASSED_PREFIX}{step_no}" for step_no in range(1, len(self.steps) + 1)
        ]


def apply_validators(
    rows: DataFrame, validators: Iterable[Validator], selective: bool = False
) -> ValidationResult:
    """Apply the validators to the rows in order."""
    return ValidationResult(rows, tuple(validators), selective)


def add_validation_flags(rows: DataFrame, **validators: Validator) -> DataFrame:
    """Add one flag column per validator, evaluating each independently on all rows."""
    for flag_column, validator in validators.items():
        rows = validator.flag(rows, flag_column)
    return rows


def filter_passing_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that have passed all steps so far, for validators that perform cross-row checks."""
    flag_columns = [name for name in rows.columns if name.startswith(_PASSED_PREFIX)]
    return rows.filter(flag_columns[-1]) if flag_columns else rows
