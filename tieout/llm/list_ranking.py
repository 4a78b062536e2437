"""Prefix sums over distributed linked lists (list ranking).

Items are partitioned into blocks, and each task ranks the runs of consecutive items within its block. Only the last
item of each run takes part in distributed pointer jumping, where every iteration quadruples the span covered by an
item's sum. Any list therefore needs a logarithmic number of joins, which operate on runs rather than individual items.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tieout.llm.workers import configure_workers
from tieout.storage import store

_STRIDE = 4
_RUNS_PER_TASK = 2**17


def prefix_sums(items: DataFrame, weights: Sequence[str], folder: str) -> DataFrame:
    """Return each ``item`` with the inclusive prefix sum of each ``weights`` column, from the head of its list.

    ``item`` is a unique long, and ``previous`` is its predecessor, or null for a list head. Each ``block`` must fit in
    one task. Block assignment does not affect the result, but co-locating adjacent items reduces shuffle volume.
    Intermediate results are written to ``folder``.
    """
    configure_workers(items.sparkSession)
    columns = ["item", "previous", *weights]
    schema = ", ".join([*(f"{name} long" for name in columns), "ends_run boolean"])
    blocks = items.select(
        "block", *(col(name).cast("long") for name in columns)
    ).groupBy("block")
    ranked = blocks.applyInArrow(lambda block: _rank_runs(block, weights), schema)
    local_sums, metrics = store(
        ranked, f"{folder}/ranked", measures={"runs": "count_if(ends_run)"}
    )

    runs = local_sums.filter("ends_run").select(columns)
    n_partitions = metrics["runs"] // _RUNS_PER_TASK + 1
    for step in count():
        runs, metrics = store(
            runs.coalesce(n_partitions),
            f"{folder}/runs-{step % 2}",
            measures={"open": "count(previous)"},
        )
        if not metrics["open"]:
            return _pointer_jump(local_sums.select(columns), runs, weights).drop(
                "previous"
            )
        runs = reduce(partial(_pointer_jump, weights=weights), [runs] * _STRIDE)


def _pointer_jump(
    items: DataFrame, targets: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """Add each target's sums to the items that point to it, and advance their pointers to its predecessor."""
    # Items that have reached the list head join on their own id, since null would be a hot key.
    join_condition = expr("nvl(own.previous, own.item) = target.item")
    joined = items.alias("own").join(targets.alias("target"), join_condition, "left")
    sums = (
        f"own.{name} + nvl2(own.previous, target.{name}, 0) AS {name}"
        for name in weights
    )
    return joined.selectExpr(
        "own.item", "nvl2(own.previous, target.previous, NULL) AS previous", *sums
    )


def _rank_runs(block: pa.Table, weights: Sequence[str]) -> pa.Table:
    """Compute prefix sums within each run, and point every item to its run's predecessor."""
    totals = np.array([block[name].to_numpy() for name in weights])
    pointers = (
        pc.index_in(block["previous"], block["item"]).fill_null(-1).to_numpy().copy()
    )
    run_heads = np.arange(len(block))
    ends_run = np.ones(len(block), bool)
    active = np.flatnonzero(pointers >= 0)
    ends_run[pointers[active]] = False
    while len(active):
        targets = pointers[active]
        totals[:, active] += totals[:, targets]
        run_heads[active], pointers[active] = run_heads[targets], pointers[targets]
        active = active[pointers[active] >= 0]
    links = {"item": block["item"], "previous": block["previous"].take(run_heads)}
    return pa.table(links | dict(zip(weights, totals)) | {"ends_run": ends_run})
