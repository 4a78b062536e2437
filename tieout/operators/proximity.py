"""Nearest-neighbour search for titles in the same group with a similar due date and amount."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tieout.errors import ConfigError
from tieout.operators.dedup import with_running_count
from tieout.operators.joins import select_distinct_keys, lookup_join, with_keys
from tieout.storage import materialize

_POINT_KEYS = ["group", "day", "cents"]
_CELL_KEYS = ["group", "day", "band"]
_AREA_KEYS = ["group", "period", "band"]


def find_nearest_within_tolerance(
    probes: DataFrame,
    candidates: DataFrame,
    max_days: int,
    max_cents: int,
    visits_at_once: int = 50_000,
) -> DataFrame:
    """Add to each probe the count of ``candidates`` within both tolerances and the ``nearest`` one.

    Both inputs have ``group``, a ``day`` number and ``cents``; nulls never match. Candidates also have ``choice``,
    an identifier that serves as the tiebreaker. ``nearest`` is the minimum struct of ``day_gap``, ``cents_gap`` and
    ``choice``, or null if no candidate matches.

    Probes are never joined pairwise to candidates, because one debtor can account for much of a ledger. Instead,
    candidates are indexed in grid cells of one day by one ``max_cents`` band. Each probe looks up the non-empty cells
    in range, at most three per day, and gets its count and neighbours from their running aggregates. A cell that may
    receive more than ``visits_at_once`` lookups is replicated, and its lookups are salted across the replicas.
    """
    if max_days < 0 or max_cents < 1:
        raise ConfigError("the tolerances must be at least 0 days and 1 cent")
    points_df = (
        candidates.dropna(subset=_POINT_KEYS)
        .groupBy(*_POINT_KEYS)
        .agg(count("*").alias("copies"), F.min("choice").alias("choice"))
        .select(*_POINT_KEYS, "copies", struct("cents", "choice").alias("point"))
    )
    matches_df = (
        _read_cells(
            _build_grid_cells(
                probes.select(*_POINT_KEYS).dropna().distinct(),
                points_df,
                max_days,
                max_cents,
                visits_at_once,
            )
        )
        .groupBy(
            "group", col("probe_day").alias("day"), col("probe_cents").alias("cents")
        )
        .agg(F.sum("candidates").alias("candidates"), F.min("nearest").alias("nearest"))
    )
    return lookup_join(probes, matches_df, _POINT_KEYS).fillna({"candidates": 0})


def sorted_neighbours(
    probes: DataFrame, candidates: DataFrame, window_radius: int | None, folder: str
) -> DataFrame:
    """Pair each ``probe`` with the adjacent ``candidate`` rows in its group's sort order, regardless of distance.

    Both inputs have ``id``, ``group`` and the sort key ``place``. A probe is paired with ``window_radius`` candidates
    on each side. Probes also have a ``copy`` number: the n-th duplicate centres its windows on the n-th candidate on
    each side instead of the first. This distributes identical probes across the candidates and avoids a cross join.
    ``detour`` is the number of positions between a candidate and the window centre.

    If ``window_radius`` is None, each probe is paired with every candidate in its group.
    """
    if window_radius is None:
        candidate_ids_df = candidates.selectExpr("id AS candidate", "group")
        pairs_df = lookup_join(
            probes.selectExpr("id AS probe", "group"),
            candidate_ids_df,
            ["group"],
            "inner",
        )
        return pairs_df.selectExpr("probe", "candidate", "0L AS detour").distinct()
    union_df = probes.unionByName(
        with_keys(candidates, "group", select_distinct_keys(probes, "group")),
        allowMissingColumns=True,
    )
    union_df = union_df.withColumn("is_candidate", isnull("copy"))
    ranked_df = with_running_count(
        union_df,
        ["group"],
        ["place", "is_candidate", "id"],
        "is_candidate",
        "rank",
        folder,
    )
    ranked_df = materialize(ranked_df.select("id", "group", "copy", "rank"), folder)
    rank_offsets = sequence(
        greatest(col("copy") - window_radius + 1, lit(1)),
        col("copy") + window_radius - 1,
    )
    target_ranks_df = ranked_df.filter("copy IS NOT NULL").withColumn(
        "step", explode(rank_offsets)
    )
    rank_expr = "explode(array(rank + step, rank + 1 - step)) AS rank"
    target_ranks_df = target_ranks_df.selectExpr(
        "id AS probe", "group", rank_expr, "abs(step - copy) AS detour"
    )
    candidate_ids_df = ranked_df.filter("copy IS NULL").select(
        col("id").alias("candidate"), "group", "rank"
    )
    pairs_df = lookup_join(
        target_ranks_df, candidate_ids_df, ["group", "rank"], "inner"
    )
    return pairs_df.groupBy("probe", "candidate").agg(F.min("detour").alias("detour"))


def _floor_to_multiple(value: Column, step: int) -> Column:
    return value - pmod(value, lit(step))


def _build_grid_cells(
    probes: DataFrame,
    points_df: DataFrame,
    max_days: int,
    max_cents: int,
    visits_at_once: int,
) -> DataFrame:
    """Union each cell's points, replicated per salt value (``part``), with one salted lookup per probe in range.

    For a lookup in the band on either ``side`` of the probe's own band, ``cents`` is the tolerance boundary.
    """
    period_days = 2 * max_days + 1
    probe_day = col("probe_day")
    periods = sequence(
        _floor_to_multiple(probe_day - max_days, period_days),
        _floor_to_multiple(probe_day + max_days, period_days),
        lit(period_days),
    )
    probe_areas_df = (
        probes.toDF("group", "probe_day", "probe_cents")
        .withColumn("period", explode(periods))
        .withColumn("side", explode(lit([-1, 0, 1])))
        .withColumn("cents", col("probe_cents") + col("side") * max_cents)
        .withColumn("band", _floor_to_multiple(col("cents"), max_cents))
    )
    salt_counts_df = probe_areas_df.groupBy(*_AREA_KEYS).agg(
        ceil(count("*") / visits_at_once).alias("parts")
    )
    points_df = points_df.withColumns(
        {
            "band": _floor_to_multiple(col("cents"), max_cents),
            "period": _floor_to_multiple(col("day"), period_days),
        }
    )
    points_df = materialize(lookup_join(points_df, salt_counts_df, _AREA_KEYS, "inner"))

    occupied_cells_df = points_df.select(*_CELL_KEYS, "period", "parts").distinct()
    lookups_df = lookup_join(
        probe_areas_df, occupied_cells_df, _AREA_KEYS, "inner"
    ).filter(F.abs(col("day") - probe_day) <= max_days)
    lookups_df = lookups_df.withColumn(
        "part", pmod(xxhash64(probe_day, "probe_cents"), "parts")
    )
    replicated_points_df = points_df.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    return replicated_points_df.unionByName(lookups_df, allowMissingColumns=True)


def _read_cells(points_and_visits: DataFrame) -> DataFrame:
    """Return the count of in-range candidates and the nearest one for each cell lookup."""
    cell_window = Window.partitionBy(*_CELL_KEYS, "part")
    at_or_below = cell_window.orderBy("cents")
    at_or_above = cell_window.orderBy(desc("cents"))
    side = col("side")
    candidate_count = (
        when(side < 0, F.sum("copies").over(at_or_above))
        .when(side > 0, F.sum("copies").over(at_or_below))
        .otherwise(F.sum("copies").over(cell_window))
    )
    nearest_below = when(side < 0, F.max("point").over(at_or_above)).when(
        side == 0, F.max("point").over(at_or_below)
    )
    nearest_above = when(side > 0, F.min("point").over(at_or_below)).when(
        side == 0, F.min("point").over(at_or_above)
    )
    windowed_df = points_and_visits.withColumns(
        {
            "candidates": candidate_count,
            "cheaper": nearest_below,
            "dearer": nearest_above,
        }
    )
    return windowed_df.filter(side.isNotNull()).withColumn(
        "nearest", least(_distances_to_point("cheaper"), _distances_to_point("dearer"))
    )


def _distances_to_point(point_column: str) -> Column:
    distances = struct(
        expr("abs(day - probe_day) AS day_gap"),
        expr(f"abs({point_column}.cents - probe_cents) AS cents_gap"),
        expr(f"{point_column}.choice AS choice"),
    )
    return when(isnotnull(point_column), distances)
