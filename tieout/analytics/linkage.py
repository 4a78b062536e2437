"""Record linkage of unmatched ledger and system titles, using a model trained on key-matched titles."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tieout.analytics.scoring import predict_probability, fit_and_save
from tieout.functions.amounts import to_cents
from tieout.functions.parties import display_name
from tieout.functions.text import digits, fold, tidy
from tieout.operators.assignment import match_one_to_one
from tieout.operators.dedup import first_per_key, number_within
from tieout.operators.joins import (
    flag_keys,
    flag_unique_keys,
    select_distinct_keys,
    lookup_join,
    with_keys,
    without_keys,
)
from tieout.operators.proximity import sorted_neighbours
from tieout.operators.schema import union_with_source_tag
from tieout.operators.sieve import Sieve
from tieout.operators.validators import normalise_for_comparison
from tieout.plans import instalment
from tieout.settings import DEFAULT_SEED
from tieout.sinks.output import Output
from tieout.sources.collection_system import INSTALMENT, filter_by_creditor, join_debtor
from tieout.sources.tables import read_table
from tieout.storage import StoredTable, materialize, read_stored, scratch_folder, store

# Non-key attributes used to compare titles.
_MATCH_COLUMNS = ("document", "name", "contract", "day", "cents", "kind", "project")

# Sorted neighbourhood passes, each a blocking key followed by two sort columns. A title with a null date still has
# neighbours by amount, and vice versa.
_SORT_KEYS = (
    ("contract", "day", "cents"),
    ("contract", "cents", "day"),
    ("document", "day", "cents"),
    ("document", "cents", "day"),
    ("name", "day", "cents"),
)

# Maximum fraction of key-matched titles sampled as examples. Using all of them would give each title more close
# competing candidates than it has among the unmatched titles.
_EXAMPLE_FRACTION = 0.5

# Fractions of the examples whose true match is hidden in training, and that are held out for evaluation.
_HIDDEN_SHARE, _HELD_OUT_SHARE = 0.3, 0.2

# On tied scores, each duplicate of a title prefers the neighbour at its own offset, so all are assigned in one round.
_RANK_COLUMNS = ("doubt", "detour", "draw")

_FEATURES = (
    "coalesce(held.document = stated.document, false)",
    "coalesce(levenshtein(held.name, stated.name, 3) >= 0, false)",
    "coalesce(held.contract = stated.contract, false)",
    "coalesce(held.contract != stated.contract, false)",
    "coalesce(held.day = stated.day, false)",
    "ln(1 + coalesce(abs(held.day - stated.day), 0))",
    "held.day - stated.day IS NULL",
    "coalesce(held.cents = stated.cents, false)",
    "ln(1 + coalesce(abs(held.cents - stated.cents), 0))",
    "coalesce(held.kind != stated.kind, false)",
    "coalesce(held.project != stated.project, false)",
)


def learned_title_linkage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_score: float = 0.5,
    neighbours: int | None = 2,
    max_examples: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find one-to-one links between the instalment creditor's system and ledger titles that do not match by key.

    Up to about ``max_examples`` key-matched titles provide positive examples of agreement on debtor, contract, date
    and amount. Hiding some of their true matches provides hard negatives. A model trained on both scores the
    unmatched titles, and its precision and recall on held-out examples are reported.

    Each unmatched system title is scored against its ``neighbours`` on either side, sorted by date and by amount,
    among ledger titles blocked by contract, document or name. There is no distance cutoff, only the score threshold.
    ``neighbours=None`` scores every title in those blocks, which is exact but quadratic in a debtor's title count.
    The scored pairs are written to ``candidates`` for review.
    """
    output = Output(spark, output_dir, "title_linkage")
    features = [expr(feature) for feature in _FEATURES]
    with scratch_folder(spark) as folder:
        titles, matched_count = _titles(spark, data_dir, folder)
        fraction = min(_EXAMPLE_FRACTION, max_examples / max(matched_count, 1))
        held, stated = _split_sides(titles)
        sampled = held.filter(col("is_matched") & _is_sampled("id", fraction, seed))
        examples = materialize(
            _build_training_examples(sampled, stated, neighbours, seed, folder), folder
        )
        model = fit_and_save(
            examples.filter("NOT is_held_out"), features, "is_true_pair", output.folder
        )
        score = predict_probability(model, features)

        def score_candidates(
            held: DataFrame, stated: DataFrame, window_factor: int
        ) -> DataFrame:
            pairs = _sorted_neighbourhood_pairs(
                held, stated, neighbours and neighbours * window_factor, folder
            )
            return pairs.select(
                "held_id", "stated_id", "stated.key", "detour", score.alias("score")
            )

        columns = (
            "held_id AS movement_id",
            "stated_id AS row_id",
            "key AS title_key",
            "score",
        )
        links, scored = _assign_links(
            titles.filter("NOT is_matched"), score_candidates, min_score, folder
        )
        store(scored.selectExpr(*columns).distinct(), f"{output.folder}/candidates")
        links = output.store(links.selectExpr(*columns))
        holdout = (
            examples.filter("is_held_out")
            .withColumn("score", score)
            .filter(col("score") >= min_score)
        )
        output.report(
            **_precision_recall(
                sampled,
                first_per_key(_add_rank_columns(holdout), ["held_id"], _RANK_COLUMNS),
                seed,
            )
        )
    return links


def _titles(spark: SparkSession, data_dir: str, folder: str) -> tuple[DataFrame, int]:
    """Return the system (``held``) and ledger (``stated``) titles, and the number of key-matched system titles.

    Each row has an ``id``, a ``key``, the match columns and an ``is_matched`` flag.
    """

    def normalise_debtor(df: DataFrame) -> DataFrame:
        # fold() references its input several times, so format the name in a separate projection.
        formatted = df.withColumn(
            "nome_razao_social", display_name("nome_razao_social")
        )
        debtor_columns = {
            "cpfcnpj_cliente": digits("cpfcnpj_cliente"),
            "nome_razao_social": fold("nome_razao_social"),
        }
        return formatted.withColumns(debtor_columns)

    def store_titles(df: DataFrame, id_column: str, side: str) -> StoredTable:
        contract = regexp_replace(
            normalise_for_comparison("numero_contrato"), "^0+(?=.)", ""
        )
        debt_columns = (
            unix_date("vencimento"),
            to_cents("valor"),
            normalise_for_comparison("tipo_parcela"),
            normalise_for_comparison("empreendimento"),
        )
        df = df.select(
            id_column,
            "title_key",
            "cpfcnpj_cliente",
            "nome_razao_social",
            contract,
            *debt_columns,
            "is_matched",
        )
        renamed = df.toDF("id", "key", *_MATCH_COLUMNS, "is_matched")
        return store(
            renamed,
            f"{folder}/{side}",
            ["is_matched"],
            {"matched": "count_if(is_matched)"},
        )

    movements = filter_by_creditor(read_table(spark, data_dir, "movements"), INSTALMENT)
    movements = movements.withColumn("title_key", tidy("parcela"))
    persons = read_table(spark, data_dir, "persons")
    valid = instalment.get_valid_titles(
        instalment.parse_ledger(read_table(spark, data_dir, "instalment_ledger"))
    )
    # Valid titles are already partitioned by key, so this join does not reshuffle them.
    valid = flag_unique_keys(
        valid, "title_key", is_matched=movements.select("title_key")
    )
    stated = store_titles(normalise_debtor(valid), "row_id", "stated").rows
    movements = flag_keys(
        movements, "title_key", is_matched=stated.filter("is_matched").select("key")
    )
    held, counts = store_titles(
        join_debtor(movements, normalise_debtor(persons)), "movement_id", "held"
    )
    return (
        union_with_source_tag({"held": held, "stated": stated}, "side"),
        counts["matched"],
    )


def _split_sides(titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    return titles.filter("side = 'held'"), titles.filter("side = 'stated'")


def _is_sampled(key: str, fraction: float, seed: int) -> Column:
    """Return whether the key is in a deterministic, hash-based sample of the given fraction of keys."""
    return xxhash64(lit(seed), key) / 2.0**64 + 0.5 < fraction


def _build_training_examples(
    sampled: DataFrame,
    stated: DataFrame,
    neighbours: int | None,
    seed: int,
    folder: str,
) -> DataFrame:
    """Build labelled pairs by mixing the sample's true matches into the unmatched ledger and searching without keys."""
    true_matches = with_keys(
        stated, "key", select_distinct_keys(sampled, "key")
    ).filter(~_is_sampled("key", _HIDDEN_SHARE, seed))
    candidate_pool = true_matches.unionByName(stated.filter("NOT is_matched"))
    labels = {
        "is_true_pair": expr("held.key = stated.key"),
        "is_held_out": _is_sampled("held.key", _HELD_OUT_SHARE, seed + 1),
    }
    return _sorted_neighbourhood_pairs(
        sampled.withColumn("copy", lit(1)), candidate_pool, neighbours, folder
    ).withColumns(labels)


def _sorted_neighbourhood_pairs(
    held: DataFrame, stated: DataFrame, neighbours: int | None, folder: str
) -> DataFrame:
    """Pair each system title with its neighbouring ledger titles, for each pass in ``_SORT_KEYS``.

    A title may appear with several ``copy`` numbers to probe several offsets. Most ledger titles share no blocking key
    with these system titles and are filtered out before the shuffles.
    """

    def explode_sort_keys(titles: DataFrame, *extra_columns: str) -> DataFrame:
        sort_keys = [
            struct(
                when(
                    isnotnull(blocking_key), xxhash64(lit(pass_index), blocking_key)
                ).alias("group"),
                struct(
                    col(first).cast("long").alias("a"),
                    col(second).cast("long").alias("b"),
                ).alias("place"),
            )
            for pass_index, (blocking_key, first, second) in enumerate(_SORT_KEYS)
        ]
        return titles.select("id", *extra_columns, inline(array(*sort_keys))).filter(
            "group IS NOT NULL"
        )

    def select_attributes(titles: DataFrame, side: str) -> DataFrame:
        return titles.select(
            col("id").alias(f"{side}_id"), struct("key", *_MATCH_COLUMNS).alias(side)
        )

    held = materialize(held, folder)
    probes = explode_sort_keys(held, "copy")
    block = col("group")
    pairs = sorted_neighbours(
        probes,
        Sieve.of(probes, block).caught(explode_sort_keys(stated), block),
        neighbours,
        folder,
    )
    pairs = materialize(pairs.toDF("held_id", "stated_id", "detour"), folder)
    filtered_ledger = Sieve.of(pairs, expr("xxhash64(bigint(stated_id))")).caught(
        stated, expr("xxhash64(bigint(id))")
    )
    pairs = pairs.join(select_attributes(held, "held").distinct(), "held_id")
    return lookup_join(
        pairs, select_attributes(filtered_ledger, "stated"), ["stated_id"], "inner"
    )


def _add_rank_columns(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {"doubt": -col("score"), "draw": xxhash64("held_id", "stated_id")}
    )


def _assign_links(
    unmatched: DataFrame,
    candidates: Callable[[DataFrame, DataFrame, int], DataFrame],
    min_score: float,
    folder: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one-to-one links and return them along with all scored pairs.

    Each ledger title is assigned to the best system title competing for it, and the others fall back to their next
    best candidate in the same stored table. Only titles whose eligible candidates were all taken search again, among
    the unassigned ledger titles. The n-th title that preferred the same candidate also probes n positions further, so
    competing titles spread out in one iteration. The window doubles each iteration, so the number of iterations is at
    most logarithmic in the size of the largest group of competing titles.
    """
    spark, (held, stated), links = unmatched.sparkSession, _split_sides(unmatched), None
    probes = number_within(held, _MATCH_COLUMNS, ["id"], "copy", folder)
    for iteration in count():
        scored = store(
            candidates(probes, stated, 2**iteration),
            f"{folder}/scored/search={iteration}",
        ).rows
        eligible = _add_rank_columns(scored.filter(col("score") >= min_score))
        assigned = match_one_to_one(
            eligible,
            "held_id",
            "stated_id",
            _RANK_COLUMNS,
            f"{folder}/links-{iteration}",
        )
        links = assigned if links is None else links.union(assigned)

        best_rejected = first_per_key(
            without_keys(eligible, "held_id", assigned.select("held_id")),
            ["held_id"],
            _RANK_COLUMNS,
        )
        retry_titles = materialize(
            held.join(
                best_rejected.selectExpr("held_id AS id", "stated_id AS wanted"), "id"
            ),
            folder,
        )
        if retry_titles.isEmpty():
            return links, read_stored(spark, f"{folder}/scored", scored.schema)
        probes = number_within(retry_titles, ["wanted"], ["id"], "copy", folder)
        probes = probes.withColumn(
            "copy", explode(expr("array_distinct(array(1, copy))"))
        )
        stated = without_keys(
            _split_sides(unmatched)[1], "id", links.select("stated_id")
        )


def _precision_recall(
    sampled: DataFrame, holdout_predictions: DataFrame, seed: int
) -> dict[str, float | None]:
    predicted, correct = holdout_predictions.agg(
        F.count("*"), count_if("is_true_pair")
    ).first()
    actual = sampled.filter(
        _is_sampled("key", _HELD_OUT_SHARE, seed + 1)
        & ~_is_sampled("key", _HIDDEN_SHARE, seed)
    ).count()
    return {
        "precision": correct / predicted if predicted else None,
        "recall": correct / actual if actual else None,
    }
