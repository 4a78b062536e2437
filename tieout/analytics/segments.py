"""K-means segmentation of debtors by the count, amount and age of their open titles, for campaign targeting."""

import math
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log1p

from tieout.errors import InputError
from tieout.functions.amounts import total
from tieout.functions.dates import age_days
from tieout.settings import DEFAULT_RUN_DATE, DEFAULT_SEED
from tieout.sinks.output import Output
from tieout.sources.collection_system import is_open
from tieout.sources.tables import read_table
from tieout.storage import read_json, scratch_folder, store, write_json

FEATURE_COLUMNS = ("titles", "amount", "oldest_age")

_DEBTORS_PER_TASK, _MIN_TASKS = 1_000_000, 8
# Round fitted parameters so that results do not depend on the summation order across tasks.
_DECIMALS = 9


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters for the log-transformed features, and the centroid of each segment."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a ``model.json`` saved by ``debtor_segments``."""
        params = read_json(spark, path)
        if params is None:
            raise InputError(f"there is no segment model at {path}")
        return cls(**params)

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Assign each debtor profile, including unseen ones, to the ``segment`` with the nearest centroid."""
        return self.locate(profiles).selectExpr(*profiles.columns, "nearest.segment")

    def locate(self, profiles: DataFrame) -> DataFrame:
        """Add the scaled features (``point``) and the ``nearest`` centroid's squared ``distance`` and ``segment``."""
        candidates = []
        for segment, centroid in enumerate(self.centres):
            distance = " + ".join(
                f"pow(point[{axis}] - {value!r}D, 2)"
                for axis, value in enumerate(centroid)
            )
            candidates.append(f"struct({distance} AS distance, {segment} AS segment)")
        nearest = f"array_min(array({', '.join(candidates)})) AS nearest"
        return profiles.withColumn("point", self.point()).selectExpr("*", nearest)

    def point(self) -> Column:
        """Return the standardised, log-transformed features as an array; zero-variance features become 0."""
        scaling = zip(FEATURE_COLUMNS, self.means, self.deviations)
        return array(
            *(
                (log1p(name) - mean) / stddev if stddev else lit(0.0)
                for name, mean, stddev in scaling
            )
        )


def build_debtor_profiles(movements: DataFrame, run_date: date) -> DataFrame:
    """Compute each person's count, total and maximum age of open titles with a due date and a positive amount."""
    open_titles = movements.filter(is_open()).filter(
        "person_id IS NOT NULL AND vencimento IS NOT NULL AND valor > 0"
    )
    return open_titles.groupBy("person_id").agg(
        count("*").alias("titles"),
        total("valor").alias("amount"),
        age_days(F.min("vencimento"), run_date).alias("oldest_age"),
    )


def debtor_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    segments: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster debtors into segments numbered by ascending mean debt, and save the model for assigning new debtors."""
    writer = Output(spark, output_dir, "debtor_segments")
    stat_exprs = {
        f"{stat}_{name}": f"coalesce({stat}(log1p({name})), 0)"
        for stat in ("avg", "stddev_pop")
        for name in FEATURE_COLUMNS
    }
    with scratch_folder(spark) as folder:
        profiles = build_debtor_profiles(
            read_table(spark, data_dir, "movements"), run_date
        )
        profiles, stats = store(profiles, f"{folder}/profiles", measures=stat_exprs)
        model = SegmentModel(
            means=[round(stats[f"avg_{name}"], _DECIMALS) for name in FEATURE_COLUMNS],
            deviations=[
                round(stats[f"stddev_pop_{name}"], _DECIMALS)
                for name in FEATURE_COLUMNS
            ],
            centres=[[0.0] * len(FEATURE_COLUMNS)],
        )
        if stats["rows"]:
            model = _finalize_segments(
                _fit_kmeans(model, profiles, stats["rows"], segments, seed),
                profiles,
                segments,
            )
        write_json(spark, f"{writer.folder}/model.json", asdict(model))
        return writer.store(model.assign(profiles))


def _fit_kmeans(
    model: SegmentModel, profiles: DataFrame, num_debtors: int, segments: int, seed: int
) -> SegmentModel:
    """Fit k-means. Initialisation samples by row position, so partition and sort by person ID for reproducibility."""
    num_partitions = max(math.ceil(num_debtors / _DEBTORS_PER_TASK), _MIN_TASKS)
    partitioned = profiles.repartition(
        num_partitions, "person_id"
    ).sortWithinPartitions("person_id")
    features_df = partitioned.select(array_to_vector(model.point()).alias("features"))
    kmeans_model = KMeans(k=segments, seed=seed, maxIter=60, tol=0.01).fit(features_df)
    return replace(
        model,
        centres=[
            centroid.round(_DECIMALS).tolist()
            for centroid in kmeans_model.clusterCenters()
        ],
    )


def _finalize_segments(
    model: SegmentModel, profiles: DataFrame, segments: int
) -> SegmentModel:
    """Sort segments by mean debt, reseeding any empty cluster with the point farthest from its assigned centroid."""
    while True:
        assigned = model.locate(profiles).selectExpr(
            "amount", "nearest.*", "struct(nearest.distance, point) AS fit"
        )
        stats = (
            assigned.groupBy("segment")
            .agg(avg("amount").alias("mean"), F.max("fit").alias("worst"))
            .collect()
        )
        centroids = [
            model.centres[row.segment]
            for row in sorted(stats, key=lambda row: (row.mean, row.segment))
        ]
        farthest = max(row.worst for row in stats)
        if len(centroids) == segments or farthest.distance == 0:
            return replace(model, centres=centroids)
        model = replace(model, centres=[*centroids, farthest.point])
