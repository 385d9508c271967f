"""K-means clustering of stations and segmentation of subscribers."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.functions.measures import is_service
from celltally.schema import SERVICES
from celltally.storage.scratch import materialize


class ClusteringResult(NamedTuple):
    """The cost (within-cluster sum of squared distances) and cluster centres of a k-means fit."""

    cost: float
    centres: list[list[float]]


def cluster_station_profiles(
    hourly_records: DataFrame,
    centres_path: str,
    num_clusters: int = 4,
    min_records: int = 100,
) -> DataFrame:
    """Cluster stations with at least ``min_records`` records by their hour-of-day traffic distribution.

    Returns each station's ``peak_hour``, ``cluster_id`` and ``distance`` to its cluster centre, and writes
    the centres so that new stations can be assigned to a cluster.
    """
    hour_counts = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda h: F.coalesce(F.col("by_hour")[h], F.lit(0)),
    )
    stations = materialize(
        hourly_records.where("station_id IS NOT NULL")
        .groupBy("station_id", "event_hour")
        .agg(F.count("*").alias("records"))
        .groupBy("station_id")
        .agg(
            F.sum("records").alias("total_records"),
            F.min(F.struct(-F.col("records"), "event_hour"))["event_hour"].alias(
                "peak_hour"
            ),
            F.map_from_entries(F.collect_list(F.struct("event_hour", "records"))).alias(
                "by_hour"
            ),
        )
        .where(F.col("total_records") >= min_records)
        .withColumn(
            "point",
            F.transform(hour_counts, lambda count: count / F.col("total_records")),
        )
    )
    centres = fit_centres(
        stations.select("point", F.lit(1.0).alias("weight")), num_clusters, centres_path
    )
    return stations.withColumn(
        "nearest", nearest_centre(F.col("point"), centres)
    ).selectExpr(
        "station_id",
        "total_records",
        "peak_hour",
        "nearest.id AS cluster_id",
        "sqrt(nearest.squared) AS distance",
    )


def segment_callers_by_usage(
    records: DataFrame, centres_path: str, num_clusters: int = 4
) -> DataFrame:
    """Segment callers by their shares of calls, SMS and data and by their log record count.

    Most callers have few records, so many feature vectors are identical. The model is trained on the
    distinct vectors, weighted by caller count. The cluster centres are written to ``centres_path``.
    """
    features = {
        f"{name.lower()}_share": F.count_if(is_service(name)) / F.count("*")
        for name in SERVICES
    }
    features["log_records"] = F.log10(F.count("*"))
    callers = materialize(
        records.where(
            F.col("caller_prefix").isNotNull() & F.col("service_type").isin(*SERVICES)
        )
        .groupBy("caller_prefix")
        .agg(*(feature.alias(name) for name, feature in features.items()))
    )
    point = F.array(*features)
    points = (
        callers.groupBy(*features)
        .count()
        .select(point.alias("point"), F.col("count").alias("weight"))
    )
    centres = fit_centres(materialize(points), num_clusters, centres_path)
    return callers.withColumn("segment_id", nearest_centre(point, centres)["id"])


def fit_centres(
    points: DataFrame, num_clusters: int, output_path: str, num_runs: int = 3
) -> list[list[float]]:
    """Run weighted k-means to convergence with ``num_runs`` seeds and return the centres of the lowest-cost fit.

    The centres are sorted to keep cluster ids deterministic, and written as ``id`` and ``centre`` columns.
    """
    spark = points.sparkSession
    vectors = points.select(array_to_vector("point").alias("features"), "weight")

    def fit(seed: int) -> ClusteringResult:
        model = KMeans(
            k=num_clusters, seed=seed, weightCol="weight", tol=1e-12, maxIter=1000
        ).fit(vectors)
        return ClusteringResult(
            model.summary.trainingCost,
            sorted(centre.tolist() for centre in model.clusterCenters()),
        )

    # With at most num_clusters distinct points, each point is its own centre.
    centres = sorted(
        row.point for row in points.select("point").distinct().take(num_clusters + 1)
    )
    if len(centres) > num_clusters:
        with ThreadPoolExecutor(num_runs) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(fit), seed)
                for seed in range(num_runs)
            ]
        centres = min(future.result() for future in futures).centres
    centres_df = spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(centres).cast("array<array<double>>")).alias("id", "centre")
    )
    centres_df.write.mode("overwrite").parquet(output_path)
    return centres


def nearest_centre(point: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Return a struct with the ``squared`` distance to the nearest cluster centre and that centre's ``id``."""

    def build_candidate(centre: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(point, centre, lambda a, b: (a - b) * (a - b))
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(squared_distance.alias("squared"), index.alias("id"))

    return F.array_min(
        F.transform(F.lit(centres).cast("array<array<double>>"), build_candidate)
    )
