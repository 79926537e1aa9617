"""K-means segmentation of accounts by feature usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.aggregates import alias_columns
from holdfast.models.usage import aggregate_per_account
from holdfast.operators.joins import lookup_join
from holdfast.operators.running import distributed_running_totals
from holdfast.prediction.training import SEED, training_set
from holdfast.session import run_concurrently
from holdfast.sources.raw import RawTables, Source
from holdfast.sources.scratch import materialize, workspace

# K-means can converge to a poor local optimum or leave a cluster empty, so keep the best of several runs.
KMEANS_RESTARTS = 3


def account_usage_segments(
    spark: SparkSession, source: Source, segments: int = 5, min_events: int = 20
) -> DataFrame:
    """Cluster accounts with at least ``min_events`` events by running k-means on their feature usage shares.

    ``distance`` is the squared Euclidean distance from an account's usage vector to its segment's centroid.
    """
    profiles = usage_profiles(RawTables(spark, source), min_events)
    account_count = profiles.count()
    if not account_count:
        return profiles.select(
            "account_id",
            "events",
            *alias_columns(segment=F.lit(0), distance=F.lit(0.0)),
        )

    model = _fit_best_kmeans(
        training_set(profiles, ["account_id"], ["features"], account_count), segments
    )
    return _with_distances(materialize(model.transform(profiles), "segmented-profiles"))


def usage_profiles(raw: RawTables, min_events: int) -> DataFrame:
    """Return each known account's ``events`` count and a sparse ``features`` vector of usage shares.

    Feature names are not normalized, so each spelling gets its own index. A vector stores only the features
    that the account uses.
    """
    usage = raw.feature_usage.filter(F.col("feature_name").isNotNull()).withColumn(
        "events", F.lit(1)
    )
    with workspace() as store:
        counts = store(
            aggregate_per_account(
                usage, raw.subscriptions, "feature_name", events=F.sum
            ),
            "feature-counts",
        )
        names = counts.select("feature_name").distinct()
        vocabulary = store(
            distributed_running_totals(
                names, [], ["feature_name"], {"number": F.lit(1)}
            ),
            "features",
        )
        used_features = F.sort_array(
            F.collect_list(F.struct((F.col("number") - 1).alias("index"), "events"))
        )
        shares = F.transform(
            "used.events", lambda event_count: event_count / F.col("events")
        )
        features = _sparse_vector(vocabulary.count(), F.col("used.index"), shares)
        profiles = (
            lookup_join(counts, vocabulary, "feature_name")
            .groupBy("account_id")
            .agg(*alias_columns(used=used_features, events=F.sum("events")))
            .filter(F.col("events") >= min_events)
            .join(raw.accounts.select("account_id"), "account_id")
            .select("account_id", "events", features.alias("features"))
        )
        return materialize(profiles, "usage-profiles")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column. MLlib has no built-in for this, and a JSON round trip stays in the JVM."""
    fields = F.struct(
        *alias_columns(type=F.lit(0), size=F.lit(size), indices=indices, values=values)
    )
    return F.from_json(
        F.to_json(F.struct(fields.alias("v"))), StructType().add("v", VectorUDT())
    )["v"]


def _with_distances(assigned: DataFrame) -> DataFrame:
    """Compute the squared distance from each account's vector ``x`` to its segment's centroid ``c``.

    Uses ``||c||^2 + sum(x * (x - 2 * c))``, so the sum only needs the account's non-zero features.
    """
    account_columns = ["account_id", "events", "segment"]
    vector = F.unwrap_udt("features")
    entries = F.inline(F.arrays_zip(vector["indices"], vector["values"])).alias(
        "feature", "share"
    )
    shares = assigned.select(*account_columns, entries)
    # Both broadcast tables have only one row per segment.
    segment_sizes = F.broadcast(assigned.groupBy("segment").count())
    share_sums = (
        shares.groupBy("segment", "feature")
        .agg(F.sum("share").alias("sum"))
        .join(segment_sizes, "segment")
    )
    centroids = materialize(
        share_sums.selectExpr("segment", "feature", "sum / count AS mean"),
        "segment-means",
    )
    squared_norms = F.broadcast(
        centroids.groupBy("segment").agg(F.sum(F.pow("mean", 2)).alias("length"))
    )
    return (
        lookup_join(shares, centroids, ["segment", "feature"])
        .groupBy(account_columns)
        .agg(
            F.sum(F.col("share") * (F.col("share") - 2 * F.col("mean"))).alias(
                "correction"
            )
        )
        .join(squared_norms, "segment")
        .select(
            *account_columns,
            F.greatest(F.col("length") + F.col("correction"), F.lit(0.0)).alias(
                "distance"
            ),
        )
    )


def _fit_best_kmeans(points: DataFrame, segments: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # MLlib's block solver, its default for dense vectors, can fail on fewer than k distinct points.
        kmeans = KMeans(
            k=segments, solver="row", initSteps=4, maxIter=100, tol=1e-5, seed=seed
        )
        return kmeans.setPredictionCol("segment").fit(points)

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return segments - non_empty_clusters, model.summary.trainingCost

    return min(
        run_concurrently(points.sparkSession, fit, range(SEED, SEED + KMEANS_RESTARTS)),
        key=evaluate_model,
    )
