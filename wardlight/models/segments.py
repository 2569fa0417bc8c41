"""Cluster hosts into typical configurations by their open ports."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    sort_array,
    udf,
)

from wardlight.operators.joins import lookup_join
from wardlight.operators.latest import latest_snapshot
from wardlight.operators.numbering import with_row_number
from wardlight.schemas import HOST
from wardlight.session import cached, checkpoint, run_concurrently

SEGMENTS = 8
MAX_ITERATIONS = 10

# K-means converges to a local optimum, so run it several times and keep the lowest-cost model.
NUM_INITIALIZATIONS = 4


def exposure_segments(
    ports: DataFrame, num_segments: int = SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each host's k-means ``segment`` and squared ``distance`` to its centroid.

    Each host is encoded as a binary vector of the (port, protocol) pairs in its latest scan.
    """
    endpoint_name = concat_ws("/", "port", "protocol").alias("name")
    open_ports = checkpoint(latest_snapshot(ports, HOST).select(*HOST, endpoint_name))
    endpoint_index = with_row_number(
        open_ports.select("name").distinct(), ["name"], "endpoint"
    )
    by_host = lookup_join(open_ports, endpoint_index, ["name"]).groupBy(*HOST)
    hosts = by_host.agg(sort_array(collect_set("endpoint")).alias("endpoints"))
    assigned = checkpoint(
        _assign_segments(hosts, endpoint_index.count(), num_segments, seed)
    )
    entries = assigned.select(*HOST, "segment", explode("endpoints").alias("endpoint"))

    sizes = assigned.groupBy("segment").agg(count("*").alias("hosts"))
    centroids = checkpoint(
        lookup_join(
            entries.groupBy("segment", "endpoint").count(), sizes, ["segment"]
        ).select("segment", "endpoint", (col("count") / col("hosts")).alias("mean"))
    )
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(col("mean") ** 2).alias("norm")
    )
    dot_products = (
        lookup_join(entries, centroids, ["segment", "endpoint"])
        .groupBy(*HOST, "segment")
        .agg(
            count("*").cast("int").alias("open_ports_count"),
            F.sum("mean").alias("overlap"),
        )
    )
    # For a binary vector x and a centroid m, |x - m|^2 = sum(x) - 2 x.m + |m|^2.
    distance = col("open_ports_count") - 2 * col("overlap") + col("norm")
    return lookup_join(dot_products, squared_norms, ["segment"]).select(
        *HOST,
        "open_ports_count",
        "segment",
        greatest(distance, lit(0.0)).alias("distance"),
    )


def _assign_segments(
    hosts: DataFrame, num_features: int, num_segments: int, seed: int
) -> DataFrame:
    if not num_features:
        return hosts.withColumn("segment", lit(0))
    # Spark has no built-in function to create a sparse vector from indices.
    to_sparse = udf(
        lambda idx: SparseVector(num_features, idx, [1.0] * len(idx)), VectorUDT()
    )
    vectors = checkpoint(hosts.withColumn("features", to_sparse("endpoints")))
    # The block solver fails when there are fewer distinct vectors than segments.
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed * NUM_INITIALIZATIONS + i,
            maxIter=MAX_ITERATIONS,
            solver="row",
        )
        for i in range(NUM_INITIALIZATIONS)
    ]
    with cached(vectors.select("features")) as train_df:
        models = run_concurrently(
            hosts.sparkSession, [partial(est.fit, train_df) for est in estimators]
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.setPredictionCol("segment").transform(vectors).drop("features")
