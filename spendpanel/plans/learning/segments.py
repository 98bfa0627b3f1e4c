"""Segment municipalities by purchasing patterns using k-means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, avg, col, lit, log, stddev_pop, struct

from spendpanel.models.kmeans import assign_clusters
from spendpanel.models.panel import ROUNDING_TOLERANCE
from spendpanel.plans.loyalty.panel import read_panel, select_sample
from spendpanel.runtime import materialize

_FEATURES = ("mean_loyalty", "mean_log_suppliers", "mean_log_revenue")


def segment_buyers(sample: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster municipalities on three standardized averages; segment 1 is the least loyal."""
    buyers = materialize(
        sample.groupBy("municipality")
        .agg(avg("loyalty_adj"), avg("log_num_suppliers"), avg(log("total_revenue")))
        .toDF("municipality", *_FEATURES)
    )
    stats = buyers.select(*(struct(avg(name), stddev_pop(name)) for name in _FEATURES))
    scaled_cols = {}
    for name, (mean, stddev) in zip(_FEATURES, stats.first(), strict=True):
        has_variance = stddev is not None and stddev > ROUNDING_TOLERANCE * abs(mean)
        scaled_cols[f"scaled_{name}"] = (
            (col(name) - mean) / stddev if has_variance else lit(0.0)
        )
    points = buyers.withColumns(scaled_cols)
    clustered = points.withColumn(
        "label", assign_clusters(points, list(scaled_cols), n_segments)
    )

    cluster_means = (
        clustered.groupBy("label").agg(avg("mean_loyalty").alias("mean")).collect()
    )
    sorted_labels = [
        label for _, label in sorted((row.mean, row.label) for row in cluster_means)
    ]
    segment = array_position(lit(sorted_labels).cast("array<int>"), col("label")).cast(
        "int"
    )
    return clustered.select("municipality", *_FEATURES, segment.alias("segment"))


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by average loyalty, supplier count and spending.

    Returns one row per municipality in the sample. Segment 1 has the lowest mean loyalty.
    """
    return segment_buyers(select_sample(read_panel(spark, data_dir)))
