"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import to_euro_cents, sum_money
from tillbook.sources.scratch import materialize

FEATURES = ("total_spend_eur", "order_count", "recency_days")

_CUSTOMERS_PER_TASK = 500_000
_MIN_TASKS = 8


def customer_features(sales_df: DataFrame) -> DataFrame:
    """Compute RFM features from priced sales for each known customer with positive spend.

    Recency is relative to the latest purchase in the dataset, so it is independent of the run date.
    """
    customers_df = materialize(
        sales_df.groupBy("customer_id").agg(
            sum_money(to_euro_cents()).alias("total_spend_eur"),
            F.count_distinct("order_id").alias("order_count"),
            F.expr("max(date(order_ts)) AS last_day"),
        )
    )
    latest_date = F.lit(customers_df.agg(F.max("last_day")).first()[0]).cast("date")
    return (
        customers_df.dropna()
        .filter("total_spend_eur > 0")
        .withColumn("recency_days", F.datediff(latest_date, "last_day"))
        .drop("last_day")
    )


def segment_customers(
    customers_df: DataFrame, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a `segment` column, numbered in ascending order of centroid spend.

    Features are log-transformed and standardized. k-means initialization depends on row order, so
    the input is repartitioned and sorted by `customer_id` to make the result deterministic.
    """
    stats = customers_df.selectExpr(
        "count(*) AS customers",
        *(
            f"struct(avg(ln(1 + {name})), stddev_pop(ln(1 + {name}))) AS {name}"
            for name in FEATURES
        ),
    ).first()
    # Round off floating-point noise that depends on the order partial aggregates are merged in.
    moments = {
        name: [round(moment or 0, 9) for moment in stats[name]] for name in FEATURES
    }
    scaled_features = [
        (F.log1p(name) - mean) / stddev
        for name, (mean, stddev) in moments.items()
        if stddev
    ]
    if not scaled_features:
        return customers_df.withColumn("segment", F.lit(0))
    features_df = customers_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    num_partitions = max(_MIN_TASKS, math.ceil(stats.customers / _CUSTOMERS_PER_TASK))
    sorted_df = features_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.01).fit(sorted_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    return model.transform(features_df).select(
        *customers_df.columns, F.get(F.lit(segment_ids), "prediction").alias("segment")
    )
