"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import sum_or_zero
from mostrador.operators.types import cast_decimals_to_double
from mostrador.plans.estimates import hll_sketch
from mostrador.plans.retail import Retail
from mostrador.storage.scratch import materialize

RFM_COLUMNS = ("recencia", "compras", "gasto")


def compute_rfm(sales: DataFrame) -> DataFrame:
    """Compute each customer's recency (days before the latest sale overall), sale count and spend from dated sales."""
    totals = materialize(
        sales.dropna(subset=["cliente_id", "fecha"])
        .groupBy("cliente_id")
        .agg(
            F.max("fecha").alias("last_sale"),
            F.count("*").alias("compras"),
            sum_or_zero("total").alias("gasto"),
        )
    )
    recency = F.datediff(totals.agg(F.max("last_sale")).scalar(), "last_sale")
    return cast_decimals_to_double(
        totals.select("cliente_id", recency.alias("recencia"), "compras", "gasto")
    )


def assign_segments(rfm_df: DataFrame, segments: int, seed: int) -> DataFrame:
    """Add the cluster ID ``segmento``. RFM values are skewed, so they are log-transformed and scaled to unit variance."""
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    # K-means fails with fewer distinct points than segments. The HLL sketch is exact at low cardinality.
    distinct_estimate = F.hll_sketch_estimate(hll_sketch(F.array(*log_features)))
    n_distinct, *stddevs = rfm_df.agg(
        distinct_estimate, *map(F.stddev_pop, log_features)
    ).first()
    if n_distinct < 2:
        return rfm_df.withColumn("segmento", F.lit(0))
    scaled_features = (
        value * (1 / stddev if stddev > 1e-12 else 0.0)
        for value, stddev in zip(log_features, stddevs)
    )
    features_df = rfm_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(
        k=min(segments, n_distinct),
        seed=seed,
        maxIter=100,
        tol=5e-3,
        predictionCol="segmento",
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def customer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Segment customers for marketing by recency, frequency and spend.

    Returns one row per customer with a dated sale, with the three RFM metrics and ``segmento``, an arbitrary cluster
    ID.
    """
    sales = Retail(spark, data_dir).sales("cliente_id", "fecha", "total")
    return assign_segments(compute_rfm(sales), segments, seed)
