"""Probability of a repeat purchase within a quarter, using logistic regression on purchase recency and frequency.

The model trains on two snapshots whose outcomes are known by the cutoff: one quarter earlier, to capture recent
behaviour, and one year earlier, to capture the coming quarter's seasonality. With so few features it uses iteratively
reweighted least squares (IRLS), which needs a handful of passes where gradient descent needs dozens.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.skew import repartition_for_grouping
from mostrador.plans.retail import Retail
from mostrador.storage.scratch import materialize

HORIZON_MONTHS = 3
TRAINING_MONTHS_BACK = (HORIZON_MONTHS, 12)
RECENT_DAYS = (30, 90, 180, 365)


def build_purchase_features(sales: DataFrame, cutoff: date) -> DataFrame:
    """Build history features and a repurchase label per customer and snapshot, ``months_back`` before ``cutoff``."""
    snapshot_date = F.add_months(F.lit(cutoff), -F.col("months_back"))
    age = F.when(F.col("fecha") < snapshot_date, F.datediff(snapshot_date, "fecha"))
    features = [
        F.count(age),
        F.min(age),
        F.max(age),
        *(F.count_if(age <= days) for days in RECENT_DAYS),
    ]
    return (
        repartition_for_grouping(
            sales.dropna(subset=["cliente_id", "fecha"]), ["cliente_id"], ["venta_id"]
        )
        .withColumn("months_back", F.explode(F.lit([0, *TRAINING_MONTHS_BACK])))
        .filter(
            F.col("fecha")
            < F.add_months(F.lit(cutoff), HORIZON_MONTHS - F.col("months_back"))
        )
        .groupBy("cliente_id", "months_back")
        .agg(
            F.count(age).alias("compras"),
            F.min(age).alias("recencia"),
            F.bool_or(age.isNull()).alias("recompro"),
            F.array(*map(F.log1p, features)).alias("history"),
        )
        .filter(F.col("compras") > 0)
    )


def predict_repurchase(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return the predicted ``probabilidad`` and actual outcome for each customer with a sale before ``cutoff``."""
    same_season = (F.col("months_back") != HORIZON_MONTHS).cast("double")
    features = array_to_vector(F.array_append("history", same_season))
    snapshots = materialize(build_purchase_features(sales, cutoff)).withColumn(
        "features", features
    )
    train_df = snapshots.filter("months_back > 0")
    current_df = snapshots.filter("months_back = 0")
    n_examples, n_positives = train_df.agg(F.count("*"), F.count_if("recompro")).first()
    if 0 < n_positives < n_examples:
        regression = GeneralizedLinearRegression(
            family="binomial",
            predictionCol="probabilidad",
            regParam=1 / n_examples,
            tol=1e-3,
        )
        scored_df = regression.fit(
            train_df.withColumn("label", F.col("recompro").cast("double"))
        ).transform(current_df)
    else:
        # A classifier needs both classes, so fall back to the smoothed base rate for all customers.
        scored_df = current_df.withColumn(
            "probabilidad", F.lit((n_positives + 1) / (n_examples + 2))
        )
    return scored_df.select(
        "cliente_id", "compras", "recencia", "recompro", "probabilidad"
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict which customers will buy again within three months, training on sales before ``cutoff``.

    Returns one row per existing buyer, with the predicted ``probabilidad`` and the actual outcome in ``recompro``.
    """
    return predict_repurchase(
        Retail(spark, data_dir).sales("cliente_id", "fecha"), cutoff
    )
