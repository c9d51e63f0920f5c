"""Top-down forecast of daily demand per category.

Daily sales per category are too sparse to estimate seasonality. A Poisson regression fits weekday, month and trend
effects on chain-wide units instead, and the forecast is allocated to categories by their recent share of units sold.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.feature import VarianceThresholdSelector
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.arithmetic import null_to_zero, safe_divide, sum_or_zero
from mostrador.operators.selection import union_by_name
from mostrador.plans.enrichment import LISTING_KEY, with_listing
from mostrador.plans.retail import Retail
from mostrador.storage.scratch import materialize

SHARE_HALF_LIFE_DAYS = 120


def forecast_units(sales: DataFrame, cutoff: date, days: int) -> DataFrame:
    """Return actual and forecast units for ``days`` days from ``cutoff``, for each category with earlier sales."""
    valid_sales = sales.dropna(subset=["categoria", "fecha"])
    daily_units = materialize(
        valid_sales.groupBy("categoria", "fecha").agg(
            sum_or_zero("cantidad").alias("units")
        )
    )
    history = daily_units.filter(F.col("fecha") < cutoff)
    decay = F.pow(0.5, F.datediff(F.lit(cutoff), "fecha") / SHARE_HALF_LIFE_DAYS)
    weights = history.groupBy("categoria").agg(
        F.greatest(F.sum(F.col("units") * decay), F.lit(0.0)).alias("weight")
    )
    horizon = weights.select(
        "categoria",
        null_to_zero(
            safe_divide("weight", weights.agg(F.sum("weight")).scalar())
        ).alias("share"),
        F.explode(
            F.sequence(F.lit(cutoff), F.lit(cutoff + timedelta(days=days - 1)))
        ).alias("fecha"),
    ).withColumn("calendar", _calendar_features(cutoff))

    if history.isEmpty():
        forecast = horizon.withColumn("prediction", F.lit(0.0))
    else:
        # Drop constant features, such as a month missing from the history, which would make the system singular.
        selector = VarianceThresholdSelector(
            featuresCol="calendar", outputCol="features"
        )
        regression = GeneralizedLinearRegression(
            family="poisson", labelCol="units", regParam=1e-3, tol=1e-4
        )
        model = Pipeline(stages=[selector, regression]).fit(
            materialize(aggregate_daily_units(history, cutoff))
        )
        forecast = model.transform(horizon)
    return forecast.join(daily_units, ["categoria", "fecha"], "left").select(
        "categoria",
        "fecha",
        null_to_zero("units").alias("unidades_reales"),
        (F.col("prediction") * F.col("share")).alias("unidades_previstas"),
    )


def aggregate_daily_units(history: DataFrame, cutoff: date) -> DataFrame:
    """Sum chain-wide daily units from the first sale to the day before ``cutoff``, filling missing days with zero."""
    date_spine = history.agg(
        F.explode(F.sequence(F.min("fecha"), F.lit(cutoff - timedelta(days=1)))).alias(
            "fecha"
        )
    )
    return (
        union_by_name([date_spine, history])
        .groupBy("fecha")
        .agg(F.greatest(F.sum("units"), F.lit(0)).alias("units"))
        .withColumn("calendar", _calendar_features(cutoff))
    )


def _calendar_features(cutoff: date) -> Column:
    weekdays = (F.dayofweek("fecha") == weekday for weekday in range(1, 8))
    months = (F.month("fecha") == month for month in range(1, 13))
    # The trend is fitted over the last three years and is not extrapolated past the cutoff.
    years = F.greatest(
        F.least(F.datediff("fecha", F.lit(cutoff)) / 365, F.lit(0)), F.lit(-3)
    )
    return array_to_vector(
        F.array(
            *(
                value.cast("double")
                for value in (*weekdays, *months, years, years == -3)
            )
        )
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 12, 1),
    days: int = 31,
) -> DataFrame:
    """Forecast daily units sold per category, training on sales before ``cutoff``.

    Returns one row per category and date for ``days`` days from the cutoff, with actual and forecast units.
    """
    retail = Retail(spark, data_dir)
    sales = with_listing(
        retail.sales(*LISTING_KEY, "fecha", "cantidad"), retail.listings()
    )
    return forecast_units(sales, cutoff, days)
