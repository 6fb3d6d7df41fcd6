"""Forecast delivery promises and late-delivery risk at purchase time.

Both outputs derive from a single regression on log delivery time. Models train on orders
purchased before a cutoff and score those purchased on or after it.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergauge.functions.flags import (
    flag,
    has_delivery_timestamps,
    arrived_by_estimate,
)
from ordergauge.functions.times import days_between
from ordergauge.models.classify import TRAINING_CUTOFF, with_probability
from ordergauge.models.delivery_features import (
    PURCHASE_TIME_COLUMN,
    FEATURES,
    purchased_before,
    days_from_purchase,
    build_order_features,
)
from ordergauge.sources.scratch import materialize, workspace
from ordergauge.sources.tables import InputTables

# The fallback promise when there is no training data, and the lower bound on any promise.
DEFAULT_PROMISE_DAYS = 30.0
MIN_PROMISE_DAYS = 1 / 24


def forecast_durations(
    inputs: InputTables, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return order rows that have a purchase time, with the predicted ``log_days`` as ``forecast``.

    The forecast is null if there is no training data.
    """
    tables = (
        inputs.orders,
        inputs.items,
        inputs.customers,
        inputs.sellers,
        inputs.products,
    )
    with workspace(inputs.spark) as materialize_temp:
        features_df = materialize(
            build_order_features(*tables, cutoff, materialize_temp)
        )
    assembled_df = features_df.withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    train_df = assembled_df.dropna(subset="log_days")
    mean, stddev = train_df.agg(F.avg("log_days"), F.stddev_pop("log_days")).first()
    if not stddev:
        return features_df.withColumn("forecast", F.lit(mean).cast("double"))
    estimator = LinearRegression(
        labelCol="log_days", predictionCol="forecast", solver="normal", regParam=1e-3
    )
    return estimator.fit(train_df).transform(assembled_df).drop("features")


def compute_promise_days(
    forecasts: DataFrame, cutoff: date = TRAINING_CUTOFF, service_level: float = 0.9
) -> DataFrame:
    """Compute promises from the forecast plus the ``service_level`` quantile of training residuals."""
    residual = F.col("log_days") - F.col("forecast")
    margin = (
        forecasts.agg(F.percentile_approx(residual, service_level)).first()[0] or 0.0
    )
    promised_days = F.coalesce(
        F.expm1(F.col("forecast") + margin), F.lit(DEFAULT_PROMISE_DAYS)
    )
    return forecasts.where(~purchased_before(cutoff)).select(
        "order_id",
        days_from_purchase("order_delivered_customer_date").alias("actual_days"),
        F.greatest(promised_days, F.lit(MIN_PROMISE_DAYS)).alias("promised_days"),
    )


def predict_lateness_risk(
    forecasts: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """The chance of a late delivery, from the slack that the estimate leaves over the forecast."""
    estimated_days = days_between(PURCHASE_TIME_COLUMN, "order_estimated_delivery_date")
    slack = F.log1p(F.when(estimated_days < 0, 0.0).otherwise(estimated_days)) - F.col(
        "forecast"
    )
    features = F.array(F.coalesce(slack, F.lit(0.0)), flag(slack.isNull()))
    is_late = F.when(has_delivery_timestamps(), flag(~arrived_by_estimate()))
    df = forecasts.withColumns({"late": is_late, "features": array_to_vector(features)})
    is_train = purchased_before(cutoff)
    estimator = LogisticRegression(labelCol="late", regParam=1e-4)
    predictions = with_probability(
        estimator, df.where(is_train), df.where(~is_train), "late_probability"
    )
    return predictions.select("order_id", "late", "late_probability")


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recent order's late-delivery probability at purchase and its actual outcome."""
    return predict_lateness_risk(forecast_durations(InputTables(spark, data_dir)))


def delivery_promise_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recent order's promised days at a 90% service level and actual delivery days."""
    return compute_promise_days(forecast_durations(InputTables(spark, data_dir)))
