"""Daily order volume forecasts per location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from scanledger.parameters import FORECAST_START
from scanledger.plans.workload.volume import count_daily_orders
from scanledger.sources import read_timed_orders
from scanledger.storage.workspace import materialize

# Weekly exponential decay factors. The service-wide total has little noise, so it can track recent weeks closely;
# location and weekday shares are noisier and change more slowly.
LEVEL_DECAY, SHARE_DECAY = 0.7, 0.92
# Number of recent orders at which a location's weekly seasonality gets the same weight as the service-wide prior.
SEASONALITY_PRIOR_ORDERS = 2000


def order_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FORECAST_START,
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily orders per location from ``first_day`` onward, training on earlier days.

    Each forecast is the product of the service-wide weekly level, the location's share of it, and the weekday's share
    of the location's week. All three are exponentially weighted means. Forecasting top-down avoids overfitting to
    noise at small locations.
    """
    daily_orders = materialize(count_daily_orders(read_timed_orders(spark, data_dir)))
    age_weeks = floor((datediff(lit(first_day), "order_date") - 1) / 7)
    history = daily_orders.filter(col("order_date") < first_day).withColumn(
        "age_weeks", age_weeks
    )

    def decayed_orders(decay: float) -> Column:
        return col("order_count") * F.pow(lit(decay), "age_weeks")

    weekday_orders = [
        when(F.weekday("order_date") == day, decayed_orders(SHARE_DECAY)).otherwise(0)
        for day in range(7)
    ]
    share_aggs = F.sum(decayed_orders(SHARE_DECAY)).alias("orders"), array(
        *map(F.sum, weekday_orders)
    ).alias("by_weekday")
    total_weight = (1 - F.pow(lit(LEVEL_DECAY), F.max("age_weeks") + 1)) / (
        1 - LEVEL_DECAY
    )
    level = (F.sum(decayed_orders(LEVEL_DECAY)) / total_weight).alias("weekly_level")
    service_stats = history.agg(struct(*share_aggs, level)).scalar()
    location_stats = (
        history.groupBy("location_id")
        .agg(*share_aggs)
        .withColumn("service", service_stats)
    )

    weekday = F.weekday("order_date")
    service_seasonality = try_divide(
        col("service.by_weekday")[weekday], "service.orders"
    )
    smoothed_orders = (
        col("by_weekday")[weekday] + SEASONALITY_PRIOR_ORDERS * service_seasonality
    )
    seasonality = smoothed_orders / (col("orders") + SEASONALITY_PRIOR_ORDERS)
    forecast = (
        col("service.weekly_level")
        * try_divide("orders", "service.orders")
        * seasonality
    )
    return (
        location_stats.withColumn(
            "days_ahead", explode(sequence(lit(0), lit(horizon_days - 1)))
        )
        .withColumn("order_date", date_add(lit(first_day), "days_ahead"))
        .join(daily_orders, ["location_id", "order_date"], "left")
        .select(
            "location_id",
            col("order_date").alias("forecast_date"),
            coalesce("order_count", lit(0)).alias("actual_orders"),
            coalesce(forecast, lit(0.0)).alias("forecast_orders"),
        )
    )
