"""Top-down forecast of daily orders per site.

Most sites have too few orders to estimate their own trend or weekly seasonality. Both are fitted
at the campaign level, and the forecast is allocated to sites by their recent share of orders.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    isnotnull,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from ordertrail.functions.times import day_of
from ordertrail.sources.scratch import stage

# Half-lives of the exponential decay weights for the campaign trend and for each site's share.
_TREND_HALF_LIFE_WEEKS = 3
_SHARE_HALF_LIFE_DAYS = 28

# Ridge penalty that shrinks the slope toward 0 on short histories, and its weekly damping factor.
_SLOPE_PENALTY = 2.0
_DAMPING = 0.9


def forecast_orders(
    orders: DataFrame, start: date, horizon_days: int = 14
) -> DataFrame:
    """Return daily forecast and actual orders for each site with orders before ``start``."""
    offset = col("offset")
    daily_df = stage(
        orders.filter(isnotnull("site_id"))
        .groupBy("site_id", datediff(day_of("event_time"), lit(start)).alias("offset"))
        .agg(count("*").alias("orders"))
        .filter(offset < horizon_days),
        "daily-orders",
    )
    history_df = daily_df.filter(offset < 0).groupBy(offset).sum("orders")
    campaign_forecast = _forecast_campaign_orders(
        dict(history_df.collect()), horizon_days
    )

    weight = F.sum(
        when(offset < 0, col("orders") * F.pow(2.0, offset / _SHARE_HALF_LIFE_DAYS))
    )
    actuals = (
        zeroifnull(F.sum(when(offset == day, col("orders"))))
        for day in range(horizon_days)
    )
    site_share = zeroifnull(try_divide("weight", daily_df.agg(weight).scalar()))
    return (
        daily_df.groupBy("site_id")
        .agg(weight.alias("weight"), array(*actuals).alias("actual"))
        .filter(isnotnull("weight"))
        .select(
            "site_id", "weight", posexplode("actual").alias("offset", "actual_orders")
        )
        .select(
            "site_id",
            date_add(lit(start), offset).alias("order_day"),
            "actual_orders",
            (site_share * lit(campaign_forecast)[offset]).alias("forecast_orders"),
        )
    )


def _forecast_campaign_orders(
    orders_by_offset: dict[int, int], horizon_days: int
) -> list[float]:
    """Forecast total daily orders from a damped trend of weekly totals, split by weekday."""
    num_weeks = -(min(orders_by_offset, default=-1) // 7)
    history = np.zeros(7 * num_weeks)
    history[list(orders_by_offset)] = list(orders_by_offset.values())
    history = history.reshape(num_weeks, 7)
    week_offsets = np.arange(1 - num_weeks, 1)
    totals = history.sum(axis=1)
    weights = 2.0 ** (week_offsets / _TREND_HALF_LIFE_WEEKS)

    centred_offsets = week_offsets - np.average(week_offsets, weights=weights)
    slope = (
        weights
        @ (centred_offsets * totals)
        / (weights @ centred_offsets**2 + _SLOPE_PENALTY)
    )
    level = np.average(totals, weights=weights) + slope * centred_offsets[-1]
    weekday_shares = (weights @ history + 0.5) / (weights @ totals + 3.5)
    day_offsets = np.arange(horizon_days)
    damped_steps = np.cumsum(_DAMPING ** (1 + day_offsets))[day_offsets // 7]
    return (
        (level + slope * damped_steps).clip(0) * weekday_shares[day_offsets % 7]
    ).tolist()
