"""Buyer-level reports: customer value and suspicious order velocity."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, floor

from ordertrail.functions.numbers import MONEY_TOTAL, sum_money, safe_divide
from ordertrail.operators.joins import lookup_join
from ordertrail.operators.numbering import SORT_RANGE, add_row_number, sort_evenly
from ordertrail.operators.running import running_sum, with_running_aggregates
from ordertrail.operators.temporal import compute_activity_spans, compute_rolling_totals


def filter_approved_purchases(conversions: DataFrame) -> DataFrame:
    """Return approved orders with a non-null ``user_id``."""
    return conversions.filter("is_approved AND user_id IS NOT NULL")


def buyer_value_summary(conversions: DataFrame) -> DataFrame:
    """Rank buyers by approved revenue, with their order timing and cumulative revenue share."""
    aggregates = {"approved_orders": count("*"), "revenue": sum_money("event_revenue")}
    buyers = compute_activity_spans(
        filter_approved_purchases(conversions), "user_id", "event_time", aggregates
    )
    sorted_buyers = sort_evenly(buyers, [desc("revenue"), asc("user_id")])
    ranked = add_row_number(sorted_buyers, "revenue_rank")
    running_totals = with_running_aggregates(
        ranked, [], "revenue_rank", col(SORT_RANGE), so_far=running_sum(col("revenue"))
    )
    total_revenue = ranked.agg(F.sum("revenue")).scalar()
    return running_totals.select(
        "user_id",
        "approved_orders",
        col("revenue").cast(MONEY_TOTAL),
        "first_time",
        "last_time",
        floor("longest_pause").cast("long").alias("longest_pause_seconds"),
        "revenue_rank",
        safe_divide("so_far", total_revenue).alias("cumulative_share"),
    )


def order_bursts(
    orders: DataFrame,
    window_duration: timedelta = timedelta(minutes=10),
    min_orders: int = 4,
) -> DataFrame:
    """Return orders whose device has at least ``min_orders`` in the trailing ``window_duration``."""
    aggregates = {
        "window_orders": count("*"),
        "window_eur": sum_money("event_revenue_eur"),
    }
    rolling_totals = compute_rolling_totals(
        orders, "user_id", "event_time", window_duration, aggregates
    )
    bursts = rolling_totals.filter(col("window_orders") >= min_orders)
    return lookup_join(orders, bursts, ["user_id", "event_time"], "inner").select(
        "event_id",
        "af_order_id",
        "user_id",
        "event_time",
        "window_orders",
        col("window_eur").cast(MONEY_TOTAL),
    )
