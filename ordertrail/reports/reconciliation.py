"""Reconciliation of app orders against CRM billing lines: discrepancies and candidate matches."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from ordertrail.functions.numbers import MONEY_TOTAL, sum_money, safe_divide
from ordertrail.functions.text import trim_upper
from ordertrail.functions.times import day_of, month_label
from ordertrail.operators.joins import (
    PAIRS_PER_SALT,
    broadcast_if_small,
    lookup_join,
    salted_inner_join,
)
from ordertrail.operators.quantiles import exact_percentiles
from ordertrail.operators.shape import union_by_name
from ordertrail.sources.scratch import stage
from ordertrail.tables.events import ORDER_KEY

# Inclusive upper bound of each age band, in days.
AGE_BANDS = {"0-7": 7, "8-30": 30, "31-90": 90}
OLDEST_BAND = "91+"


def revenue_reconciliation(orders: DataFrame, billing: DataFrame) -> DataFrame:
    """Compare app and CRM amounts for every order ID present in either source."""

    def select_source_columns(
        source: str, df: DataFrame, order_id_col: str, *extra_exprs: str
    ) -> DataFrame:
        return df.selectExpr(
            f"{order_id_col} AS order_id",
            f"event_revenue AS {source}_revenue",
            f"event_revenue_currency AS {source}_currency",
            *extra_exprs,
            f"true AS in_{source}",
        )

    app = select_source_columns(
        "app", orders.filter(isnotnull("af_order_id")), ORDER_KEY
    )
    crm = select_source_columns(
        "crm", billing.filter(isnotnull("order_id")), "order_id", "status AS crm_status"
    )
    same_currency = col("app_currency") == col("crm_currency")
    difference = col("app_revenue") - col("crm_revenue")
    outcome = (
        when(isnull("in_crm"), "app_only")
        .when(isnull("in_app"), "crm_only")
        .when(same_currency.isNull() | difference.isNull(), "incomplete")
        .when(~same_currency, "currency_differs")
        .when(difference != 0, "amount_differs")
        .otherwise("equal")
    )
    same_currency_difference = when(same_currency, difference).cast(MONEY_TOTAL)
    joined = app.join(crm, "order_id", "full")
    return joined.withColumns(
        {"outcome": outcome, "difference": same_currency_difference}
    ).drop("in_app", "in_crm")


def unbilled_order_aging(
    orders: DataFrame, billing: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate valid orders that have no CRM billing line by site and age band."""
    billed_ids = billing.select("order_id").distinct().toDF(ORDER_KEY)
    unbilled = orders.filter("is_valid").join(billed_ids, ORDER_KEY, "left_anti")
    age_days = datediff(lit(as_of), day_of("event_time"))
    bands = (when(age_days <= max_age, band) for band, max_age in AGE_BANDS.items())
    return unbilled.groupBy(
        "site_id", coalesce(*bands, lit(OLDEST_BAND)).alias("age_band")
    ).agg(
        count("*").alias("orders"),
        sum_money("event_revenue").alias("revenue"),
        F.min("event_time").alias("oldest_time"),
    )


def status_transitions(status_history: DataFrame) -> DataFrame:
    """Return the count of each CRM status transition and the average days in the prior status.

    ``status_history`` is the billing status history, with at most one row per order and load.
    """
    next_status = lead("status").over(
        Window.partitionBy("order_id").orderBy("valid_from")
    )
    days_in_status = datediff(day_of("valid_to"), day_of("valid_from"))
    return (
        status_history.withColumn("to_status", next_status)
        .filter("NOT is_current")
        .groupBy(col("status").alias("from_status"), "to_status")
        .agg(count("*").alias("changes"), avg(days_in_status).alias("average_days"))
    )


def exchange_rate_outliers(
    orders: DataFrame, billing: DataFrame, tolerance: float
) -> DataFrame:
    """Return orders whose implied euro exchange rate deviates from the CRM median.

    These orders have a wrong currency code or amount, which the validation rules miss as long as
    the code matches the market's. Rates are compared by currency and month. The ``reason`` is
    ``zero_amount`` if exactly one amount is 0, ``no_crm_rate`` if the CRM has no rate for that
    currency and month, and otherwise ``rate_differs``. Orders missing a timestamp, a currency or
    either amount are skipped.
    """

    def with_implied_rate(df: DataFrame, time_col: str) -> DataFrame:
        rate_key = struct(
            trim_upper("event_revenue_currency").alias("currency"),
            month_label(time_col).alias("month"),
        )
        return df.dropna(subset=["event_revenue_currency", time_col]).withColumns(
            {
                "quoted": rate_key,
                "implied_rate": safe_divide("event_revenue", "event_revenue_eur"),
            }
        )

    crm_rates = with_implied_rate(billing, "order_date")
    median_rates = exact_percentiles(
        crm_rates, "quoted", "implied_rate", {"usual_rate": 50}
    )
    reason = (
        when(expr("(event_revenue = 0) <> (event_revenue_eur = 0)"), "zero_amount")
        .when(
            expr("implied_rate IS NOT NULL AND ifnull(usual_rate, 0) = 0"),
            "no_crm_rate",
        )
        .when(
            F.abs(safe_divide("implied_rate", "usual_rate") - 1) > tolerance,
            "rate_differs",
        )
    )
    return (
        with_implied_rate(orders, "event_time")
        .join(broadcast_if_small(stage(median_rates, "usual-rates")), "quoted", "left")
        .withColumn("reason", reason)
        .filter(isnotnull("reason"))
        .select(
            "af_order_id",
            "event_time",
            "is_valid",
            "quoted.currency",
            "event_revenue",
            "event_revenue_eur",
            "implied_rate",
            "usual_rate",
            "reason",
        )
    )


def _find_unmatched_records(orders: DataFrame, billing: DataFrame) -> DataFrame:
    """Return orders and billing lines with no order ID match. Only orders have an ``event_id``."""
    app = orders.selectExpr(
        ORDER_KEY,
        "event_id",
        "struct(af_order_id AS id, user_id, event_revenue AS amount, date(event_time) AS day) app",
    )
    crm = billing.filter(isnotnull("order_id")).selectExpr(
        f"order_id AS {ORDER_KEY}",
        "struct(order_id AS id, user_id, demand_value_lcy AS amount, order_date AS day) crm",
    )
    return (
        app.join(crm, ORDER_KEY, "full")
        .filter("app IS NULL OR crm IS NULL")
        .select("event_id", coalesce("app", "crm").alias("item"))
        .select("event_id", "item.*")
        .dropna(subset=["user_id", "amount", "day"])
    )


def recover_unmatched_orders(
    orders: DataFrame,
    billing: DataFrame,
    max_day_gap: int = 1,
    pairs_per_task: int = PAIRS_PER_SALT,
) -> DataFrame:
    """Pair unmatched orders and billing lines by user and amount, within ``max_day_gap`` days.

    Each billing line is exploded into one row per candidate day, turning the range join into an
    equi-join. Candidates are counted before the join to flag one-to-one matches as ``is_unique``.
    """
    unmatched = stage(_find_unmatched_records(orders, billing), "open-items")
    join_keys = ["user_id", "amount", "day"]
    unmatched_orders = unmatched.filter(isnotnull("event_id")).withColumnRenamed(
        "id", "af_order_id"
    )
    exploded_lines = (
        unmatched.filter(isnull("event_id"))
        .select(col("id").alias("order_id"), *join_keys)
        .withColumn("day_gap", explode(sequence(lit(-max_day_gap), lit(max_day_gap))))
        .withColumn("day", date_sub("day", "day_gap"))
    )
    key_counts = (
        union_by_name([unmatched_orders, exploded_lines])
        .groupBy(*join_keys)
        .agg(count("event_id").alias("orders"), count("order_id").alias("lines"))
        .filter("orders > 0 AND lines > 0")
    )
    candidate_order_count = F.sum("orders").over(Window.partitionBy("order_id"))
    candidate_lines = stage(
        lookup_join(exploded_lines, key_counts, join_keys, "inner").withColumn(
            "suitors", candidate_order_count
        ),
        "offers",
    )
    return salted_inner_join(
        unmatched_orders, candidate_lines, join_keys, pairs_per_task
    ).select(
        "event_id",
        "order_id",
        "af_order_id",
        "user_id",
        "amount",
        "day_gap",
        ((col("lines") == 1) & (col("suitors") == 1)).alias("is_unique"),
    )
