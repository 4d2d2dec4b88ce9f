"""Publisher payout and acquisition payback reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
    zeroifnull,
)

from ordertrail.functions.numbers import (
    MONEY_TOTAL,
    sum_money,
    safe_divide,
    sum_or_zero,
)
from ordertrail.functions.times import day_of
from ordertrail.operators.shape import union_by_name
from ordertrail.operators.temporal import join_latest_marker
from ordertrail.policy import CampaignPolicy
from ordertrail.sources.scratch import stage
from ordertrail.tables.facts import install_time_from_key

INSTALL = "install"
CREDIT = "credit"
REVERSAL = "reversal"

_LEDGER_ID_COLUMNS = ["site_id", "user_id", "install_key"]


def payout_ledger(
    fact_install: DataFrame,
    orders: DataFrame,
    status_history: DataFrame,
    prices: DataFrame,
    policy: CampaignPolicy,
) -> DataFrame:
    """Return one row per ledger entry, with its ``kind``, install or order, price and ``amount``.

    An install that passes the attribution date rule accrues its site's fee. A valid order credits
    commission to its own site each time it enters the approved billing status in ``status_history``
    and reverses it each time it leaves. Prices are looked up as of the install or order time; if
    none applies, the amount is 0. Records without a site are excluded.
    """
    installs = fact_install.filter(
        "install_key IS NOT NULL AND attribution_date_ok"
    ).selectExpr(
        *_LEDGER_ID_COLUMNS,
        f"'{INSTALL}' AS kind",
        "install_time AS booked_at",
        "install_time AS at",
    )
    approvals = status_history.filter(
        col("status") == policy.approved_status
    ).selectExpr(
        "order_id AS af_order_id",
        f"stack(2, '{CREDIT}', valid_from, '{REVERSAL}', valid_to) AS (kind, booked_at)",
    )
    commissions = (
        orders.filter("is_valid")
        .selectExpr(
            *_LEDGER_ID_COLUMNS, "af_order_id", "event_revenue", "event_time AS at"
        )
        .join(approvals.filter(isnotnull("booked_at")), "af_order_id")
    )
    entries = stage(
        union_by_name([installs, commissions]).filter(isnotnull("site_id")), "bookings"
    )
    price_versions = prices.selectExpr(
        "site_id",
        "valid_from AS at",
        "struct(valid_from, price_id, install_fee, commission_pct) AS mark",
    )
    commission_cents = bround(col("event_revenue") * col("latest_mark.commission_pct"))
    amount = when(_is_kind(INSTALL), col("latest_mark.install_fee")).otherwise(
        commission_cents / 100
    )
    return join_latest_marker(entries, price_versions, "site_id").select(
        *_LEDGER_ID_COLUMNS,
        "af_order_id",
        "kind",
        "booked_at",
        "latest_mark.price_id",
        zeroifnull(amount).cast(MONEY_TOTAL).alias("amount"),
    )


def payout_statement(ledger: DataFrame) -> DataFrame:
    """Aggregate ledger entries by site and month. Reversals can make a ``payout`` negative."""
    statement = ledger.groupBy(
        "site_id", _month_of("booked_at").alias("payout_month")
    ).agg(
        count_if(_is_kind(INSTALL)).alias("installs"),
        sum_money("amount", _is_kind(INSTALL)).alias("install_fees"),
        count_if(_is_kind(CREDIT)).alias("credited_orders"),
        sum_money("amount", _is_kind(CREDIT)).alias("commission"),
        count_if(_is_kind(REVERSAL)).alias("reversed_orders"),
        sum_money("amount", _is_kind(REVERSAL)).alias("clawback"),
        count_if(isnull("price_id")).alias("unpriced_bookings"),
    )
    payout = expr("install_fees + commission - clawback")
    return statement.withColumn("payout", payout.cast(MONEY_TOTAL))


def acquisition_payback(
    fact_install: DataFrame, approved_orders: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute spend and return on spend for each site's monthly install cohorts.

    An order is attributed to its install's cohort, regardless of which site earned the commission.
    ``payback_days`` is the minimum age at which cumulative revenue net of commission covers the
    install fees. Rows are pre-aggregated, so each window partition has one row per day of age.
    """
    fees = ledger.filter(_is_kind(INSTALL)).selectExpr(
        "install_key", "amount AS install_fees"
    )
    net_commission = F.sum(
        when(_is_kind(CREDIT), col("amount")).otherwise(-col("amount"))
    )
    commissions = (
        ledger.filter(~_is_kind(INSTALL))
        .groupBy("af_order_id")
        .agg(net_commission.alias("commission"))
    )

    cohort_keys = ["site_id", "cohort_month"]
    cohort_installs = fact_install.dropna(subset=["install_key", "site_id"]).select(
        "install_key", "site_id", _month_of("install_time").alias("cohort_month")
    )
    age_days = greatest(
        datediff(day_of("event_time"), day_of(install_time_from_key())), lit(0)
    )
    install_revenue = (
        approved_orders.join(commissions, "af_order_id", "left")
        .groupBy("install_key", age_days.alias("age"))
        .agg(
            count("*").alias("orders"),
            F.sum("event_revenue").alias("revenue"),
            F.sum("commission").alias("commission"),
        )
    )
    install_costs = cohort_installs.join(fees, "install_key", "left").selectExpr(
        "*", "0 AS age", "1 AS installs"
    )
    aggregates = [
        *(sum_or_zero(name).alias(name) for name in ("installs", "orders")),
        *(
            sum_money(name).alias(name)
            for name in ("revenue", "install_fees", "commission")
        ),
    ]
    entries = union_by_name(
        [install_costs, install_revenue.join(cohort_installs, "install_key")]
    )
    totals_by_age = entries.groupBy(*cohort_keys, "age").agg(*aggregates)
    running_balance = F.sum(expr("revenue - commission - install_fees")).over(
        Window.partitionBy(*cohort_keys).orderBy("age")
    )
    cohorts = (
        totals_by_age.withColumn("is_paid_back", running_balance >= 0)
        .groupBy(*cohort_keys)
        .agg(
            *aggregates,
            F.min(when(col("is_paid_back"), col("age"))).alias("payback_days"),
        )
        .withColumn("spend", expr("install_fees + commission").cast(MONEY_TOTAL))
    )
    return cohorts.select(
        *cohorts.drop("payback_days").columns,
        safe_divide("spend", "installs").alias("cost_per_install"),
        safe_divide("revenue", "spend").alias("return_on_spend"),
        "payback_days",
    )


def _is_kind(kind: str) -> Column:
    return col("kind") == kind


def _month_of(time_col: str) -> Column:
    return trunc(day_of(time_col), "month")
