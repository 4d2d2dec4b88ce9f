"""CRM billing transformations: the silver table, status history and the join to app orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lag, lead, row_number, struct

from ordertrail.feeds import BILLING
from ordertrail.functions.rules import conversion_category, holds
from ordertrail.functions.text import trim_upper
from ordertrail.functions.times import day_of
from ordertrail.operators.dedupe import ascending, first_per_key, top_per_key
from ordertrail.policy import CampaignPolicy
from ordertrail.tables.events import ORDER_KEY


def normalize_billing_lines(lines: DataFrame) -> DataFrame:
    """Convert date columns and normalize the delivery country, leaving the status unchanged."""
    return lines.withColumns(
        {
            "month": day_of("month"),
            "order_date": day_of("order_date"),
            "ctry_delivery": trim_upper("ctry_delivery"),
        }
    ).withColumnRenamed("month", "reference_month")


def clean_billing(raw_billing: DataFrame) -> DataFrame:
    """Deduplicate billing lines by order id and normalize them.

    The raw line that sorts first is kept, so Approved takes precedence over Cancelled.
    """
    lines = raw_billing.select(*BILLING.columns)
    return normalize_billing_lines(first_per_key(lines, ["order_id"], BILLING.columns))


def get_latest_billing(raw_billing: DataFrame) -> DataFrame:
    """Return each order's latest line with its ``loaded_at``, breaking ties by raw sort order."""
    lines = raw_billing.filter(isnotnull("order_id")).select(
        *BILLING.columns, "loaded_at"
    )
    sort_order = [desc("loaded_at"), *ascending(BILLING.columns)]
    return normalize_billing_lines(
        top_per_key(lines, ["order_id"], sort_order, 1, "_rank").drop("_rank")
    )


def billing_flags(is_billed: Column, policy: CampaignPolicy) -> dict[str, Column]:
    """Build billing flag and category expressions for rows with ``is_valid`` and ``crm_status``.

    An order is billed if it exists in the CRM with any status, and approved if valid and paid.
    """
    return {
        "is_billed": is_billed,
        "is_approved": holds("is_valid", col("crm_status") == policy.approved_status),
        "conversion_category": conversion_category(col("is_valid"), is_billed),
    }


def with_billing(
    orders: DataFrame, billing: DataFrame, policy: CampaignPolicy
) -> DataFrame:
    """Left join orders to cleaned billing lines, adding ``crm_`` columns and billing flags.

    Both sides have one row per order id, so the join cannot be skewed. If the inputs come directly
    from deduplication, the join reuses their partitioning.
    """
    lines = billing.toDF(*(f"crm_{name}" for name in billing.columns))
    joined_df = orders.join(lines, col(ORDER_KEY) == col("crm_order_id"), "left")
    return joined_df.withColumns(billing_flags(isnotnull("crm_order_id"), policy))


def build_status_history(raw_billing: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's status.

    Lines are first aggregated to one status per order and load, so duplicates do not increase
    the size of the window partitions.
    """
    load_statuses = (
        raw_billing.filter(isnotnull("order_id"))
        .groupBy("order_id", col("loaded_at").alias("valid_from"))
        .agg(F.min("status").alias("status"))
    )
    window = Window.partitionBy("order_id").orderBy("valid_from")
    # Wrap in a struct to distinguish a null status from the null that lag gives the first row.
    status_struct = struct("status")
    flagged_df = load_statuses.withColumn(
        "_same", lag(status_struct).over(window).eqNullSafe(status_struct)
    )
    valid_to = lead("valid_from").over(window)
    return flagged_df.filter("NOT _same").select(
        "order_id",
        row_number().over(window).alias("version"),
        "status",
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
