"""Site attribution reports: model comparison and contested installs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    isnotnull,
    min_by,
    row_number,
)

from ordertrail.functions.numbers import sum_money
from ordertrail.operators.joins import lookup_join
from ordertrail.operators.shape import unpivot_columns
from ordertrail.tables.installs import INSTALL_ID


def attribution_comparison(
    fact_install: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Compare each site's approved revenue under three attribution models.

    ``reported`` uses the site on the order, ``last_install`` the site of the order's linked
    install, and ``first_install`` the site of the user's first install.
    Unattributed revenue is assigned to the null site, so all three models have the same total.
    """
    installs = fact_install.filter(isnotnull("install_key"))
    last_sites = installs.select("install_key", col("site_id").alias("last_install"))
    first_sites = installs.groupBy("user_id").agg(
        min_by("site_id", "install_time").alias("first_install")
    )
    revenue = (
        conversions.filter("is_approved")
        .groupBy("user_id", "install_key", col("site_id").alias("reported"))
        .agg(sum_money("event_revenue").alias("revenue"))
    )
    joined = lookup_join(
        lookup_join(revenue, last_sites, ["install_key"]), first_sites, ["user_id"]
    )
    models = {
        model: col(model) for model in ("reported", "last_install", "first_install")
    }
    attributed_revenue = unpivot_columns(joined, ["revenue"], models, "way", "site_id")
    return attributed_revenue.groupBy("site_id").agg(
        *(
            sum_money("revenue", col("way") == model).alias(f"{model}_revenue")
            for model in models
        )
    )


def contested_installs(raw_installs: DataFrame, installs: DataFrame) -> DataFrame:
    """Count installs attributed to one site after deduplication but also reported by another.

    ``rival_touched_later`` counts those that last-touch attribution would assign to the competing
    site. Each install has one last-touch winner. Claims with a null touch time rank last, and ties
    go to the attributed site, then to the lowest site id.
    """
    claims = raw_installs.groupBy(
        *INSTALL_ID, col("site_id").alias("rival_site_id")
    ).agg(F.max("attributed_touch_time").alias("touch"))
    is_competing_site = expr("rival_site_id IS DISTINCT FROM site_id")
    last_touch_window = Window.partitionBy(*INSTALL_ID).orderBy(
        desc_nulls_last("touch"), is_competing_site, "rival_site_id"
    )
    return (
        installs.join(claims, list(INSTALL_ID))
        .filter(isnotnull("rival_site_id") | ~is_competing_site)
        .withColumn("wins", row_number().over(last_touch_window) == 1)
        .filter(is_competing_site)
        .groupBy("site_id", "rival_site_id")
        .agg(
            count("*").alias("installs"), count_if("wins").alias("rival_touched_later")
        )
    )
