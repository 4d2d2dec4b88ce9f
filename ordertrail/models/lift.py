"""Conversion lift per site, adjusted for device mix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from ordertrail.sources.scratch import ScratchFolder

_PASSES_PER_STAGE = 5


def adjusted_site_lift(
    installs: DataFrame,
    segment_cols: Sequence[str] = ("platform", "device_model"),
    num_iterations: int = 20,
    prior: float = 5.0,
) -> DataFrame:
    """Fit conversion rate as segment rate times site lift, using alternating updates.

    ``installs`` must have a ``converted`` flag. It is first aggregated by site and segment, so a
    window partition holds at most one row per site or per segment, regardless of install volume.
    ``prior`` is added to each site's observed and expected conversions to shrink the lift of
    small sites toward 1.
    """
    scratch = ScratchFolder(installs.sparkSession, "lift")
    by_site = Window.partitionBy("site_id")
    by_segment = Window.partitionBy(*segment_cols)
    num_installs = col("installs")
    num_converted = F.sum("converted")
    rate = num_converted.over(by_segment) / F.sum(num_installs * col("lift")).over(
        by_segment
    )
    lift = (num_converted.over(by_site) + prior) / (
        F.sum(num_installs * col("rate")).over(by_site) + prior
    )

    site_segments_df = (
        installs.filter(isnotnull("site_id"))
        .groupBy("site_id", *segment_cols)
        .agg(count("*").alias("installs"), count_if("converted").alias("converted"))
        .withColumn("lift", lit(1.0))
    )
    for iteration in range(num_iterations):
        if iteration % _PASSES_PER_STAGE == 0:
            site_segments_df = scratch.stage(site_segments_df)
        site_segments_df = site_segments_df.withColumn("rate", rate).withColumn(
            "lift", lift
        )
    return site_segments_df.groupBy("site_id").agg(
        F.sum(num_installs).alias("installs"),
        num_converted.alias("converted_installs"),
        F.max("lift").alias("lift"),
    )
