"""Tests for physical plan properties and skew handling that affect cluster performance."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    input_file_name,
    spark_partition_id,
)

from ordertrail import Campaign, queries
from ordertrail.feeds import BILLING, EVENTS
from ordertrail.operators.dedupe import first_per_non_null_key
from ordertrail.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salted_lookup_join,
)
from ordertrail.operators.numbering import add_row_number, sort_derived, sort_evenly
from ordertrail.operators.running import running_count, with_running_aggregates
from ordertrail.operators.temporal import join_latest_marker
from ordertrail.streaming import OrderBillingMatch
from ordertrail.tables.events import SEND_SORT_COLUMNS, with_payload
from tests.rows import make_event, frame, make_billing_line


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    arrow_table = df.withColumn("task", spark_partition_id()).toArrow()
    return max(
        count["counts"] for count in arrow_table["task"].value_counts().to_pylist()
    ) / len(arrow_table)


@pytest.fixture(autouse=True)
def like_a_cluster(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )


@pytest.fixture
def skewed(spark) -> DataFrame:
    """A DataFrame where a third of the rows share a hot key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(90_000, numPartitions=32).selectExpr("id", key_expr)


@pytest.fixture
def per_key(skewed) -> DataFrame:
    return skewed.groupBy("key").agg(F.max("id").alias("last_id"))


def test_salted_lookup_join_distributes_hot_and_null_keys(skewed, per_key):
    assert get_max_partition_share(skewed.join(per_key, "key", "left")) > 0.33
    assert get_max_partition_share(salted_lookup_join(skewed, per_key, ["key"])) < 0.15


def test_lookup_join_allows_aqe_to_split_skewed_partitions(skewed, per_key, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    assert get_max_partition_share(skewed.join(per_key, "key", "left")) > 0.33
    assert get_max_partition_share(lookup_join(skewed, per_key, ["key"])) < 0.15
    non_null_df = skewed.withColumn("key", coalesce("key", "id"))
    key_counts_df = non_null_df.groupBy("key").count()
    assert (
        get_max_partition_share(
            lookup_join(non_null_df, key_counts_df, ["key"], "inner")
        )
        < 0.15
    )


def test_sort_evenly_distributes_duplicate_rows(spark, skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    uniform_share = 1 / min(32, spark.sparkContext.defaultParallelism)
    assert (
        get_max_partition_share(sort_evenly(skewed.select("key"), [col("key")]))
        < uniform_share + 0.05
    )


def test_sort_derived_distributes_hot_keys_and_preserves_sort_order(spark, skewed):
    def add_derived_column(df: DataFrame) -> DataFrame:
        return df.withColumn("derived", expr("nullif(pmod(hash(id), 5), 0)"))

    sorted_df = sort_derived(skewed, add_derived_column, ["key", "derived"])
    assert (
        get_max_partition_share(sorted_df)
        < 1 / min(32, spark.sparkContext.defaultParallelism) + 0.05
    )
    arrow_table = (
        add_row_number(sorted_df, "n").toArrow().sort_by("n").select(["key", "derived"])
    )
    assert len(arrow_table) == 90_000
    assert arrow_table == arrow_table.sort_by(
        [("key", "ascending"), ("derived", "ascending")]
    )


def test_sort_derived_parses_payloads_only_after_shuffle(spark, sample_dir):
    raw_events_df = Campaign.from_folder(spark, sample_dir).raw_events
    post_shuffle_plan, pre_shuffle_plan = get_query_plan(
        sort_derived(raw_events_df, with_payload, SEND_SORT_COLUMNS)
    ).split("Exchange")
    assert "from_json" in post_shuffle_plan and "from_json" not in pre_shuffle_plan


def test_running_count_distributes_hot_key(skewed):
    counts_df = with_running_aggregates(
        skewed, ["key"], "id", expr("id DIV 1000"), n=running_count()
    )
    assert get_max_partition_share(counts_df) < 0.15


def test_deduplication_keeps_identical_null_key_rows_distributed(skewed):
    duplicates_df = skewed.selectExpr("key", "string(key) AS text")
    assert (
        get_max_partition_share(
            first_per_non_null_key(duplicates_df, "key", ["text"], "by")
        )
        < 0.15
    )


def test_as_of_join_distributes_hot_and_null_keys(skewed):
    probe_df = skewed.selectExpr(
        "key", "timestamp_seconds(id * 10)::timestamp_ntz AS at"
    )
    markers_df = probe_df.filter("second(at) = 0").withColumn("mark", col("at"))
    assert (
        get_max_partition_share(join_latest_marker(probe_df, markers_df, "key")) < 0.15
    )


def test_streaming_join_distributes_key_that_becomes_hot_in_later_batch(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    job = OrderBillingMatch(spark, str(tmp_path))
    for batch_id, num_rows in enumerate([1, 1999]):
        events_df = frame(spark, EVENTS, [make_event()] * num_rows)
        billing_lines = [make_billing_line()] * num_rows
        job.merge(job.rows(events_df, frame(spark, BILLING, billing_lines)), batch_id)
    rows_per_file = dict(
        job.read().groupBy(input_file_name()).count().collect()
    ).values()
    assert sum(rows_per_file) == 4_000_000 and max(rows_per_file) < 4_000_000 / 4


def test_broadcast_if_small_respects_row_limit(spark, skewed):
    lookup_df = spark.range(50).toDF("key")
    assert "Broadcast" in get_query_plan(
        skewed.join(broadcast_if_small(lookup_df, 50), "key")
    )
    assert "Broadcast" not in get_query_plan(
        skewed.join(broadcast_if_small(lookup_df, 49), "key")
    )
