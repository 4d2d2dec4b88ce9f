"""Tests that sketches and samples match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from ordertrail.queries import quality, reports
from ordertrail.queries.plain_sql import statement
from ordertrail.quality.sketches import distinct_estimate, find_heavy_hitters
from tests.comparison import connect, records, to_tuples


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def test_approx_key_profile_is_within_tolerance(spark, data_dir):
    approx_rows = sorted(
        to_tuples(quality.approx_key_profile(spark, data_dir).toArrow())
    )
    exact_rows = sorted(run_exact_query(data_dir, statement("key_profile")))
    for (*actual, estimate), (*expected, exact) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert actual == expected
        assert estimate == pytest.approx(exact, rel=0.03)


def test_high_cardinality_distinct_estimate_is_within_tolerance(spark):
    df = spark.range(600_000).selectExpr("string(id % 200000) AS value")
    assert df.agg(distinct_estimate("value")).first()[0] == pytest.approx(
        200_000, rel=0.03
    )


def test_site_reach_deduplicates_users_across_days(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        """
        SELECT site_id, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([strftime(event_time, '%Y-%m'), 'all']) AS period FROM raw_events)
        WHERE site_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
        """,
    )
    approx_rows = sorted(
        to_tuples(quality.approx_site_reach(spark, data_dir).toArrow())
    )
    for (*actual, estimate), (*expected, exact) in zip(
        approx_rows, sorted(exact_rows), strict=True
    ):
        assert actual == expected
        assert estimate == pytest.approx(exact, rel=0.03)


def test_quantile_rank_error_is_within_half_a_percentile(spark, data_dir):
    groups = run_exact_query(
        data_dir,
        f"""
        SELECT country_code, measure, list(value ORDER BY value)
        FROM (SELECT country_code, clock_offset_min, event_revenue_eur::DOUBLE AS event_revenue_eur
              FROM ({statement("apply_rules")}))
        UNPIVOT (value FOR measure IN (clock_offset_min, event_revenue_eur)) GROUP BY ALL
        """,
    )
    values_by_group = {
        (country, measure): values for country, measure, values in groups
    }
    rows = records(quality.approx_event_quantiles(spark, data_dir))
    assert len(rows) == 5 * len(groups)
    for row in rows:
        values, quantile = (
            values_by_group[row["country_code"], row["measure"]],
            row["percentile"] / 100,
        )
        assert row["value_count"] == len(values) and row["estimate"] in values
        assert (
            bisect_left(values, row["estimate"]) <= (quantile + 0.005) * len(values) + 1
        )
        assert (
            bisect_right(values, row["estimate"])
            >= (quantile - 0.005) * len(values) - 1
        )


def test_finds_borderline_heavy_hitter_in_long_tail(spark):
    key_expr = "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1000 = 1 THEN 'light' ELSE string(id) END"
    df = spark.range(100_000, numPartitions=7).selectExpr(f"{key_expr} AS key")
    assert to_tuples(find_heavy_hitters(df, ["key"]).toArrow()) == [
        ("key", "heavy", 200, 100_000)
    ]


def test_preview_returns_subset_of_source_rows(spark, data_dir):
    local_time_expr = (
        "if(json_valid(event_value), event_value, NULL) ->> '/time::local'"
    )
    sql = f"SELECT unnest(raw), af_order_id, {local_time_expr} FROM ({statement('event_payloads')})"
    all_rows = run_exact_query(data_dir, sql)
    preview_rows = to_tuples(quality.preview_events(spark, data_dir).toArrow())
    assert len(preview_rows) == min(5, len(all_rows))
    assert Counter(preview_rows) <= Counter(all_rows)
