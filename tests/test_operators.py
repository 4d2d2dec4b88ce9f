"""Tests comparing generic operators with brute-force results on multi-partition data."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from ordertrail.operators import temporal
from ordertrail.operators.components import connected_components
from ordertrail.operators.dedupe import ascending, first_per_non_null_key
from ordertrail.operators.joins import (
    lookup_join,
    salted_inner_join,
    salted_lookup_join,
    salted_left_join,
)
from ordertrail.operators.numbering import add_row_number, sort_evenly
from ordertrail.operators.quantiles import exact_percentiles
from ordertrail.operators.running import (
    max_so_far,
    min_from_here,
    running_sum,
    with_running_aggregates,
)
from ordertrail.operators.sampling import stratified_sample
from tests.comparison import assert_same_rows, collect_column, records
from tests.rows import from_arrow

MINUTE = timedelta(minutes=1)


@pytest.fixture(autouse=True)
def many_partitions(settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="module")
def points() -> list[dict]:
    """Rows on a five-minute grid around the epoch, covering exact window boundaries and negative time buckets."""
    rng = Random(5)

    def make_random_timestamp():
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        return datetime(1970, 1, 1) + 5 * MINUTE * rng.randint(-200, 200) + jitter

    rows = [
        {
            "key": rng.choice(["hot", "hot", "hot", "a", "b", "", None]),
            "time": make_random_timestamp() if rng.random() < 0.97 else None,
            "mark": rng.random() < 0.1,
            "value": rng.randint(-20, 300),
        }
        for _ in range(500)
    ]
    unique_key_row = {
        "key": "lone",
        "time": make_random_timestamp(),
        "mark": False,
        "value": 1,
    }
    return [*rows, *rows[:40], unique_key_row, *[unique_key_row | {"key": "twins"}] * 2]


@pytest.fixture
def table(spark, points):
    return from_arrow(spark, pa.Table.from_pylist(points))


def get_sorted_points(points: list[dict], key) -> list[dict]:
    key_points = [
        row for row in points if key is not None and row["key"] == key and row["time"]
    ]
    return sorted(key_points, key=lambda row: row["time"])


def test_first_per_non_null_key_preserves_null_key_rows(table, points):
    deduplicated_df = first_per_non_null_key(
        table.select("key", "value"), "key", ["value"], "by"
    ).drop("by")
    keys = {row["key"] for row in points} - {None}
    expected = [
        (key, min(row["value"] for row in points if row["key"] == key)) for key in keys
    ]
    expected += [(None, row["value"]) for row in points if row["key"] is None]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(expected)


def test_row_numbers_are_consecutive_and_follow_sort_order(table, points):
    numbered_rows = records(
        add_row_number(sort_evenly(table, ascending(["value"])), "n").orderBy("n")
    )
    assert [row["n"] for row in numbered_rows] == list(range(1, len(points) + 1))
    assert [row["value"] for row in numbered_rows] == sorted(
        row["value"] for row in points
    )


@pytest.mark.parametrize("slice_width", [1, 25, 1000])
def test_running_aggregates_are_independent_of_slice_width(table, slice_width):
    value = col("value")
    odd_value = when(col("value") % 2 != 0, col("value"))
    rows = records(
        with_running_aggregates(
            table.select("key", "value").distinct(),
            ["key"],
            "value",
            floor(value / slice_width),
            total=running_sum(value),
            odd_before=max_so_far(odd_value, inclusive=False),
            odd_next=min_from_here(odd_value),
        )
    )
    for row in rows:
        values, current = [
            other["value"] for other in rows if other["key"] == row["key"]
        ], row["value"]
        assert row["total"] == sum(v for v in values if v <= current)
        assert row["odd_before"] == max(
            (v for v in values if v % 2 and v < current), default=None
        )
        assert row["odd_next"] == min(
            (v for v in values if v % 2 and v >= current), default=None
        )


def test_exact_percentiles(table, points):
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    rows = records(exact_percentiles(table, "key", "value", percentiles))
    assert {row["key"] for row in rows} == {point["key"] for point in points}
    for row in rows:
        values = sorted(
            point["value"] for point in points if point["key"] == row["key"]
        )
        for name, percentile in percentiles.items():
            assert row[name] == values[(len(values) * percentile + 99) // 100 - 1]


def test_find_nearest_markers(table, points):
    marker_kwargs = {"before": {"previous": "mark"}, "after": {"next": "mark"}}
    rows = records(
        temporal.find_nearest_markers(
            table.drop("value"), "key", "time", **marker_kwargs
        )
    )
    assert len(rows) == len(
        {(p["key"], p["time"]) for p in points if None not in p.values()}
    )
    for row in rows:
        marker_times = [
            point["time"]
            for point in get_sorted_points(points, row["key"])
            if point["mark"]
        ]
        assert row["previous"] == max(
            (t for t in marker_times if t <= row["time"]), default=None
        )
        assert row["next"] == min(
            (t for t in marker_times if t >= row["time"]), default=None
        )


@pytest.mark.parametrize("busy_from", [150, 10_000])
def test_join_latest_marker_with_and_without_hot_key(table, points, busy_from):
    markers_df = table.filter("mark").selectExpr("key", "time AS at", "time AS mark")
    probe_df = table.selectExpr("key", "time AS at")
    rows = records(
        temporal.join_latest_marker(probe_df, markers_df, "key", busy_from=busy_from)
    )
    assert len(rows) == len(points)
    for row in rows:
        key_points = [] if row["key"] is None else get_sorted_points(points, row["key"])
        marker_times = [point["time"] for point in key_points if point["mark"]]
        prior_times = [time for time in marker_times if row["at"] and time <= row["at"]]
        assert row["latest_mark"] == max(prior_times, default=None)
        assert row["first_mark"] == min(marker_times, default=None)


def test_salted_inner_join_matches_builtin_join(table):
    left_df = table.filter("key <> 'a' OR mark").select("key", "time")
    right_df = table.select("key", "value")
    assert_same_rows(
        salted_inner_join(left_df, right_df, ["key"], pairs_per_lane=100),
        left_df.join(right_df, "key"),
    )


def test_with_followed_flag(table, points):
    horizon = 45 * MINUTE
    flagged_df = temporal.with_followed_flag(
        table, table.filter("mark"), "key", ("time", "time"), horizon, "followed"
    )
    rows = records(flagged_df)
    assert len(rows) == len(points)
    for row in rows:
        marker_times = [
            point["time"]
            for point in get_sorted_points(points, row["key"])
            if point["mark"]
        ]
        start = row["time"]
        assert row["followed"] == any(
            start and start <= t < start + horizon for t in marker_times
        )


@pytest.mark.parametrize("span", [10 * MINUTE, 150 * MINUTE])
def test_compute_rolling_totals(table, points, span):
    rows = records(
        temporal.compute_rolling_totals(
            table, "key", "time", span, {"total": F.sum("value")}
        )
    )
    assert len(rows) == len(
        {(p["key"], p["time"]) for p in points if None not in p.values()}
    )
    for row in rows:
        key_points, end = get_sorted_points(points, row["key"]), row["time"]
        assert row["total"] == sum(
            p["value"] for p in key_points if end - span <= p["time"] <= end
        )


def test_compute_activity_spans(table, points):
    rows = records(
        temporal.compute_activity_spans(
            table.dropna(), "key", "time", {"rows": count("*")}
        )
    )
    assert {row["key"] for row in rows} == {point["key"] for point in points} - {None}
    for row in rows:
        times = [point["time"] for point in get_sorted_points(points, row["key"])]
        max_gap_seconds = max(
            ((b - a).total_seconds() for a, b in pairwise(times)), default=None
        )
        assert row["rows"] == len(times)
        assert (row["first_time"], row["last_time"]) == (times[0], times[-1])
        assert (row["longest_pause"] and float(row["longest_pause"])) == max_gap_seconds


def test_merge_sessions_gives_same_result_for_events_and_partial_sessions(
    table, points
):
    gap = 30 * MINUTE
    expected = []
    for key in {point["key"] for point in points}:
        sessions = []
        for point in get_sorted_points(points, key):
            if not sessions or point["time"] - sessions[-1][-1] > gap:
                sessions.append([])
            sessions[-1].append(point["time"])
        expected += [(key, times[0], times[-1], len(times)) for times in sessions]

    def sessionize(df):
        return temporal.merge_sessions(df, "key", gap, ["events"])

    events_df = table.dropna().selectExpr(
        "*", "time session_start", "time session_end", "1 events"
    )
    partial_sessions_df = sessionize(events_df.filter("value < 100")).union(
        sessionize(events_df.filter("value >= 100"))
    )
    for input_df in (events_df, partial_sessions_df):
        assert sorted(
            tuple(row.values()) for row in records(sessionize(input_df))
        ) == sorted(expected)


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = Random(2).sample(range(200), 200)
    star_edges = [(1050, node) for node in range(1000, 1100)]
    cycle_edges = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = spark.createDataFrame(
        [*pairwise(path_nodes), *star_edges, *cycle_edges, (7, None)], "a int, b int"
    )
    roots = connected_components(edges_df, "a", "b").collect()
    components = (range(200), range(1000, 1100), range(2000, 2003))
    assert sorted(map(tuple, roots)) == [
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_joins_match_builtin_join(table, how):
    totals_df = (
        table.filter("key IS DISTINCT FROM 'a'")
        .groupBy("key")
        .agg(F.sum("value").alias("sum"))
    )
    expected_df = table.join(totals_df, "key", how)
    assert_same_rows(lookup_join(table, totals_df, ["key"], how), expected_df)
    assert_same_rows(
        salted_lookup_join(table, totals_df, ["key"], how, rows_per_lane=20),
        expected_df,
    )


def test_stratified_sample_is_exact_deterministic_and_unbiased(spark):
    population_df = spark.range(5030).selectExpr(
        "id", "if(id < 30, 'small', 'large') AS stratum"
    )

    def draw_sample(df, seed):
        return stratified_sample(df, "stratum", "id", 100, seed)

    sample = records(draw_sample(population_df, 1))
    assert Counter(row["stratum"] for row in sample) == {"small": 30, "large": 100}
    assert sum(row["weight"] for row in sample) == 5030
    assert (
        0.35 < sum(row["id"] for row in sample if row["id"] >= 30) / 100 / 5030 < 0.65
    )
    sampled_ids = {row["id"] for row in sample}
    assert (
        set(collect_column(draw_sample(population_df.repartition(3), 1), "id"))
        == sampled_ids
    )
    assert set(collect_column(draw_sample(population_df, 2), "id")) != sampled_ids


def test_salted_left_join_matches_builtin_join(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # The hot key appears in only two input partitions, so most of its salt buckets are empty.
    key_expr = "CASE WHEN id < 200 THEN 0 WHEN id % 2 = 0 THEN id % 20 END AS key"
    right_df = spark.range(400, numPartitions=4).selectExpr("id", key_expr)
    left_df = spark.range(14).selectExpr("if(id < 12, id, NULL) AS key", "id AS entry")
    joined_df = salted_left_join(left_df, right_df, ["key"], rows_per_lane=10)
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))
