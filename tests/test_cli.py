"""End-to-end CLI tests, from export ingestion to reporting."""

import json

import pytest

from ordertrail.cli import main
from ordertrail.feeds import BILLING, EVENTS, INSTALLS
from tests.comparison import records
from tests.rows import (
    make_csv_lines,
    make_event,
    make_install,
    make_billing_line,
    write_exports,
)


@pytest.fixture
def exports(tmp_path) -> str:
    # The second event's JSON payload is intentionally truncated.
    rows = {
        INSTALLS: [make_install()],
        EVENTS: [make_event(), make_event(event_value="{")],
        BILLING: [make_billing_line()],
    }
    files = {f"{feed.name}/day1.csv": make_csv_lines(feed, rows[feed]) for feed in rows}
    return write_exports(tmp_path / "exports", files)


@pytest.fixture
def command(spark, tmp_path):
    def run(name: str, *args) -> list[dict]:
        output_path = str(tmp_path / f"{name}-result")
        assert main([name, *map(str, args), "--output", output_path]) == 0
        return records(spark.read.parquet(output_path))

    return run


def test_batch_run_with_custom_policy(command, exports, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    policy_path = tmp_path / "policy.json"
    policy_path.write_text(json.dumps({"cutoff": "2026-04-01"}))
    kpis = command("run", exports, warehouse_dir, "--policy", policy_path)
    metrics = {row["metric"]: row["value"] for row in kpis}
    assert (metrics["orders"], metrics["valid_orders"]) == (2, 0)

    items = {
        row["item"] for row in command("report", warehouse_dir, "--policy", policy_path)
    }
    assert "Data de atribuição anterior a 01/04/2026" in items
    weekday_sql = """
        SELECT day_name, count(*) AS orders
        FROM gold.fact_conversion JOIN gold.dim_date ON date_key = event_date_key GROUP BY ALL
    """
    assert command("sql", warehouse_dir, weekday_sql) == [
        {"day_name": "Segunda", "orders": 2}
    ]


def test_streaming_run(spark, command, exports, tmp_path, capsys):
    warehouse_dir = tmp_path / "warehouse"
    assert (
        sum(row["landed_rows"] for row in command("watch", exports, warehouse_dir)) == 4
    )
    statuses = sorted(
        row["is_approved"] for row in command("stream", warehouse_dir, "conversions")
    )
    assert statuses == ["Not OK", "OK"]

    assert main(["gate", str(warehouse_dir)]) == 1
    assert "unreadable events are listed in" in capsys.readouterr().err


def test_query_command_prints_rows(spark, sample_dir, capsys):
    assert main(["query", "feed_shapes", sample_dir]) == 0
    assert "raw_billing" in capsys.readouterr().out
