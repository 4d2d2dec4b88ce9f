"""Tests for reading and ingesting export files. The malformed lines are synthetic."""

import gzip
import json
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from ordertrail import Campaign, Warehouse
from ordertrail.errors import LoadMismatchError, SchemaError
from ordertrail.feeds import BILLING, EVENTS
from ordertrail.plans.bronze import (
    BAD_RECORDS,
    REJECTED_FILES,
    ingest_exports,
    ingest_tables,
)
from ordertrail.sources.exports import Exports
from ordertrail.sources.headers import normalize_headers
from ordertrail.streaming import ExportLanding
from tests.awkward import EXPORTS
from tests.comparison import assert_same_rows, collect_column, records
from tests.rows import (
    LOAD_TIME,
    make_csv_lines,
    frame,
    make_billing_line,
    write_exports,
)


@pytest.fixture
def export_folder(tmp_path) -> str:
    files = {path: [line or "" for line in lines] for path, lines in EXPORTS.items()}
    return write_exports(tmp_path / "in box", files)


def test_parses_valid_records_and_flags_malformed_ones(spark, export_folder):
    all_rows = records(Exports.from_folder(spark, export_folder).records(EVENTS))
    rows_by_line = {
        row["line_no"]: row
        for row in all_rows
        if row["file_path"] == "events/plain.csv"
    }
    assert {line_no: row["problem"] for line_no, row in rows_by_line.items()} == (
        dict.fromkeys([2, 3, 4, 6])
        | dict.fromkeys([7, 8, 9, 10, 11, 18], "bad_value")
        | dict.fromkeys([12, 13, 14, 15, 16, 19], "bad_shape")
    )

    def get_non_null_fields(row: dict) -> dict:
        return {name: row[name] for name in EVENTS.columns if row[name] is not None}

    assert get_non_null_fields(rows_by_line[2]) == {
        "user_id": "u1",
        "event_time": datetime(2026, 3, 8, 2, 30),
        "event_revenue": Decimal("10.50"),
        "is_primary_attribution": True,
        "event_value": '{"a":"x,\\y"}',
    }
    assert (rows_by_line[4]["user_id"], rows_by_line[4]["event_value"]) == (
        " u2 ",
        None,
    )
    assert not any(get_non_null_fields(row) for row in all_rows if row["problem"])
    (nested_row,) = (
        row for row in all_rows if row["file_path"] == "events/nested/100% a+b ç.csv"
    )
    assert get_non_null_fields(nested_row) == {"region": "SA", "site_id": "site1"}


def test_preserves_line_numbers_with_file_splits_gzip_and_crlf(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    lines = ["Order ID", *map(str, range(2, 1001))]
    write_exports(
        tmp_path, {"billing/a.csv": lines, "billing/b.csv": lines[:30]}, ending="\r\n"
    )
    (tmp_path / "billing/c.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    rows = records(Exports.from_folder(spark, str(tmp_path)).records(BILLING))
    assert sorted(Counter(row["file_path"] for row in rows).values()) == [29, 999, 999]
    assert all(row["order_id"] == str(row["line_no"]) for row in rows)


def test_ingestion_quarantines_with_reasons_and_is_idempotent(spark, export_folder):
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        summary = records(ingest_exports(export_folder, warehouse, LOAD_TIME))
        bronze_dfs = Campaign.from_warehouse(warehouse).feeds
        load_times = {
            feed.name: collect_column(df, "loaded_at")
            for feed, df in bronze_dfs.items()
        }
        assert load_times == {
            "installs": [],
            "events": [LOAD_TIME] * 5,
            "billing": [LOAD_TIME],
        }
    assert sum(row["landed_rows"] for row in summary) == 6
    error_counts = Counter(collect_column(warehouse.read(*BAD_RECORDS), "problem"))
    assert error_counts == {"bad_shape": 6, "bad_value": 7}
    assert dict(
        warehouse.read(*REJECTED_FILES).select("file_path", "problem").collect()
    ) == {
        "events/clash.csv": "clashing_column_names",
        "events/nameless.csv": "empty_column_name",
        "events/broken header.csv": "unreadable_header",
        "events/blank header.csv": "unreadable_header",
        "events/marked and quoted.csv": "unreadable_header",
        "events/no header.csv": "unreadable_header",
        "refunds/unknown.csv": "unknown_feed",
        "loose.csv": "unknown_feed",
        "events/_hidden.csv": "hidden_name",
    }


def test_empty_and_hidden_files_are_quarantined_once(spark, tmp_path):
    valid_lines = make_csv_lines(BILLING, [make_billing_line()])
    files = {
        "billing/a.csv": valid_lines,
        "billing/_x.csv": valid_lines,
        "billing/empty.csv": [],
    }
    export_dir = write_exports(tmp_path, files)
    batch_warehouse = Warehouse.scratch(spark)
    stream_warehouse = Warehouse.scratch(spark)
    assert sorted(
        collect_column(ingest_exports(export_dir, batch_warehouse), "file_path")
    ) == sorted(files)
    for name in ("b", "c"):
        write_exports(tmp_path, {f"billing/{name}.csv": valid_lines})
        ExportLanding(export_dir, stream_warehouse).start().awaitTermination()
    for warehouse in (batch_warehouse, stream_warehouse):
        rejected_df = warehouse.read(*REJECTED_FILES).select("file_path", "problem")
        assert sorted(rejected_df.collect()) == [
            ("billing/_x.csv", "hidden_name"),
            ("billing/empty.csv", "empty_file"),
        ]


def test_ingestion_raises_on_row_count_mismatch(spark, tmp_path):
    class LossyWarehouse(Warehouse):
        def replace(self, layer, name, df, build=""):
            return super().replace(layer, name, df.limit(1), build)

    export_dir = write_exports(
        tmp_path,
        {
            "billing/a.csv": make_csv_lines(
                BILLING, [make_billing_line(), make_billing_line()]
            )
        },
    )
    with pytest.raises(LoadMismatchError, match="billing: stored 1 of 2"):
        ingest_exports(export_dir, LossyWarehouse.scratch(spark))


def test_ingests_json_with_normalized_column_names(spark, tmp_path):
    record = {
        "Order ID": "ABR1",
        "Státus": "Approved",
        "Demand Value (LCY)": 9.5,
        "Note": "x",
    }
    (tmp_path / "billing.json").write_text(json.dumps(record))
    warehouse = Warehouse.scratch(spark)
    ingest_tables({BILLING: str(tmp_path)}, "json", warehouse)
    expected = {
        "order_id": "ABR1",
        "status": "Approved",
        "demand_value_lcy": Decimal("9.50"),
    }
    bronze_df = BILLING.checked(warehouse.read("bronze", "raw_billing"))
    assert_same_rows(
        bronze_df.drop("loaded_at"), frame(spark, BILLING, [expected]).drop("loaded_at")
    )


def test_normalizes_headers_and_rejects_invalid_names(spark):
    df = spark.range(1).selectExpr("1", "2", "3", "4")
    normalized_df = normalize_headers(
        df.toDF("Região", "Demand Value (LCY)", "userID", " Nº–ﬁm_²")
    )
    assert normalized_df.columns == ["regiao", "demand_value_lcy", "userid", "nofim_2"]
    assert normalize_headers(normalized_df).columns == normalized_df.columns
    with pytest.raises(SchemaError, match=r"\['A b', 'a-b', '%'\]"):
        normalize_headers(df.toDF("A b", "a-b", "%", "c"))
