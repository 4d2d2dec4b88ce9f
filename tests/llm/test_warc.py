"""Tests for WARC round trips and for reading synthetic archives with record-like payloads."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from ordertrail.llm.page_archive import archive_pages, captured_pages, resolve_revisits
from ordertrail.llm.warc import list_files, read_manifest, read_records
from ordertrail.llm.warc_files import Split, write_files
from tests.comparison import assert_same_multiset, to_tuples
from tests.llm.corpus import create_pages_df, generate_text


def make_warc_record(block: bytes, extra_headers: bytes = b"") -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\n%bcontent-length: %d\r\n" % (
        extra_headers,
        len(block),
    )
    return header + b"\r\n" + block + b"\r\n\r\n"


def stored(data: bytes) -> bytes:
    """Wrap data in an uncompressed gzip member so its bytes appear verbatim."""
    return gzip.compress(data, compresslevel=0, mtime=0)


# Payloads include nested archives and an embedded record that ends exactly where the outer one does.
BLOCKS = [
    b"plain",
    make_warc_record(b"inner") * 40,
    b"",
    stored(make_warc_record(b"zipped")) * 20,
    b"x" * 700 + make_warc_record(b"shared end")[:-4],
    b"WARC/1.0\r\nContent-Length: 99999999999\r\n\r\n\x1f\x8b\x08",
] * 2


@pytest.mark.parametrize("split_bytes", [257, 1 << 20])
def test_reads_only_top_level_records(spark, tmp_path, split_bytes):
    for name, encode in {"a b+c.warc": bytes, "d.warc.gz": stored}.items():
        (tmp_path / name).write_bytes(
            b"".join(encode(make_warc_record(block)) for block in BLOCKS)
        )
        with Split(str(tmp_path / name), 0, 1 << 20) as split:
            assert len(split.candidates()) > 5 * len(BLOCKS)
    records = read_records(list_files(spark, str(tmp_path)), split_bytes).toArrow()
    sorted_records = records.sort_by([("path", "ascending"), ("offset", "ascending")])
    assert sorted_records["block"].to_pylist() == BLOCKS * 2


def test_reports_corruption_at_first_invalid_offset(spark, tmp_path):
    # Both files are corrupted on purpose.
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole") + make_warc_record(b"y" * 500)[:300]
    )
    (tmp_path / "junk.warc").write_bytes(b"junk" + make_warc_record(b"unreachable"))
    records_df = read_records(list_files(spark, str(tmp_path)), split_bytes=200)
    expected = [(0, b"whole"), (len(make_warc_record(b"whole")), None), (0, None)]
    assert_same_multiset(
        to_tuples(records_df.select("offset", "block").toArrow()), expected
    )
    with pytest.raises(Exception, match="is damaged at offset"):
        captured_pages(records_df).collect()


def test_reads_long_folded_headers_after_file_rollover(tmp_path):
    records = [make_warc_record(b"b", b"Note: " + b"n" * 9000 + b"\r\n\tmore\r\n")] * 3
    files = list(
        write_files(iter(records), str(tmp_path), file_bytes=10_000, gzip_level=None)
    )
    assert [size for _, size in files] == [2 * len(records[0]), len(records[0])]
    with Split(files[1][0], 0, 10) as split:
        assert split.record_at(0).headers["note"] == "n" * 9000 + " more"


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path, gzip_level):
    large_html, small_html = "é" * 50, "x" * 99
    responses = [
        (3, "http://a.example/é", large_html),
        (3, "http://a.example/é", large_html),
        (5, "http://b.example/", small_html),
        (6, None, small_html),
        (7, "http://c.example/", "\r\n\r\n" + make_warc_record(b"inner").decode() * 9),
        (None, "http://d.example/", generate_text(1, 100_000)),
    ]
    revisits = [(4, "http://e.example/", large_html), (None, None, large_html)]
    rows = [*revisits, *responses, (8, "http://f.example/\r\nWARC-Type: forged", None)]
    archive_pages(create_pages_df(spark, rows), str(tmp_path), gzip_level=gzip_level)
    Path(tmp_path, "files/of-a-lost-task.warc").write_bytes(b"WARC/1.1\r\n")

    captures_df = captured_pages(
        read_records(read_manifest(spark, str(tmp_path)), split_bytes=200_000)
    )
    restored_df = resolve_revisits(captures_df, html=col("payload").cast("string"))
    expected = [
        *((*row, "response", None) for row in responses),
        *((*row, "revisit", 3) for row in revisits),
        (8, "http://f.example/WARC-Type: forged", "", "response", None),
    ]
    assert_same_multiset(to_tuples(restored_df.toArrow()), expected)
