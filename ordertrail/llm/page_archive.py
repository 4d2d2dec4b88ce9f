"""Write web pages to WARC archives with payload deduplication, and read them back."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    format_string,
    instr,
    lit,
    md5,
    nullif,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    substr,
    trim,
    when,
)

from ordertrail.llm.warc import write_records
from ordertrail.llm.warc_files import LINE_END, VERSION_LINE
from ordertrail.operators.joins import broadcast_if_small, lookup_join
from ordertrail.operators.shape import with_columns_evaluated_once
from ordertrail.sources.scratch import ScratchFolder, stage

MIN_REVISIT_BYTES = 100

_MAX_BROADCAST_REVISITS = 100_000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BLANK_LINE = 2 * LINE_END

# Placeholder for a missing URL, since every record requires a target URI.
_FALLBACK_URI = "about:invalid"


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    gzip_level: int | None = 1,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) and return the file manifest.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the minimum
    id is written as a response record and the rest as revisit records. Rows tied for the minimum
    are all responses, and null ids sort last.

    Payloads are never truncated, and a null payload is stored as empty. Control characters are
    stripped from URLs because they would terminate the header. Other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(
        "page_id", _target_uri(col("url")).alias("url"), payload.alias("payload")
    )
    df = with_columns_evaluated_once(df, {"digest": sha2("payload", 256)})
    df = df.withColumn("key", struct("page_id", "digest"))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with ScratchFolder(pages.sparkSession, "revisits") as scratch:
        large_pages = df.filter(F.length("payload") >= min_revisit_bytes)
        revisits = scratch.stage(
            _find_revisits(scratch.stage(large_pages.select("key", "url")))
        )
        joined = df.join(
            broadcast_if_small(revisits, _MAX_BROADCAST_REVISITS), "key", "left"
        )
        return write_records(_build_records(joined, date), folder, gzip_level)


def captured_pages(records: DataFrame) -> DataFrame:
    """Select response and revisit records from ``read_records``. A corrupt file fails the job.

    Returns ``page_id``, ``url``, ``record_type``, ``record_id``, ``response_id`` (the record that
    holds the payload) and ``payload`` (responses only).
    """
    headers, block = col("headers"), col("block")
    corruption_error = raise_error(
        format_string("%s is damaged at offset %d", "path", "offset")
    )
    record_type = when(headers.isNull(), corruption_error).otherwise(
        headers["warc-type"]
    )
    # Latin-1 is a single-byte encoding, so character positions equal byte offsets.
    http_header_end = instr(decode(block, "ISO-8859-1"), _BLANK_LINE)
    return records.filter(record_type.isin("response", "revisit")).select(
        headers["page-id"].try_cast("long").alias("page_id"),
        nullif(headers["warc-target-uri"], lit(_FALLBACK_URI)).alias("url"),
        record_type.alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response_id"
        ),
        when(record_type == "response", substr(block, http_header_end + 4)).alias(
            "payload"
        ),
    )


def resolve_revisits(captures: DataFrame, **payload_exprs: Column) -> DataFrame:
    """Evaluate the named expressions over the full ``payload`` of each ``captured_pages`` row.

    A revisit inherits the values from its response, whose page id is returned as ``refers_to``.
    The values are null if the response is missing. Pass ``html=F.col("payload").cast("string")``
    to restore the pages.
    """
    staged = stage(captures.withColumns(payload_exprs).drop("payload"), "captures")
    responses = staged.filter("record_type = 'response'")
    revisits = staged.filter("record_type = 'revisit'").drop(*payload_exprs)
    referenced = responses.join(
        revisits.select("response_id").distinct(), "response_id", "left_semi"
    )
    targets = referenced.select(
        "response_id", col("page_id").alias("refers_to"), *payload_exprs
    )
    resolved = lookup_join(
        revisits, targets.dropDuplicates(["response_id"]), ["response_id"]
    )
    combined = responses.unionByName(resolved, allowMissingColumns=True)
    return combined.select("page_id", "url", *payload_exprs, "record_type", "refers_to")


def _target_uri(url: Column) -> Column:
    sanitized_url = trim(regexp_replace(url, r"\p{Cntrl}", ""))
    return coalesce(nullif(sanitized_url, lit("")), lit(_FALLBACK_URI))


def _record_id() -> Column:
    """Derive a deterministic UUID, so a revisit can reference its response before it is written."""
    hex_digest = md5(concat_ws(" ", "key.digest", "key.page_id", "url"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return the ``key`` and ``response_id`` of each page that duplicates an earlier payload."""
    pages = pages.withColumn("digest", col("key.digest"))
    sort_key = struct("key.page_id", _record_id().alias("record_id"))
    pages_with_id = pages.filter("key.page_id IS NOT NULL")
    originals = pages_with_id.groupBy("digest").agg(F.min(sort_key).alias("first"))
    duplicates = lookup_join(pages, originals, ["digest"], "inner").filter(
        "NOT key.page_id <=> first.page_id"
    )
    return duplicates.selectExpr("key", "first.record_id AS response_id").distinct()


def _build_records(pages: DataFrame, date: str) -> DataFrame:
    is_revisit = col("response_id").isNotNull()
    length = F.length("payload").cast("string")
    http_header = concat(lit(_HTTP_HEADER), length, lit(_BLANK_LINE)).cast("binary")
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Refers-To": col("response_id"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Page-ID": col("page_id").cast("string"),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": F.length("block").cast("string"),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    header = concat_ws(LINE_END, lit(VERSION_LINE), *lines).cast("binary")
    blank_line = lit(_BLANK_LINE.encode())
    record = concat(header, blank_line, "block", blank_line)
    return pages.withColumn("block", block).select(record.alias("record"))
