"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordertrail.llm.words import PLAIN_WORD_PATTERN, WHITESPACE_WORD_PATTERN

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "key document score lines words positions set_id kept n_words n_tokens payload".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's WE'RE  they'll\n\n12,345.60 $$$ a_b\x00c\x1cd",
    "ÉCOLE école İstanbul ΟΔΟΣ straße ﬁn   x y\u0085z",
    "日本語のテキスト 👩‍👩‍👧 ▁marked▁ \U0001e4d0\U00011f00 Ɤ\U000323b0!",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s></s> <unk> <0x41>",
    "  leading and trailing" + " " * 40,
    "ab" * 3000,
]


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(PLAIN_WORD_PATTERN, (text or "").encode().lower().decode())


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(WHITESPACE_WORD_PATTERN, text or "")


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given columns, followed by ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(types | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
    records = [
        dict(zip(types, row)) | dict.fromkeys(CONFLICTING_COLUMNS, "extra")
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(2)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def create_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a very long text, null IDs and duplicate IDs and rows."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(9001, 60_000)], first_id))
    duplicate_row = (first_id + 100, generate_text(9002, 30))
    same_id_row = (duplicate_row[0], generate_text(9003, 30))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        same_id_row,
        (None, generate_text(9004, 30)),
        (None, None),
    ]
