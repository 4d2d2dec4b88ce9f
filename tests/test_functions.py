"""Tests for column functions. The malformed JSON and CSV inputs are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from random import Random

import pyarrow as pa
from pyspark.sql.functions import col

from ordertrail import Calendar
from ordertrail.feeds import FLAG, MONEY, TIME
from ordertrail.functions import times
from ordertrail.functions.csv import INTEGER, parse_field, split_fields
from ordertrail.functions.json import is_json, object_fields, object_key_types
from ordertrail.functions.numbers import percentage, rounded_ratio
from ordertrail.functions.text import trim_lower, trim_upper
from ordertrail.tables.calendar import parse_date_key
from tests.comparison import collect_column, records
from tests.rows import from_arrow


def evaluate_expression(spark, expression, **inputs) -> list:
    return collect_column(
        from_arrow(spark, pa.table(inputs)).select(expression.alias("out")), "out"
    )


def assert_expression_results(spark, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, x=list(cases)))) == cases
    )


def strict_loads(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(text, parse_constant=reject_constant)]
    except ValueError:
        return []


def generate_mutated_json(count: int) -> list[str]:
    rng = Random(3)
    seeds = [
        '{"a":"x\\n\\u00e9","b":[1,{"a":2.5e3}],"c":null}',
        '[true, "a"]',
        '"a"',
        "-10",
        "{}",
    ]
    texts = [
        *seeds,
        "",
        " ",
        "NaN",
        '{"a":NaN}',
        "{}]",
        "{},{}",
        '{},{"a":""}]',
        "1,2",
        "{} {}",
    ]
    while len(texts) < count:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            replacement = rng.choice([*"{}[]\",:\\' \t0a.-", ""])
            text = text[:pos] + replacement + text[pos + rng.randint(0, 2) :]
        texts.append(text)
    return texts


def test_json_validation_matches_strict_parser(spark):
    texts = generate_mutated_json(3000)
    assert_expression_results(
        spark, is_json(col("x")), {text: bool(strict_loads(text)) for text in texts}
    )
    is_object = {
        text: any(isinstance(v, dict) for v in strict_loads(text)) for text in texts
    }
    assert_expression_results(
        spark, object_fields(col("x"), ["a"]).isNotNull(), is_object
    )
    assert_expression_results(spark, object_key_types(col("x")).isNotNull(), is_object)


def test_object_key_types_reports_quoted_values_as_strings(spark):
    text = '{"a":"1","b":1,"c":"true","d":false,"e":"[","f":[],"g":{"h":1},"\\u00e9\\"":null,"":""}'
    (members,) = evaluate_expression(spark, object_key_types(col("x")), x=[text])
    assert {member["key"]: member["type"] for member in members} == {
        "a": "string",
        "b": "number",
        "c": "string",
        "d": "boolean",
        "e": "string",
        "f": "array",
        "g": "object",
        'é"': "null",
        "": "string",
    }


def test_split_fields_enforces_strict_csv_quoting(spark):
    long_field = '""x,' * 50_000
    cases = {
        "a, b ,": ["a", " b ", ""],
        '"a,b","c""d",""': ["a,b", 'c"d', ""],
        'a\\,"\\"': ["a\\", "\\"],
        f'"{long_field}"': [long_field.replace('""', '"')],
        '"open,a': None,
        '"a"b,c': None,
        'a"b,c': None,
        'a, "b"': None,
        '"': None,
    }
    assert_expression_results(spark, split_fields(col("x")), cases)


def test_parse_field_accepts_only_declared_formats(spark):
    field = col("x")
    assert_expression_results(
        spark,
        parse_field(field, FLAG),
        {"TrUe": True, "false": False, "yes": None, "1": None},
    )
    assert_expression_results(
        spark,
        parse_field(field, INTEGER),
        {"-007": -7, "+1": None, "1" * 19: None, "١": None},
    )
    amounts = {
        "-1.5": Decimal("-1.50"),
        "1.": None,
        ".5": None,
        "1.005": None,
        "1e2": None,
    }
    assert_expression_results(
        spark, parse_field(field, MONEY), amounts | {"1\n": None, "": None}
    )
    timestamps = {
        "2024-02-29": datetime(2024, 2, 29),
        "2026-02-29": None,
        "2026-1-5": None,
    }
    assert_expression_results(
        spark,
        parse_field(field, TIME),
        timestamps | {"2026-01-05 24:00:00": None, "0000-01-01": None},
    )


def test_trim_functions_strip_only_ascii_spaces(spark):
    assert_expression_results(
        spark, trim_upper("x"), {" açu ": "AÇU", "br\xa0": "BR\xa0", "": "", None: None}
    )
    assert_expression_results(spark, trim_lower("x"), {" IOS\t": "ios\t", "É": "é"})


def test_ratios_use_exact_half_even_rounding(spark):
    pairs = [
        (num, denom) for denom in (16, 80, 400, 2000, 2001) for num in range(denom + 1)
    ]
    numerators, denominators = map(list, zip(*pairs))
    expected = [float(round(Fraction(100 * num, denom), 1)) for num, denom in pairs]
    assert (
        evaluate_expression(spark, percentage("a", "b"), a=numerators, b=denominators)
        == expected
    )

    amounts = [Decimal("2.01"), Decimal("2.03"), Decimal("-2.01"), Decimal("5.00")]
    averages = evaluate_expression(
        spark, rounded_ratio("a", "b", 2), a=amounts, b=[2, 2, 2, 0]
    )
    assert averages == [1.0, 1.02, -1.0, None]


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    dst_gap = datetime(2026, 3, 8, 2, 30, 0, 250)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 1)
    hour_buckets = {
        dst_gap: datetime(2026, 3, 8, 2),
        pre_epoch: datetime(1969, 12, 31, 23),
        None: None,
    }
    assert_expression_results(
        spark, times.time_bucket_start("x", times.HOUR), hour_buckets
    )
    elapsed = times.seconds_between(times.timestamp_lit(datetime(2026, 3, 8)), "x")
    assert_expression_results(
        spark,
        elapsed,
        {dst_gap: Decimal("9000.000250"), datetime(2026, 3, 9): Decimal(86_400)},
    )


def test_calendar_matches_standard_library(spark):
    rows = records(
        Calendar().table(spark).withColumn("back", parse_date_key("date_key"))
    )
    assert [day["calendar_date"] for day in rows] == [
        date(2026, 1, 1) + timedelta(days=offset) for offset in range(365)
    ]
    for row in rows:
        day = row["calendar_date"]
        assert (row["date_key"], row["back"]) == (int(f"{day:%Y%m%d}"), day)
        assert (row["year"], row["month"], row["day"]) == (day.year, day.month, day.day)
        assert (row["iso_week"], row["iso_weekday"]) == day.isocalendar()[1:]
        assert (row["quarter"], row["is_weekend"]) == (
            (day.month + 2) // 3,
            day.weekday() >= 5,
        )
    assert (rows[59]["month_name"], rows[59]["day_name"]) == ("Março", "Domingo")


def test_date_key_is_null_outside_calendar_range(spark):
    expected_keys = {
        datetime(2025, 12, 31, 23, 59): None,
        datetime(2026, 12, 31, 23, 59): 20261231,
        datetime(2027, 1, 1): None,
    }
    assert_expression_results(spark, Calendar().key("x"), expected_keys)
