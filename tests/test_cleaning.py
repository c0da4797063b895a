"""Test cleaning rules against Python reference implementations, using handwritten and random synthetic input."""

import math
import random
import re
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tallymill.functions.dates import DAY_FIRST, MONTH_FIRST
from tallymill.functions.literals import literal
from tallymill.functions.money import round_to_money
from tallymill.functions.text import NULL_TOKENS
from tallymill.schemas import MissingColumns
from tallymill.trusted.cleaning import (
    resolve_invoice_dates,
    clean_lines,
    filter_rejected_lines,
    filter_valid_lines,
)
from tests.support import get_executed_plan, raw_lines, rows_of, settings, table


def make_raw_lines(spark, field: str, values: list):
    """Create raw lines, repartitioned so the rules run as generated code in tasks instead of being constant-folded."""
    return raw_lines(spark, *({field: value} for value in values)).repartition(2)


def clean_values(spark, field: str, values: list, column: str) -> list:
    return [
        value
        for _, value in rows_of(
            clean_lines(make_raw_lines(spark, field, values)).select("line_seq", column)
        )
    ]


def plain_number(text: str) -> Decimal | None:
    is_number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(), re.ASCII
    )
    return Decimal(text.strip()) if is_number else None


def plain_whole(text: str) -> int | None:
    number = plain_number(text)
    is_bigint = (
        number is not None
        and -(2**63) <= number < 2**63
        and number == number.to_integral_value()
    )
    return int(number) if is_bigint else None


def plain_date(text: str) -> tuple:
    slash_match = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4}|\d\d)(?: (\d\d?):(\d\d)(?::(\d\d))?)?",
        text.strip(),
        re.ASCII,
    )
    iso_match = re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T](?!24)\d\d:\d\d(:\d\d)?(Z|[+-]\d\d:[0-5]\d)?)?",
        text.strip(),
        re.ASCII,
    )
    candidates = []
    if slash_match:
        first, second, year, *time = (int(part or 0) for part in slash_match.groups())
        year += 2000 if len(slash_match[3]) == 2 else 0
        candidates = [
            ("day_first", (year, second, first, *time)),
            ("month_first", (year, first, second, *time)),
        ]
    for date_format, parts in candidates:
        try:
            return datetime(*parts), date_format
        except ValueError:
            continue
    try:
        parsed = datetime.fromisoformat(iso_match[0]) if iso_match else None
        if parsed and abs(parsed.utcoffset() or timedelta()) <= timedelta(hours=18):
            return (
                parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed
            ), "iso"
    except (ValueError, OverflowError):
        pass
    return None, None


def test_text_is_trimmed_and_null_tokens_become_null(spark):
    values = [
        *NULL_TOKENS,
        " NA",
        "na",
        "",
        "\u00a0\t\u3000",
        "\x1fa  b\u2003\x85",
        "\u200bx\ufeff",
        "straße ǆ ﬁ ı",
    ]
    expected = [
        None if value in NULL_TOKENS else value.strip() or None for value in values
    ]
    assert clean_values(spark, "description", values, "description") == expected
    assert clean_values(spark, "stockcode", values, "stock_code") == [
        value and value.upper() for value in expected
    ]


def test_cancellation_flag_depends_only_on_invoice_number(spark):
    assert clean_values(
        spark, "invoiceno", [" c1", "C", "1C", None], "is_cancellation"
    ) == [True, True, False, False]
    assert clean_values(spark, "quantity", ["-1"], "is_cancellation") == [False]


def test_numeric_parsing_matches_reference_exactly(spark):
    rng = random.Random(1)
    values = [
        *(
            "12.0",
            "1e2",
            "1.5",
            ".85",
            "3.",
            "2,95",
            "1d",
            "0x10",
            "inf",
            "NaN",
            "١٢",
            "-0",
            "+7",
            " 5\u00a0",
            ".",
        ),
        *(
            "9223372036854775807",
            "9223372036854775808",
            "-9223372036854775808.00",
            "9007199254740993.0",
        ),
        *(
            "1." + "0" * 60 + "1",
            "0" * 50 + "4",
            "1" + "0" * 45 + "e-44",
            "0e99999999999",
            "1e400",
            "1e-400",
        ),
        *(
            "".join(rng.choices("0001259..eE-+", k=rng.randrange(1, 7)))
            for _ in range(4000)
        ),
    ]
    assert clean_values(spark, "quantity", values, "quantity") == list(
        map(plain_whole, values)
    )
    doubles = (
        None if number is None else float(number) + 0.0
        for number in map(plain_number, values)
    )
    expected_prices = [
        value if value is not None and math.isfinite(value) else None
        for value in doubles
    ]
    assert list(
        map(repr, clean_values(spark, "unitprice", values, "unit_price"))
    ) == list(map(repr, expected_prices))


def test_line_totals_use_doubles_and_round_half_to_even(spark):
    cases = [
        ("1", "1.015"),
        ("1", "0.125"),
        ("-5", "0"),
        ("100", "0.004"),
        ("9", "1e307"),
        ("x", "1"),
    ]
    lines = clean_lines(
        raw_lines(spark, *({"quantity": q, "unitprice": p} for q, p in cases))
    ).orderBy("line_seq")
    assert [repr(row.line_total) for row in lines.collect()] == [
        "1.01",
        "0.12",
        "0.0",
        "0.4",
        "None",
        "None",
    ]


def test_date_parsing_uses_first_format_that_yields_valid_timestamp(spark):
    rng = random.Random(2)

    def pick(*choices):
        return rng.choice(choices)

    def generate_date_string() -> str:
        first, second = (
            pick("0", "1", "02", "2", "9", "12", "13", "29", "30", "31", "32", "001")
            for _ in range(2)
        )
        year = pick("2024", "2023", "1900", "2000", "24", "00", "0000", "124", "1582")
        time = pick(
            "",
            "",
            " 9:05",
            " 09:05:59",
            "T23:59",
            "T10:00:00",
            " 24:00",
            " 1:60",
            " 10:00:60",
            "  9:05",
        )
        utc_offset = pick(
            "", "", "", "Z", "+02:00", "-00:30", "+18:00", "-18:01", "+1:00"
        )
        return (
            pick(f"{first}/{second}/{year}", f"{year}-{first}-{second}")
            + time
            + utc_offset
        )

    values = [
        *(
            "12/1/2024",
            "12/13/2024",
            "31/2/2024",
            "10/3/2024 2:30",
            "2024-03-10T01:30-01:00",
            "\u00a01/2/24\n",
        ),
        *(
            "10/10/1582",
            "0001-01-01T00:00+01:00",
            "9999-12-31T23:59-01:00",
            "١/2/2024",
            "today",
            "2024-01-01T",
        ),
        *(generate_date_string() for _ in range(6000)),
    ]
    actual = resolve_invoice_dates(make_raw_lines(spark, "invoicedate", values)).select(
        "line_seq", "invoice_date", "date_form"
    )
    assert [row[1:] for row in rows_of(actual)] == list(map(plain_date, values))


def test_date_format_precedence_is_configurable(spark):
    raw = raw_lines(spark, {"invoicedate": "12/1/2024"})
    assert clean_lines(raw, (MONTH_FIRST, DAY_FIRST)).first().invoice_date == datetime(
        2024, 12, 1
    )


def test_lines_are_either_valid_or_rejected_with_all_reasons(spark):
    lines = clean_lines(
        raw_lines(
            spark,
            {"description": None, "customerid": "abc", "unitprice": "-1"},
            {"country": "NA", "invoicedate": "soon", "quantity": "1.5"},
        )
    )
    assert [row.line_seq for row in filter_valid_lines(lines).collect()] == [1]
    assert [row._invalid_reasons for row in filter_rejected_lines(lines).collect()] == [
        "missing_or_invalid_quantity;missing_or_invalid_invoice_date;missing_or_invalid_country"
    ]


def test_filtering_does_not_duplicate_cleaning_expressions(spark, small_data):
    lines = clean_lines(spark.read.parquet(f"{small_data}/raw_lines.parquet"))
    assert (
        get_executed_plan(filter_valid_lines(lines)).count("regexp_replace")
        == get_executed_plan(lines).count("regexp_replace")
        > 0
    )


def test_missing_columns_error_lists_column_names(spark):
    with pytest.raises(MissingColumns, match="country, quantity"):
        clean_lines(raw_lines(spark, {}).drop("quantity", "country"))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_rounds_half_away_from_zero_and_raises_on_overflow(spark, ansi):
    def round_amounts(*amounts):
        df = table(
            spark, "amount double", [(amount,) for amount in amounts]
        ).selectExpr(round_to_money("amount"))
        return [None if value is None else str(value) for (value,) in df.collect()]

    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert round_amounts(1.005, -1.005, 0.004, math.nan, None) == [
            "1.01",
            "-1.01",
            "0.00",
            None,
            None,
        ]
        for amount in (math.inf, 1e16):
            with pytest.raises(Exception, match="does not fit"):
                round_amounts(amount)


def test_literals_round_trip_through_sql_parser(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 7, timezone(timedelta(hours=2)))
    text = "it's \\ ${env:HOME} \\u0041\n😀"
    values = [
        text,
        -(2**63),
        1e-7,
        timestamp.date(),
        timestamp.replace(tzinfo=None),
        timestamp,
    ]
    result = (
        spark.range(1)
        .selectExpr(*(f"{literal(value)} AS v{n}" for n, value in enumerate(values)))
        .toArrow()
    )
    assert list(result.to_pylist()[0].values()) == values
