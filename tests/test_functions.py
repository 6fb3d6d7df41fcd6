"""Column expressions: rounding, wall-clock time and delimited text parsing."""

import csv
import io
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordergauge import schemas
from ordergauge.functions.delimited import (
    decode_field,
    split_fields,
    passes_fast_validation,
    parse_typed_value,
)
from ordergauge.functions.rates import to_money, sum_money, percent
from ordergauge.functions.times import start_of_day, month_of, seconds_between
from tests.support.compare import rows_of
from tests.support.tables import at


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def parse_records(spark, records):
    fields = F.transform(
        split_fields(F.col("record")), lambda field: decode_field(field)
    )
    return evaluate(spark, fields, "record string", [(record,) for record in records])


def test_percent_rounds_half_up_exactly(spark):
    pairs = [
        (part, total)
        for total in (1, 3, 160, 4000, 20000)
        for part in range(min(total, 400))
    ]
    pairs += [(10**14 - 1, 2 * 10**18), (10**14, 2 * 10**18), (2**63 - 1, 2**63 - 1)]
    expected = [
        float((Decimal(100 * part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for part, total in pairs
    ]
    assert (
        evaluate(spark, percent("part", "whole"), "part long, whole long", pairs)
        == expected
    )


def test_percent_is_null_for_zero_or_null_denominator(spark):
    pairs = [(0, 0), (None, None)]
    assert evaluate(
        spark, percent("part", "whole"), "part long, whole long", pairs
    ) == [None, None]


def test_sum_money_preserves_cent_precision_with_large_amounts(spark):
    amounts = spark.createDataFrame(
        [(1e15,), (0.01,), (-1e15,), (None,)], "price double"
    )
    assert amounts.coalesce(1).agg(sum_money(to_money("price"))).first()[0] == 0.01


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_money_handles_large_amounts_and_raises_on_overflow(spark, settings, ansi):
    def sum_prices(*prices):
        amounts = spark.createDataFrame([(price,) for price in prices], "price double")
        return amounts.agg(sum_money(to_money("price"))).first()[0]

    settings({"spark.sql.ansi.enabled": ansi})
    assert sum_prices(1e18, 5.0) == 1e18 + 5
    with pytest.raises(Exception, match="is no amount of money"):
        sum_prices(1e30, 5.0)


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    rows = [(at("2017-10-15 00:30"), at("2017-10-15 03:00:00.5"))]
    expression = F.struct(seconds_between("a", "b"), start_of_day("a"), month_of("a"))
    [values] = evaluate(spark, expression, "a timestamp_ntz, b timestamp_ntz", rows)
    assert tuple(values) == (Decimal("9000.5"), at("2017-10-15"), date(2017, 10, 1))


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_fields_round_trip_through_stdlib_csv_writer(spark, quoting):
    rng = random.Random(1)
    tokens = ['"', '""', ",", "\n", "\r\n", "\\", " ", "é", "📦", "null", "a"]
    rows = [
        [
            "".join(rng.choices(tokens, k=rng.randint(1, 5)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(500)
    ]
    rows.append(['",\n' * 200_000, "end"])
    records = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(row)
        records.append(buffer.getvalue().removesuffix("\r\n"))
    assert parse_records(spark, records) == rows


def test_only_empty_string_and_uppercase_null_parse_as_null(spark):
    assert parse_records(spark, [',"",NULL,"NULL",null, ,NA,""""', ""]) == [
        [None, None, None, None, "null", " ", "NA", '"'],
        [None],
    ]


def test_records_with_malformed_quoting_parse_as_null(spark):
    # Synthetic records that are deliberately malformed.
    malformed = ['"open', 'a"b', '"a"b', ' "a"', '"a" ', "a\nb", "a\r", '"a"\n', '"""']
    assert parse_records(spark, malformed) == [None] * len(malformed)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("data_type", "fitting", "misfits"),
    [
        (
            schemas.INT,
            {"-2147483648": -(2**31), "007": 7},
            ["2147483648", "+1", "1.0", "1\n"],
        ),
        (schemas.LONG, {"2147483648": 2**31}, ["9223372036854775808", " 1"]),
        (
            schemas.DOUBLE,
            {"-0.50": -0.5, "3": 3.0},
            ["1e5", "NaN", "Infinity", ".5", "5.", "1f"],
        ),
        (
            schemas.TIMESTAMP,
            {
                "2016-02-29 00:00:00": at("2016-02-29"),
                "2017-10-15 00:00:00": at("2017-10-15"),
            },
            [
                "2017-02-29 00:00:00",
                "2017-01-01",
                "2017-01-01 00:00:60",
                "0000-01-01 00:00:00",
            ],
        ),
    ],
)
def test_type_parsing_is_strict(spark, settings, ansi, data_type, fitting, misfits):
    settings({"spark.sql.ansi.enabled": ansi})
    rows = [(text,) for text in [*fitting, *misfits]]
    values = evaluate(
        spark, parse_typed_value(F.col("text"), data_type), "text string", rows
    )
    assert values == [*fitting.values(), *[None] * len(misfits)]


@pytest.mark.parametrize(
    ("data_type", "left_in_doubt"),
    [
        (schemas.TIMESTAMP, {"2016-02-29 23:59:59"}),
        (schemas.INT, {"2147483647"}),
        (schemas.LONG, {"9223372036854775807"}),
        (schemas.DOUBLE, set()),
    ],
)
def test_fast_validation_accepts_only_valid_values(spark, data_type, left_in_doubt):
    days = [
        f"{y}-{m:02d}-{d:02d}"
        for y in (2016, 2017)
        for m in range(14)
        for d in range(33)
    ]
    inputs = [f"{day} 23:59:59" for day in days]
    inputs += [
        f"2017-01-01 {time}"
        for time in ("00:00:00", "24:00:00", "00:60:00", "00:00:60")
    ]
    inputs += [str(2**bits + offset) for bits in (31, 63) for offset in (-1, 0)]
    inputs += ["-" + "9" * digits for digits in range(21)] + ["1.5", "1.", "null"]
    text_col = F.col("text")
    is_accepted = passes_fast_validation(text_col, StructType().add("value", data_type))
    mismatches = spark.createDataFrame(
        [(text,) for text in inputs], "text string"
    ).where(is_accepted != parse_typed_value(text_col, data_type).isNotNull())
    assert dict(rows_of(mismatches.select(text_col, is_accepted))) == dict.fromkeys(
        left_in_doubt, False
    )
