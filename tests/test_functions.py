"""Tests for string parsing, date parts and monetary arithmetic. Malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import make_df, settings
from tillhouse.functions.conversion import convert, is_well_formed, with_typed_columns
from tillhouse.functions.dates import calendar_parts, month_number, month_start
from tillhouse.functions.missing import all_not_null, all_non_empty
from tillhouse.functions.money import (
    decimals_to_doubles,
    mean_amount,
    money_sum,
    money_sum_or_zero,
    ratio,
)

CONVERSION_CASES = {
    "smallint": {"32767": 32767, "-32768": -32768, "32768": None},
    "int": {
        **dict.fromkeys(["7", " 7 ", "+7", "007", "0" * 60 + "7"], 7),
        **dict.fromkeys(
            [None, "", " ", "n/a", "2.5", "7.0", "1e3", "7 7", "- 7", "\t7", "7\n"]
        ),
    },
    "bigint": {"-9223372036854775808": -(2**63), "9223372036854775808": None},
    "decimal(10,2)": {
        "2.345": Decimal("2.35"),
        "-7.125": Decimal("-7.13"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(["99999999.995", "9" * 60, "12,50", ".5", "5.", "NaN"]),
    },
    "date": {
        **dict.fromkeys(["1/5/2024", "01/05/2024"], date(2024, 1, 5)),
        "2/29/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        **dict.fromkeys(
            ["2/29/2023", "13/1/2024", "3/5/24", "2024-03-05", "1/5/2024 ", ""]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CONVERSION_CASES)
def test_conversion_is_strict_and_never_raises(spark, kind, ansi):
    df = make_df(spark, [(text,) for text in CONVERSION_CASES[kind]], "text string")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(df.select("text", convert("text", kind)).collect())
            == CONVERSION_CASES[kind]
        )
        assert (
            dict(with_typed_columns(df, {"text": kind}).collect())
            == CONVERSION_CASES[kind]
        )


def test_out_of_range_number_is_well_formed(spark):
    df = make_df(spark, [("123.4",), ("1,2",), (None,)], "text string")
    actual = dict(df.select("text", is_well_formed("text", "decimal(3,1)")).collect())
    assert actual == {"123.4": True, "1,2": False, None: False}


def test_convert_rejects_unsupported_type():
    with pytest.raises(ValueError, match="boolean"):
        convert("text", "boolean")


def test_empty_string_passes_not_null_but_fails_non_empty(spark):
    df = make_df(spark, [(None,), ("",), (" ",)], "text string")
    actual = df.select(all_not_null("text"), all_non_empty("text")).collect()
    assert actual == [(False, False), (True, False), (True, True)]


def test_weeks_start_on_sunday_and_date_keys_are_yyyymmdd(spark):
    df = make_df(spark, [(date(2023, 12, 31),), (date(2024, 1, 6),)], "d date")
    parts = df.withColumns(calendar_parts("d")).drop("d").collect()
    assert parts == [(20231231, 31, 12, 2023, 4, 0), (20240106, 6, 1, 2024, 1, 6)]


def test_month_numbers_are_consecutive_across_year_boundary(spark):
    df = make_df(spark, [(date(2023, 12, 31),)], "d date")
    next_month_df = df.select((month_number("d") + 1).alias("n")).select(
        month_start("n")
    )
    assert next_month_df.first()[0] == date(2024, 1, 1)


def test_sums_are_exact_and_skip_nulls(spark):
    rows = [(1, Decimal("99999999.99"))] * 1000 + [
        (1, Decimal("-0.01")),
        (1, None),
        (2, None),
    ]
    df = make_df(spark, rows, "k int, amount decimal(10,2)")
    sums_df = (
        df.groupBy("k")
        .agg(money_sum("amount"), money_sum_or_zero("amount"))
        .orderBy("k")
    )
    total = Decimal("99999999989.99")
    assert sums_df.collect() == [(1, total, total), (2, None, 0)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("amounts", [[10**17], [5 * 10**16] * 2, [-5 * 10**16] * 4])
def test_sum_overflow_raises_instead_of_wrapping(spark, ansi, amounts):
    df = make_df(
        spark, [(Decimal(amount),) for amount in amounts], "amount decimal(20,2)"
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="too large to be summed"):
            df.repartition(2).select(money_sum("amount")).collect()


def test_mean_rounds_half_up_and_division_by_zero_returns_null(spark):
    rows = [(Decimal("0.01"), 32), (Decimal("-0.01"), 32), (Decimal(5), 0)]
    df = make_df(spark, rows, "total decimal(20,2), n bigint")
    assert df.select(mean_amount("total", "n"), ratio("total", "n")).collect() == [
        (Decimal("0.000313"), 0.0003125),
        (Decimal("-0.000313"), -0.0003125),
        (None, None),
    ]


def test_only_decimal_columns_are_cast_to_double(spark):
    df = make_df(spark, [], "id bigint, price decimal(10,2), name string")
    assert decimals_to_doubles(df).dtypes == [
        ("id", "bigint"),
        ("price", "double"),
        ("name", "string"),
    ]
