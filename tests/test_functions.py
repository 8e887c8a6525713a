"""Column rules on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import functions as S


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text_strips_unicode_space_and_null_words(spark):
    got = one_col(spark, [" a\t", " ", "nan", "None", "NaN", " b　", "\x1cc\n", None], S.clean_text)
    assert got == ["a", None, None, None, "NaN", "b", "c", None]


def test_title_case_starts_words_after_any_non_letter(spark):
    got = one_col(spark, ["o'neil", "4k-tv", "HOME & GARDEN", "đà nẵng", "  electronics\n", "nan", None], S.title_case)
    assert got == ["O'Neil", "4K-Tv", "Home & Garden", "Đà Nẵng", "Electronics", None, None]


def test_title_case_plain_words(spark):
    got = one_col(spark, ["kitchen", "OFFICE SUPPLIES", "north  east", "", "x"], S.title_case)
    assert got == ["Kitchen", "Office Supplies", "North  East", None, "X"]


def test_lower_status(spark):
    assert one_col(spark, [" Pending", "COMPLETED ", ""], S.lower_text) == ["pending", "completed", None]


def test_valid_email(spark):
    # Invented addresses.
    got = one_col(spark, [" A@b.co ", "a@b", "a b@c.d", "a@@b.c", "x at y.z", "", None], S.valid_email)
    assert got == ["A@b.co", None, None, None, None, None, None]


def test_value_parsing(spark):
    vals = ["0", "-1", "1e3", "1,000", "NaN", "inf", " 12.50 ", "1d", "n/a", "1.2e+03", "", None]
    got = one_col(spark, vals, S.non_negative_double)
    assert got == [0.0, None, 1000.0, None, None, float("inf"), 12.5, None, None, 1200.0, None, None]


def test_quantity_parsing(spark):
    vals = ["3", "3.0", "3.5", "-1", "0", "three", " 4 ", "+5", "1e2", "", None]
    got = one_col(spark, vals, S.non_negative_whole)
    assert got == [3, 3, None, None, 0, None, 4, 5, 100, None, None]


def test_order_date_parsing(spark):
    vals = ["2024-02-29", "2024-02-30", "2023-13-01", "2024-01-05T10:15:00", "2024-01-05 00:00:00", "not a date", "2024-01-05 junk", "", None]
    got = one_col(spark, vals, S.iso_date)
    d = dt.date
    assert got == [d(2024, 2, 29), None, None, d(2024, 1, 5), d(2024, 1, 5), None, None, None, None]


def test_created_at_is_utc_whatever_the_session_zone(spark):
    vals = ["2024-01-05T01:00:00+07:00", "2024-01-05T01:00:00Z", "2024-01-05 01:00:00", "2024-01-05", "yesterday", "", None]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(v,) for v in vals], "v string")
        got = [r[0] for r in df.select(F.unix_seconds(S.iso_timestamp_utc(F.col("v")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    base = int(dt.datetime(2024, 1, 5, 1, tzinfo=dt.timezone.utc).timestamp())
    assert got == [base - 7 * 3600, base, base, base - 3600, None, None, None]


@pytest.mark.parametrize(
    "day,week,monday,year",
    [
        (dt.date(2024, 12, 30), "2025-W01", dt.date(2024, 12, 30), 2024),
        (dt.date(2021, 1, 3), "2020-W53", dt.date(2020, 12, 28), 2021),
        (dt.date(2024, 1, 1), "2024-W01", dt.date(2024, 1, 1), 2024),
    ],
)
def test_calendar_keys(spark, day, week, monday, year):
    df = spark.createDataFrame([(day,)], "d date")
    row = df.select(S.iso_year_week("d"), S.week_start("d"), F.year("d"), S.year_month("d"), S.month_start("d")).first()
    assert tuple(row) == (week, monday, year, day.strftime("%Y-%m"), day.replace(day=1))


def test_phone_digits(spark):
    # Invented phone numbers.
    got = one_col(spark, ["+84 (90) 123-0042", "090.555.0024", "n/a", None], S.digits_and_plus)
    assert got == ["+84901230042", "0905550024", "", None]


def test_sums_keep_small_and_infinite_values(spark):
    from strata.functions.numbers import exact_sum

    def total(values):
        return spark.createDataFrame([(v,) for v in values], "v double").select(exact_sum("v")).first()[0]

    assert total([1e-7] * 10) == pytest.approx(1e-6, rel=1e-12)
    assert total([0.1] * 10) == 1.0
    assert total([1e30, 0.25, None]) == 1e30 and total([1.5, float("inf")]) == float("inf")
    assert total([None]) is None


def test_whole_numbers_keep_all_digits(spark):
    from strata.functions.numbers import whole_number

    texts = ["9007199254740993.0", "9223372036854775807.0", "9223372036854775808.0", "3.", ".0", "2.5", "1.2e+03", "12e-1",
             "-0.0", "+7.00", "x", None]
    got = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
           .orderBy("i").select(whole_number("t")).collect()]
    assert got == [9007199254740993, 9223372036854775807, None, 3, 0, None, 1200, None, 0, 7, None, None]


def test_whole_numbers_with_exponents(spark):
    cases = {
        "1e-13": None, "3.0000000000001e0": None, "2.5e1": 25, "25e-1": None, "250E-1": 25, "1.2e+03": 1200, "0e-99": 0,
        "0.00e999999999999": 0, "1e999999999999": None, "-4e2": -400, "9223372036854775807e0": 2**63 - 1, "1e19": None,
        ".5e1": 5, "5.e0": 5, "0.000000000000000000000000000001e31": 10, "e5": None, "12000000000000000000000e-21": 12,
    }
    from strata.functions import whole_number

    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", whole_number("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == cases


def test_strip_removes_what_python_strips(spark):
    from strata.functions.text import strip

    # Every character of the basic plane but the surrogates, around made-up text.
    found = spark.range(1, 0x10000).where("id NOT BETWEEN 55296 AND 57343").select(
        F.decode(F.unhex(F.lpad(F.hex("id"), 4, "0")), "UTF-16BE").alias("c")).select(
        "c", strip(F.concat("c", F.lit("a "), "c", F.lit("b "), "c")).alias("s"), strip(F.concat("c", "c")).alias("alone"))
    for c, s, alone in found.collect():
        assert (s, alone) == (f"{c}a {c}b {c}".strip(), (c + c).strip()), hex(ord(c))


def test_dates_before_year_one_are_null(spark):
    from strata.functions import as_date

    rows = spark.createDataFrame([("0000-01-01",), ("0001-01-01",), ("2024-02-30",), ("2024-02-29T10:00",)], "d string")
    assert [str(r[0]) for r in rows.select(as_date("d", "string").cast("string")).collect()] == ["None", "0001-01-01", "None", "2024-02-29"]
