from decimal import Decimal
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyboard.functions.dates import parse_date
from tallyboard.functions.money import parse_money
from tallyboard.functions.numbers import looks_numeric, parse_number
from tallyboard.functions.sectors import normalize_sector
from tallyboard.functions.status import is_active
from tallyboard.functions.text import strip_ws, title_case


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


MONEY_CASES = [
    ("₹1,50,000", Decimal("150000")), ("₹1,23,456", Decimal("123456")), ("$15,000.50", Decimal("15000.5")),
    ("$ 15,000.50", Decimal("15000.5")), ("-€ 20", Decimal("-20")), ("5 lakh", Decimal("500000")),
    ("2 Cr", Decimal("20000000")), ("1e3", Decimal("1000")), ("1.234e+05", Decimal("123400")),
    ("1.234,56", Decimal("1.2346")), ("€12.500,00", Decimal("12.5")), ("1.5 lakh", Decimal("150000")),
    ("1.5 Cr", Decimal("15000000")), ("0.35 Cr", Decimal("3500000")), ("5 lakhs", Decimal("500000")),
    ("2 crore", Decimal("20000000")), ("-₹ 2,000", Decimal("-2000")), ("  ₹ 2,06,687.00 ", Decimal("206687")),
    (".5", Decimal("0.5")), ("1.00005", Decimal("1.0001")),
    ("cr", None), ("inf", None), ("1_000", None), ("Rs. 500", None), ("(500)", None), ("10k", None),
    ("TBD", None), ("", None), ("   ", None), (None, None), ("nan", None), ("1d", None),
]


def test_money_parses_each_notation(spark):
    got = one_col(spark, [c[0] for c in MONEY_CASES], parse_money)
    for (raw, want), g in zip(MONEY_CASES, got):
        assert g == want, raw


def test_money_literal_mode_replaces_unit_words_as_text(spark):
    cases = [("5 lakh", Decimal("500000")), ("1.5 lakh", Decimal("1.5")), ("1.5 Cr", Decimal("1.5")),
             ("5 lakhs", None), ("2 crore", None), ("₹1,50,000", Decimal("150000"))]
    got = one_col(spark, [c[0] for c in cases], lambda c: parse_money(c, literal=True))
    assert got == [c[1] for c in cases]


def test_dates_day_first_value_by_value(spark):
    cases = [
        ("03/04/2024", dt.datetime(2024, 4, 3)), ("25/12/2024", dt.datetime(2024, 12, 25)),
        ("2024-03-04", dt.datetime(2024, 3, 4)), ("3/25/2025", dt.datetime(2025, 3, 25)),
        ("31/02/2025", None), ("unknown", None), ("5 Jan 2024", dt.datetime(2024, 1, 5)),
        ("5 JANUARY 2024", dt.datetime(2024, 1, 5)), ("Jan 5, 2024", dt.datetime(2024, 1, 5)),
        ("05-01-2024", dt.datetime(2024, 1, 5)), ("05.01.2024", dt.datetime(2024, 1, 5)),
        ("2025-06-22T01:02:16Z", dt.datetime(2025, 6, 22, 1, 2, 16)),
        ("2025-06-22T01:02:16", dt.datetime(2025, 6, 22, 1, 2, 16)),
        ("2025-12-27 18:53:37", dt.datetime(2025, 12, 27, 18, 53, 37)),
        ("2025-12-27 25:53:37", None), ("24-01-05", None), ("1/1/24", None), ("", None), (None, None),
    ]
    got = one_col(spark, [c[0] for c in cases], parse_date)
    assert got == [c[1] for c in cases]


def test_parse_date_result_is_zone_free(spark):
    df = spark.createDataFrame([("2024-03-04",)], "s string").select(parse_date("s").alias("d"))
    assert df.schema["d"].dataType.simpleString() == "timestamp_ntz"


def test_sectors_alias_then_title_case(spark):
    cases = [("OIL & GAS", "Energy"), ("  oil & gas  ", "Energy"), ("\xa0Mining\xa0", "Mining"),
             ("\tinfra", "Infrastructure"), ("defense", "Defence"), ("solar power", "Solar Power"),
             ("oil-field r&d", "Oil-Field R&D"), ("GOVT.", "Govt."), ("Énergie renouvelable", "Énergie Renouvelable"),
             ("", ""), ("   ", ""), (None, None), ("govt", "Government")]
    got = one_col(spark, [c[0] for c in cases], normalize_sector)
    assert got == [c[1] for c in cases]
    again = one_col(spark, got, normalize_sector)
    assert again == got


def test_strip_ws_handles_unicode_spaces(spark):
    values = ["  a b\t\n", "\xa0x　", " y ", "   ", "", None, "in  side"]
    assert one_col(spark, values, strip_ws) == ["a b", "x", "y", "", "", None, "in  side"]


def test_title_case_by_letter_runs(spark):
    assert one_col(spark, ["oil-field r&d", "health care", "3d print"], title_case) == [
        "Oil-Field R&D", "Health Care", "3D Print"]


def test_active_status_whole_words_and_negation(spark):
    active = ["In Progress", "Ongoing", "Working on it", "ACTIVE", "Progress review", "in progress"]
    idle = ["Inactive", "Not working", "Not Started", "Done", "", None, "No progress", "Completed"]
    assert one_col(spark, active + idle, is_active) == [True] * len(active) + [False] * len(idle)
    literal = one_col(spark, ["Inactive", "Not working", "Done"], lambda c: is_active(c, literal=True))
    assert literal == [True, True, False]


def test_numbers_with_commas(spark):
    values = ["1,204.5", "12", "TBC", "", None, "1e3", "NaN", "1d", "-3.5"]
    assert one_col(spark, values, parse_number) == [1204.5, 12.0, None, None, None, 1000.0, None, None, -3.5]
    assert one_col(spark, ["12,250", "n/a", "", "40%"], looks_numeric) == [True, False, False, False]
