"""Cleansing rules on small hand-built rows, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.amounts import repair_amount, repair_price
from strata.functions.dates import int_to_date
from strata.functions.text import decode, decode_country, first_known, leading_space_visible, norm, split_key, \
    strip_prefix, untrimmed
from strata.plans.silver import COUNTRY, ERP_GENDER, MARITAL_STATUS, PRODUCT_LINE


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_decode_trims_upcases_and_defaults(spark):
    got = values(spark, [(" s",), ("m ",), ("",), (None,), ("Single",), ("x",)], "c string",
                 decode("c", MARITAL_STATUS))
    assert got == ["Single", "Married", "n/a", "n/a", "n/a", "n/a"]
    got = values(spark, [("female",), (" M",), ("Unknown",)], "c string", decode("c", ERP_GENDER))
    assert got == ["Female", "Male", "n/a"]
    got = values(spark, [("t ",), ("s",), (None,)], "c string", decode("c", PRODUCT_LINE))
    assert got == ["Touring", "Other Sales", "n/a"]


def test_country_labels_and_pass_through(spark):
    got = values(spark, [(" de",), ("USA",), ("us ",), ("  ",), (None,), (" france ",), ("Germany",)], "c string",
                 decode_country("c", COUNTRY))
    assert got == ["GERMANY", "united states", "united states", "n/a", "n/a", "france", "Germany"]


def test_strip_prefix_any_case(spark):
    got = values(spark, [("NASCU1",), ("nasCU2",), ("NAS",), ("CU3",), (None,), ("xNAS",)], "c string",
                 strip_prefix("c", "NAS"))
    assert got == ["CU1", "CU2", "", "CU3", None, "xNAS"]


def test_split_key(spark):
    df = spark.createDataFrame([("CA-TN-QX-0100042-BK",), ("AB",), (None,)], "k string")
    cat, num = split_key("k")
    got = [tuple(r) for r in df.select(cat, num).collect()]
    assert got == [("CA_TN", "QX-0100042-BK"), ("AB", ""), (None, None)]


def test_int_to_date_guards(spark):
    got = values(spark, [(20240131,), (0,), (None,), (2024013,), (202401311,), (-1,)], "d int", int_to_date("d"))
    assert got == [dt.date(2024, 1, 31), None, None, None, None, None]


def test_int_to_date_invalid_calendar_date(spark):
    df = spark.createDataFrame([(20231340,)], "d int")
    assert df.select(int_to_date("d", strict=False)).first()[0] is None
    with pytest.raises(Exception):
        df.select(int_to_date("d", strict=True)).collect()


@pytest.mark.parametrize("sales,qty,price,expected", [
    (20, 2, 10, 20), (None, 2, 10, 20), (-5, 2, 10, 20), (19, 2, 10, 20), (20, 2, 0, 0), (20, None, 10, 20),
    (20, 2, -10, 20), (None, 2, None, None),
])
def test_repair_amount_as_stated(spark, sales, qty, price, expected):
    df = spark.createDataFrame([(sales, qty, price)], "s int, q int, p int")
    assert df.select(repair_amount(F.col("s"), F.col("q"), F.col("p"))).first()[0] == expected


@pytest.mark.parametrize("sales,qty,price,expected", [
    (20, 2, None, None), (20, 2, 0, 0), (20, 0, 0, None), (20, 2, -10, -10), (20, 2, 10, 10), (7, None, 0, None),
])
def test_repair_price_as_stated(spark, sales, qty, price, expected):
    df = spark.createDataFrame([(sales, qty, price)], "s int, q int, p int")
    assert df.select(repair_price(F.col("s"), F.col("q"), F.col("p"))).first()[0] == expected


@pytest.mark.parametrize("row,expected", [
    ((20, 2, 0), (20, 10)), ((7, 2, None), (7, 3)), ((20, 0, 0), (20, None)), ((20, 2, -10), (20, 10)),
    ((-20, 2, 10), (20, 10)), ((20, -2, 10), (-20, 10)), ((None, 2, 0), (None, None)), ((-7, 2, 0), (None, None)),
])
def test_corrected_repairs(spark, row, expected):
    df = spark.createDataFrame([row], "s int, q int, p int")
    s, q, p = F.col("s"), F.col("q"), F.col("p")
    got = df.select(repair_amount(s, q, p, corrected=True), repair_price(s, q, p, corrected=True)).first()
    assert tuple(got) == expected


def test_text_checks(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("a",), (None,), ("\ta",)], "c string")
    got = [tuple(r) for r in df.select(leading_space_visible("c"), untrimmed("c"), norm("c")).collect()]
    assert got == [(True, True, " A"), (False, True, "A"), (False, False, "A"), (None, None, None),
                   (False, False, "\tA")]


def test_first_known(spark):
    got = values(spark, [("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "n/a")], "a string, b string",
                 first_known("a", "b"))
    assert got == ["Male", "Female", "n/a", "n/a"]
