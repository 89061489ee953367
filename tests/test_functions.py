"""Column functions on small rows built here, including odd ones (made-up sheet text for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sheetwise.functions import dates, fields, text as tx, times
from sheetwise.operators import documents


def one(spark, value, fn, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(fn(F.col("s")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,expected", [
    ("a \t b\r\n c  ", "a b c"),
    ("﻿Driver:  X", "﻿Driver: X"),
    ("", ""),
])
def test_collapse_whitespace(spark, raw, expected):
    assert one(spark, raw, tx.collapse_whitespace) == expected
    assert one(spark, expected, tx.collapse_whitespace) == expected


@pytest.mark.parametrize("raw,expected", [("1O:3O", "10:3O"), ("4S6", "456"), ("1O1O1", "101O1"),
                                          ("6:l3", "6:l3"), ("1l:2G", "11:2G"), ("KX2O4", "KX204")])
def test_repair_digits(spark, raw, expected):
    assert one(spark, raw, tx.repair_digits) == expected


@pytest.mark.parametrize("raw,expected", [("zoë  o'NEILL", "Zoë O'neill"), ("  al-x  ", "Al-x"), ("", "")])
def test_title_case(spark, raw, expected):
    assert one(spark, raw, tx.title_case) == expected


def test_vehicle_id(spark):
    assert one(spark, "kx 204", tx.normalize_vehicle_id) == "KX204"


@pytest.mark.parametrize("raw,expected", [
    ("Date: 03/15/2024", dt.date(2024, 3, 15)),
    ("2024-02-30 then 5 Mar 2024", dt.date(2024, 3, 5)),
    ("Mar 5, 2024", dt.date(2024, 3, 5)),
    ("march 05 2024", dt.date(2024, 3, 5)),
    ("1/23/24", None),
    ("13/45/2024", None),
])
def test_find_log_date(spark, raw, expected):
    assert one(spark, raw, dates.find_log_date) == expected


def test_date_confidence(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 20),), (dt.date(2023, 6, 1),), (dt.date(2020, 1, 1),), (None,)],
                               "d date")
    got = [r[0] for r in df.select(dates.date_confidence(F.col("d"), dt.date(2024, 2, 1))).collect()]
    assert got == [0.9, 0.7, 0.5, 0.0]


@pytest.mark.parametrize("raw,day_first,expected", [
    ("Date: 1/12/24", False, dt.date(2024, 1, 12)),
    ("Date: 25/03/24", False, None),
    ("Date: 25/03/24", True, dt.date(2024, 3, 25)),
])
def test_labelled_date(spark, raw, day_first, expected):
    assert one(spark, raw, lambda c: dates.labelled_date(c, day_first=day_first)) == expected


def test_find_ampm_times(spark):
    text = "10:05 AM then 12 am, 9PM, 13:00 pm and 7:60 AM; 4 Am"
    assert one(spark, text, times.find_ampm_times) == ["10:05:00", "00:00:00", "21:00:00"]


@pytest.mark.parametrize("raw,expected", [
    ("7:45", "19:45:00"), ("07:45", "19:45:00"), ("8:00", "08:00:00"), ("9 PM", "21:00:00"),
    ("12:15 AM", "00:15:00"), ("13:30 PM", "13:30:00"), ("6.26 AM", "06:26:00"), ("x", None), ("25:00", None),
])
def test_parse_time(spark, raw, expected):
    assert one(spark, raw, times.parse_time) == expected


def test_shift_times_one_marker_per_token(spark):
    assert one(spark, "Start 5:30 PM", times.shift_times) == ["17:30:00"]
    assert one(spark, "7 AM to 3:15 pm, lunch 12.30", times.shift_times) == ["07:00:00", "15:15:00", "12:30:00"]


@pytest.mark.parametrize("raw,value,unit", [
    ("drove 120 miles", 120.0, "miles"), ("Miles Driven: 80.5", 80.5, "miles"), ("Distance: -5 then 42 km", 42.0, "km"),
    ("Distance: 1200", None, None), ("km: 33", 33.0, "km"),
])
def test_distance_spec(spark, raw, value, unit):
    df = fields.apply_specs(spark.createDataFrame([(raw,)], "text string"), "text", [fields.DISTANCE]).first()
    assert (df["distance"], df["distance_unit"]) == (value, unit)


@pytest.mark.parametrize("raw,value,unit", [
    ("Fuel: 12.5", 12.5, "gallons"), ("20 L diesel", 20.0, "litres"), ("litres: 60.6", 60.6, "litres"),
    ("Fuel: 150", None, None),
])
def test_fuel_spec(spark, raw, value, unit):
    df = fields.apply_specs(spark.createDataFrame([(raw,)], "text string"), "text", [fields.FUEL]).first()
    assert (df["fuel"], df["fuel_unit"]) == (value, unit)


def test_invoice_spec_requires_number(spark):
    rows = [(1, "INVOICE\nInvoice Number: INV-7\nAmount Due: $1,234.50"), (2, "Invoice Number:\nTotal: 3")]
    out = documents.extract_invoice_fields(spark.createDataFrame(rows, "image_id long, text string")).collect()
    assert [(r.image_id, r.invoice_number, r.amount) for r in out] == [(1, "INV-7", 1234.5)]


def test_split_entries_keeps_leading_text(spark):
    text = "Driver: A B\nDate: 01/02/2024\nx\nDate: 01/03/2024\ny"
    out = documents.split_entries(spark.createDataFrame([(1, text)], "image_id long, text string")).collect()
    # A block starts at the date itself, so a label written before it stays with the previous block.
    assert [r.block for r in out] == ["Driver: A B\nDate: 01/02/2024\nx\nDate:", "01/03/2024\ny"]


def test_split_entries_by_driver_lines(spark):
    text = "head\nDriver: A\nstuff\nname: B\nmore"
    out = documents.split_entries(spark.createDataFrame([(1, text)], "image_id long, text string")).collect()
    assert [r.block for r in out] == ["head\nDriver: A\nstuff", "name: B\nmore"]
