"""Shifts cut line by line, filters on extracted visits, and lexicons of any size."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sheetwise import jobs
from sheetwise.functions import lexmatch
from sheetwise.functions.shifts import split_shifts
from sheetwise.operators import documents

FIRST = "Driver: A B\nDate: 1/2/24\nStart Time: 6:00\nFrom: X\nNotes: none"
NEXT = "Date: 1/3/24\nTruck: 7\nStart Time: 7:00\nFrom: Y"


@pytest.mark.parametrize("text,shifts", [
    (FIRST, [FIRST]),
    (f"﻿{FIRST}\r\n\n{FIRST}", [f"﻿{FIRST}", FIRST]),
    (f"{FIRST}\n{NEXT}", [FIRST, NEXT]),
    # The first shift has no date; the second begins at its own.
    (f"Driver: A B\nStart Time: 6:00\nFuel: 3\n{NEXT}", ["Driver: A B\nStart Time: 6:00\nFuel: 3", NEXT]),
    # A date below the only shift belongs to it.
    ("Driver: A B\nStart Time: 6:00\nFrom: X\nDate: 1/2/24\nsigned", ["Driver: A B\nStart Time: 6:00\nFrom: X\nDate: 1/2/24\nsigned"]),
    ("DRIVER LOG\nDriver Name: A B\nLabor Name: C D\nDate: 1/2/24", ["DRIVER LOG\nDriver Name: A B\nLabor Name: C D\nDate: 1/2/24"]),
    ("", []), (None, None), (" \n ", []),
])
def test_a_line_that_repeats_something_begins_a_shift(text, shifts):
    assert split_shifts(text) == shifts


def test_sheets_of_one_shift_give_one_entry_with_the_written_driver_and_date(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    label = r"(?im)^[\s﻿]*(?:driver|operator|employee)(?: name)?[ \t]*:"
    single = jobs.current_documents(spark, root).filter(
        (F.regexp_count("text", F.lit(label)) == 1) & (F.regexp_count("text", F.lit(r"(?im)^[ \t]*start time[ \t]*:")) <= 1)
        & (F.regexp_count("text", F.lit(r"(?im)^[ \t]*date[ \t]*:")) == 1))
    entries = jobs.parse_entries(spark, root).join(single.select("image_id"), "image_id").collect()
    assert len(entries) > 50 and all(len(r["entries"]) == 1 for r in entries)
    assert not [r for r in entries if r["entries"][0]["date_imputed"] or r["entries"][0]["driver_name"] == "Unknown Driver"]


def test_visits_can_be_filtered_by_every_column(spark, data_root):
    visits = jobs.extract_visits(spark, os.path.join(data_root, "sf0.001"))
    rows = visits.collect()
    for column in visits.columns:
        value = Counter(r[column] for r in rows if r[column] is not None).most_common()[-1][0]
        got = visits.filter(F.col(column) == F.lit(value)).collect()
        assert Counter(got) == Counter(r for r in rows if r[column] == value), column


@pytest.mark.parametrize("date,expected", [("26/10/23", "2023-10-26"), ("10/26/23", "2023-10-26"), ("2023/10/26", "2023-10-26")])
def test_form_dates_are_read_in_any_order(spark, data_root, date, expected):
    form = f"Driver's Daily Time Log\nDriver Name: A B\nLabor Name: C\nDate: {date}\nTime Arrived  Time Departed\n9:00 AM Old Mill 9:30 AM"
    docs = spark.createDataFrame([(1, "a.jpg", form)], "image_id long, source_file string, text string")
    lexicon = jobs.load_lexicon(spark, os.path.join(data_root, "sf0.001"))
    visit = jobs.visits.extract_visits(docs, lexicon, jobs.AS_OF).first()
    assert (str(visit["log_date"]), visit["date_imputed"], visit["driver_name"]) == (expected, False, "A B")


def test_texts_are_searched_for_many_aliases_at_once(spark):
    entries = [(f"alias{i}x", f"value {i}", i) for i in range(100_000)]
    docs = spark.createDataFrame([("see ALIAS99999X and alias500x",), ("alias",), ("",), (None,)], "text string")
    hits = [r["hit"] for r in docs.select(lexmatch.first_contained(F.col("text"), entries, True).alias("hit")).collect()]
    assert [h and tuple(h) for h in hits] == [("alias500x", "value 500", 500), None, None, None]


def test_unlabelled_texts_are_cut_at_their_dates(spark):
    text = "log of 01/02/2024 went well\nand 01/03/2024 too"
    docs = spark.createDataFrame([(text,)], "text string")
    assert docs.select(documents.shift_array(F.col("text"))).first()[0] == ["log of 01/02/2024 went well\nand", "01/03/2024 too"]
