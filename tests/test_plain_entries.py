"""Entries by the plain rules. All names, places, vehicles and sheets are made up for the tests."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from sheetwise import jobs
from sheetwise.plans import entries, plain_entries
from sheetwise.sources.lexicon import Lexicon

AS_OF = dt.date(2024, 2, 1)
LEXICON = Lexicon(
    values={"person": [("Ana Lopez", 1), ("Bo Chen", 2)], "vehicle": [("12345", 1), ("KX204", 2)],
            "location": [("Canal Plaza", 1), ("North Depot", 2), ("Élan Mill", 3)]},
    aliases={"location": [("N. Depot", "North Depot", 1), ("Date", "", 2)], "person": [("Name", "", 1)]})
FIELDS = ("driver_name", "log_date", "vehicle_id", "start_time", "end_time", "start_location", "end_location", "miles_driven")


def parsed(spark, *texts):
    docs = spark.createDataFrame([(i, f"{i}.jpg", text, 0.8) for i, text in enumerate(texts)],
                                 "image_id long, source_file string, text string, ocr_confidence double")
    return plain_entries.parse_entries(docs, LEXICON, AS_OF).orderBy("image_id").collect()


@pytest.mark.parametrize("text, expected", [
    ("Driver: Anna Lopes\nDate: 01/15/2024\nTruck: KX204\nStart Time: 5:30 AM\nEnd Time: 9 PM\nFrom: North Depo,\nTo: Canal Plasa\n"
     "Distance: 4000", ("Ana Lopez", dt.date(2024, 1, 15), "KX204", "05:30:00", None, "North Depot", "Canal Plaza", 4000.0)),
    # A known mistake gives the start alone; numbers are not repaired; a number that isn't a known vehicle still counts.
    ("Operator: Zed\nN. Depot to Canal Plaza 1O:15 and 7.45\n987654",
     ("Zed", AS_OF, "987654", "07:45:00", None, "North Depot", None, None)),
    # Places that no lexicon entry resembles are kept as written; a month in lower case isn't read.
    ("Driver: Bo Chen\n5 mar 2024\nFrom: Quuxby.\nTo: Zzyzx;", ("Bo Chen", AS_OF, None, None, None, "Quuxby", "Zzyzx", None)),
    ("Name: Bo Chen\nélan mill, later canal plaza", ("Bo Chen", AS_OF, None, None, None, "Élan Mill", "Canal Plaza", None)),
])
def test_fields_of_a_sheet(spark, text, expected):
    [row] = parsed(spark, text)
    [entry] = row["entries"]
    assert tuple(entry[c] for c in FIELDS) == expected
    assert row["ocr_confidence"] == 0.8 and entry["entry_confidence"] is None


def test_blocks_without_driver_and_date_are_only_noted(spark):
    junk, empty, missing = parsed(spark, "12 34\n##", "", None)
    assert junk["entries"] == [] and junk["processing_notes"] == "Could not parse entry 1 - insufficient data"
    assert [r["entries"] for r in (empty, missing)] == [[], []]
    [two] = parsed(spark, "Driver: Bo Chen\nDate: 01/10/2024\nFrom: North Depot\nDriver: Ana Lopez\nDate: 01/11/2024")
    assert [e["driver_name"] for e in two["entries"]] == ["Bo Chen", "Ana Lopez"]
    assert two["processing_notes"] == "Successfully parsed entry 1; Successfully parsed entry 2"


def folded(places, keep_end):
    start = end = None
    for role, place in places:
        if role == "start" or start is None:
            start = place
        elif not (keep_end and role is None and end is not None):
            end = place
    return start, end


@pytest.mark.parametrize("keep_end", [False, True])
def test_routes_fold_like_a_loop_over_their_places(spark, keep_end):
    cases = [[(role, f"{role}{i}") for i, role in enumerate(roles)]
             for n in range(5) for roles in itertools.product(("start", "end", None), repeat=n)]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "id int, places array<struct<role:string,place:string>>")
    got = rows.select("id", plain_entries.fold_route(F.col("places"), keep_end).alias("r")).orderBy("id").collect()
    assert [tuple(r["r"]) for r in got] == [folded(c, keep_end) for c in cases]


def test_every_recognised_document_has_a_row(spark, data_root):
    folder = f"{data_root}/odd"
    got = jobs.parse_entries_basic(spark, folder)
    assert got.count() == jobs.current_documents(spark, folder).count() == got.select("image_id").distinct().count()
    assert got.filter(F.size("entries") > 0).count() > 0


def test_names_are_looked_up_in_few_python_steps(spark):
    docs = spark.createDataFrame([("a", "a.jpg", "Driver: Jo Doe", 0.9)], "image_id string, source_file string, text string, ocr_confidence double")
    plan = plain_entries.parse_entries(docs, LEXICON, AS_OF)._jdf.queryExecution().optimizedPlan().toString()
    # Cutting the shifts, all lookups in the text, and the route's places: every further step holds a worker more per core.
    assert plan.count("ArrowEvalPython") == 3


def test_notes_and_counts_come_from_one_parse(spark):
    docs = spark.createDataFrame([("a", "a.jpg", "Driver: Jo Doe", 0.9), ("b", "b.jpg", "", 0.5)],
                                 "image_id string, source_file string, text string, ocr_confidence double")
    notes = entries.document_notes(docs, LEXICON, AS_OF)
    assert notes._jdf.queryExecution().optimizedPlan().toString().count("posexplode") == 1
    assert [(r["image_id"], r["blocks"], r["accepted_entries"]) for r in notes.orderBy("image_id").collect()] == [("a", 1, 1), ("b", 0, 0)]
