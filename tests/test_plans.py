"""The entry and visit branches on small invented sheets, and the JSON sinks read back by the readers.

All names, places, vehicles and sheets below are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sheetwise.operators import exports
from sheetwise.plans import entries, run, visits
from sheetwise.sources.lexicon import lexicon_from_frames

AS_OF = dt.date(2024, 2, 1)

FORM = """Driver's Daily Time Log
Driver Name: Ana Lopes
Labor Name: Bo Chen
Vehicle ID / Plate: 12345
Date: 01/15/2024
Time Arrived   Time Departed   Location & Purpose
8:00 AM   9:30 AM   Canal Plaza   1234567
10:00 AM   11:00 AM   North Depot
"""

FREE = """Driver: Ana Lopez
Canal Plaza 8:00 AM 9:00 AM
"""

FALLBACK = """-- 8:00 AM --
canal plaza
-- 9:15 AM --
"""

SHIFTS = """Driver: Bo Chen
Date: 01/10/2024
Truck: 12345
Start Time: 7:00 AM
End Time: 3:30 PM
From: North Depot
To: Canal Plaza
Distance: 120 miles
Fuel: 14 gallons
Remarks: steady traffic on the ring road
Date: 01/11/2024
Start Time: 6:45 AM
"""


@pytest.fixture(scope="module")
def lexicon(spark):
    values = spark.createDataFrame(
        [("person", "Ana Lopez", 1), ("person", "Bo Chen", 2), ("vehicle", "12345", 1),
         ("location", "Canal Plaza", 1), ("location", "North Depot", 2)], "kind string, value string, priority int")
    aliases = spark.createDataFrame([("location", "N. Depot", "North Depot", 1)],
                                    "kind string, alias string, value string, priority int")
    cats = spark.createDataFrame([("Canal Plaza", "Retail"), ("North Depot", "Depot")],
                                 "location string, category string")
    return lexicon_from_frames(values, aliases, cats)


def docs_of(spark, texts):
    rows = [(i + 1, f"sheet_{i + 1}.jpg", t, 0.9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "image_id bigint, source_file string, text string, ocr_confidence double")


def test_visits_by_method(spark, lexicon):
    out = visits.extract_visits(docs_of(spark, [FORM, FREE, FALLBACK, "nothing here"]), lexicon, AS_OF)
    rows = {(r["image_id"], r["visit_sequence"]): r for r in out.collect()}
    assert sorted(rows) == [(1, 1), (1, 2), (2, 1), (3, 1)]
    first = rows[(1, 1)]
    assert (first["method"], first["driver_name"], first["labor_name"], first["vehicle_id"]) == \
        ("form", "Ana Lopez", "Bo Chen", "12345")
    assert first["log_date"] == dt.date(2024, 1, 15) and not first["date_imputed"]
    assert (first["location"], first["location_category"], first["notes"]) == ("Canal Plaza", "Retail", "1234567")
    assert (first["arrival_time"], first["departure_time"]) == ("08:00:00", "09:30:00")
    assert (rows[(1, 2)]["location"], rows[(1, 2)]["location_category"]) == ("North Depot", "Depot")
    free = rows[(2, 1)]
    assert (free["method"], free["location"], free["arrival_time"], free["departure_time"]) == \
        ("free_text", "Canal Plaza", "08:00:00", "09:00:00")
    assert free["notes"] == "Extracted from sheet_2.jpg"
    fb = rows[(3, 1)]
    assert (fb["method"], fb["location"], fb["arrival_time"], fb["departure_time"]) == \
        ("fallback", "Canal Plaza", "08:00:00", "09:15:00")
    assert fb["notes"].endswith("(fallback method)")
    assert fb["driver_name"] == "Unknown Driver" and fb["date_imputed"]


def test_visit_count_by_category_only_counts_forms(spark, lexicon):
    out = visits.stops_per_driver_category(docs_of(spark, [FORM, FREE, FALLBACK]), lexicon, AS_OF)
    assert sorted(tuple(r) for r in out.collect()) == [("Ana Lopez", "Depot", 1), ("Ana Lopez", "Retail", 1)]


def test_entries_split_score_and_nest(spark, lexicon):
    out = entries.parse_entries(docs_of(spark, [SHIFTS, ""]), lexicon, AS_OF).collect()
    by_id = {r["image_id"]: r for r in out}
    assert set(by_id) == {1, 2}
    assert by_id[2]["entries"] == []
    first, second = by_id[1]["entries"]
    assert (first["driver_name"], first["log_date"], first["vehicle_id"]) == ("Bo Chen", dt.date(2024, 1, 10), "12345")
    assert (first["start_location"], first["end_location"]) == ("North Depot", "Canal Plaza")
    assert (first["miles_driven"], first["fuel_used"]) == (120.0, 14.0)
    assert second["log_date"] == dt.date(2024, 1, 11)
    notes = by_id[1]["processing_notes"].split("; ")
    assert [n.split(":")[0] for n in notes] == ["Entry 1", "Entry 2"]
    assert 0.0 <= by_id[1]["ocr_confidence"] <= 1.0
    assert all(0.3 <= e["entry_confidence"] <= 1.0 for e in by_id[1]["entries"])


def test_each_shift_keeps_its_own_driver_and_date(spark, lexicon):
    sheets = ["Driver: Bo Chen\nDate: 19/11/23\nTruck: 12345\nLabor Name: Ana Lopez\nDriver: Ana Lopez\nDate: 5/12/23\n",
              "Driver: Ana Lopez\nDate: 11/9/23\nDriver: Bo Chn\nLabor Name: Ana Lopez\nDate: 11/10/2023\nMiles Driven: 20.5"]
    found = {r["image_id"]: [(e["driver_name"], e["log_date"]) for e in r["entries"]]
             for r in entries.parse_entries(docs_of(spark, sheets), lexicon, AS_OF).collect()}
    assert found == {1: [("Bo Chen", dt.date(2023, 11, 19)), ("Ana Lopez", dt.date(2023, 12, 5))],
                     2: [("Ana Lopez", dt.date(2023, 11, 9)), ("Bo Chen", dt.date(2023, 11, 10))]}


def test_results_export_round_trip(spark, lexicon):
    docs = docs_of(spark, [SHIFTS, "nothing to read"])
    parsed = entries.parse_entries(docs, lexicon, AS_OF)
    envelopes = run.results_envelopes(parsed, dt.datetime(2024, 2, 1, 12, 0, 0))
    out = tempfile.mkdtemp(prefix="sheetwise-export-") + "/results"
    run.write_envelopes(envelopes, out)
    files = []
    for root, _, names in os.walk(out):
        for name in names:
            if name.startswith("part-"):
                export = os.path.basename(root).split("=", 1)[1]
                with open(os.path.join(root, name), encoding="utf-8") as fh:
                    files.append((len(files) + 1, f"/exports/run_1/{export}", dt.datetime(2024, 2, 1), fh.read()))
    assert files
    table = spark.createDataFrame(files, "file_id bigint, path string, modification_time timestamp, content string")
    flat = exports.convert_result_exports(table).collect()
    drivers = sorted(r["driver_name"] for r in flat)
    assert drivers == ["Bo Chen", "No data extracted", "Unknown Driver"]
    totals = exports.result_totals(table).collect()
    assert sum(r["entries"] for r in totals) == 2
    assert all(r["stored_entries"] == r["entries"] for r in totals)
    for _, _, _, content in files:
        assert json.loads(content)["metadata"]["pipeline_version"] == run.RESULTS_VERSION


def test_visits_are_looked_up_in_one_python_step(spark, lexicon):
    docs = spark.createDataFrame([(1, "a.jpg", FORM), (2, "b.jpg", FREE), (3, "c.jpg", FALLBACK)],
                                 "image_id bigint, source_file string, text string")
    found = visits.extract_visits(docs, lexicon, AS_OF)
    # Every further step holds a worker more per core.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {(r["image_id"], r["method"]) for r in found.collect()} == {(1, "form"), (2, "free_text"), (3, "fallback")}
