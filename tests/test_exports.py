"""Export jobs against brute-force Python readings of the same files, on the real tables and the odd copy."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sheetwise import jobs
from sheetwise.operators import exports

FOLDERS = ["sf0.01", "odd"]
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
FLAT = ["driver_name", "log_date", "vehicle_id", "start_time", "end_time", "start_location", "end_location",
        "miles_driven", "fuel_used", "notes", "extraction_status", "error_reason"]


def iso(v):
    if not isinstance(v, str) or not ISO.match(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def text(v):
    return v if isinstance(v, str) else None


def files_of(root):
    table = pq.read_table(os.path.join(root, "export_files.parquet")).to_pylist()
    out = []
    for f in table:
        try:
            doc = json.loads(f["content"], parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            doc = None
        out.append((f, doc))
    return out


def accepted(doc):
    if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
        return False
    return all(isinstance(r, dict) and iso(r.get("extraction_date")) is not None for r in doc["results"])


def norm(v):
    return round(v, 9) if isinstance(v, float) and not math.isnan(v) else v


@pytest.mark.parametrize("folder", FOLDERS)
def test_flat_entries_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    expected = []
    for f, doc in files_of(root):
        if not accepted(doc):
            continue
        name = f["path"].rsplit("/", 1)[-1]
        name = name[:-5] if name.endswith(".json") else name
        for r in doc["results"]:
            for e in r.get("entries") or []:
                e = e if isinstance(e, dict) else {}
                row = [name, text(r.get("source_file")), iso(r.get("extraction_date")), num(r.get("ocr_confidence"))]
                for c in FLAT:
                    v = e.get(c)
                    if c == "log_date":
                        row.append(iso(v))
                    elif c in ("miles_driven", "fuel_used"):
                        row.append(num(v))
                    elif c == "extraction_status":
                        row.append(text(v) if v is not None else "success")
                    else:
                        row.append(text(v))
                row += [text(r.get("processing_notes")), text(e.get("labor_name"))]
                expected.append(tuple(norm(v) for v in row))
    got = [tuple(norm(v) for v in r) for r in jobs.convert_result_exports(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_read_visits_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    expected = []
    for f, doc in files_of(root):
        if not isinstance(doc, dict) or not isinstance(doc.get("visits"), list):
            continue
        for v in doc["visits"]:
            v = v if isinstance(v, dict) else {}
            seq = v.get("visit_sequence")
            expected.append((f["path"], text(v.get("source_image")), text(v.get("driver_name")),
                             text(v.get("labor_name")), iso(v.get("log_date")), text(v.get("location")),
                             text(v.get("location_category")), text(v.get("arrival_time")),
                             text(v.get("departure_time")), text(v.get("vehicle_id")),
                             seq if isinstance(seq, int) and not isinstance(seq, bool) else None,
                             text(v.get("notes"))))
    got = [tuple(r) for r in jobs.read_visits_json(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_entry_summary_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    flat = jobs.convert_result_exports(spark, root).collect()
    groups = {}
    for r in flat:
        groups.setdefault(r["export_name"], []).append(r)
    expected = []
    for name, rows in groups.items():
        confs = [r["ocr_confidence"] for r in rows if r["ocr_confidence"] is not None]
        metrics = {
            "Total Records": len(rows),
            "Successful Extractions": sum(r["extraction_status"] != "failed" for r in rows),
            "Failed Extractions": sum(r["extraction_status"] == "failed" for r in rows),
            "Unique Drivers": len({r["driver_name"] for r in rows if r["driver_name"] is not None}),
            "Unique Vehicles": len({r["vehicle_id"] for r in rows if r["vehicle_id"] is not None}),
            "Total Miles": sum(r["miles_driven"] for r in rows if r["miles_driven"] is not None),
            "Total Fuel (gallons)": sum(r["fuel_used"] for r in rows if r["fuel_used"] is not None),
            "Average OCR Confidence": sum(confs) / len(confs) if confs else None,
        }
        expected += [(name, k, None if v is None else round(float(v), 6)) for k, v in metrics.items()]
    got = [(r[0], r[1], None if r[2] is None else round(r[2], 6)) for r in jobs.entry_summary(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_visit_counts_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    visits = jobs.read_visits_json(spark, root).collect()
    expected = []
    for path in {v["path"] for v in visits}:
        for section, col in (("driver", "driver_name"), ("category", "location_category"), ("location", "location")):
            counts = {}
            for v in visits:
                if v["path"] == path and v[col] is not None:
                    counts[v[col]] = counts.get(v[col], 0) + 1
            ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
            expected += [(path, section, k, n, i) for i, (k, n) in enumerate(ranked, start=1)]
    got = [tuple(r) for r in jobs.visit_counts(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_people_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    people = {}
    for r in jobs.convert_result_exports(spark, root).collect():
        if r["extraction_status"] == "failed":
            continue
        drivers, labour = people.setdefault((r["export_name"], r["source_file"]), (set(), set()))
        if r["driver_name"] is not None:
            drivers.add(r["driver_name"])
        if r["labor_name"]:
            labour.add(r["labor_name"])
    expected = [(e, s, sorted(d), sorted(lab)) for (e, s), (d, lab) in people.items()]
    got = [(r[0], r[1], list(r[2]), list(r[3])) for r in jobs.distinct_people(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_driver_names_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    names = {r["driver_name"] for r in jobs.convert_result_exports(spark, root).collect()
             if r["driver_name"] not in (None, "", "Unknown Driver") and r["extraction_status"] != "failed"}
    got = [r[0] for r in jobs.audit_driver_names(spark, root).collect()]
    assert got == sorted(names, key=lambda s: s.encode("utf-8"))


def numbered(root):
    """Flat entries with their 1-based position in their result's entries, read straight from the files."""
    rows = []
    for f, doc in files_of(root):
        if not accepted(doc):
            continue
        name = f["path"].rsplit("/", 1)[-1]
        name = name[:-5] if name.endswith(".json") else name
        for r in doc["results"]:
            for no, e in enumerate(r.get("entries") or [], start=1):
                e = e if isinstance(e, dict) else {}
                rows.append((name, text(r.get("source_file")), no, e, num(r.get("ocr_confidence"))))
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_entries_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    expected = []
    for name, source, no, e, conf in numbered(root):
        driver = text(e.get("driver_name"))
        v = []
        if driver is None or re.sub(r"^\s+|\s+$", "", driver) == "":
            v.append("driver_name")
        if iso(e.get("log_date")) is None:
            v.append("log_date")
        if conf is not None and not 0.0 <= conf <= 1.0:
            v.append("ocr_confidence")
        expected.append((name, source, no, not v, v))
    got = [(r[0], r[1], r[2], r[3], list(r[4])) for r in jobs.validate_entries(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_null_implausible_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    expected = []
    for name, source, no, e, _ in numbered(root):
        miles, fuel = num(e.get("miles_driven")), num(e.get("fuel_used"))
        expected.append((name, source, no, miles if miles is not None and 0 <= miles <= 1000 else None,
                         fuel if fuel is not None and 0 <= fuel <= 100 else None))
    got = [tuple(r) for r in jobs.null_implausible(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_vehicle_ids_and_categories_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    raws = {r["vehicle_id"] for r in jobs.convert_result_exports(spark, root).collect() if r["vehicle_id"] is not None}
    expected = sorted((raw, re.sub(r"\s", "", raw).upper()) for raw in raws)
    assert sorted(tuple(r) for r in jobs.normalize_vehicle_ids(spark, root).collect()) == expected
    cats = {r["location"]: r["category"]
            for r in pq.read_table(os.path.join(root, "location_categories.parquet")).to_pylist()}
    places = {r["location"] for r in jobs.read_visits_json(spark, root).collect() if r["location"] is not None}
    expected = sorted((p, cats.get(p, "Other")) for p in places)
    assert sorted(tuple(r) for r in jobs.categorize_locations(spark, root).collect()) == expected


def test_a_file_is_one_json_value(spark):
    cases = {
        '{"results": []}': ("ok", 0), ' {"results": [{}, {}]}\n': ("ok", 2), '{"visits": []}': ("no_results", None),
        '{"results": [{}], "a": 1, "a": 2}': ("ok", 1), '{"results": {"a": 1}}': ("no_results", None),
        '{"results": "[1]"}': ("no_results", None), '[{"results": []}]': ("no_results", None), "5": ("no_results", None),
        '{"results": []}{"results": []}': ("malformed", None), '{"results": []} x}': ("malformed", None),
        '{"results": []}, {"results": []}': ("malformed", None), '1, "b": 2': ("malformed", None),
        "1],[2": ("malformed", None), "{'results': []}": ("malformed", None), '{"results": [NaN]}': ("malformed", None),
        '{"results": [': ("malformed", None), "": ("malformed", None), None: ("malformed", None),
    }
    files = spark.createDataFrame([(text or str(text), dt.datetime(2024, 1, 1), text) for text in cases],
                                  "path string, modification_time timestamp, content string")
    got = {r["path"]: (r["status"], r["results"]) for r in exports.read_results_json(files).collect()}
    assert got == {text or str(text): expected for text, expected in cases.items()}


def test_a_large_export_is_read(spark):
    entry = '{"source_file": "a.jpg", "processing_notes": "' + "n" * 2000 + '"}'
    content = F.concat(F.lit('{"results": ['), F.repeat(F.lit(entry + ", "), 74_999), F.lit(entry + "]}"))
    files = spark.range(1).select(F.lit("a.json").alias("path"), F.lit(dt.datetime(2024, 1, 1)).alias("modification_time"),
                                  content.alias("content"))
    assert [tuple(r) for r in exports.read_results_json(files).collect()] == [("a.json", "ok", 75_000)]
