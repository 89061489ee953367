"""Reports read back, conversions by name, and invoice customers resolved through a lexicon."""

import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sheetwise import jobs
from sheetwise.operators import documents, exports
from sheetwise.plans import reports
from sheetwise.tables import read_table

# Made up to hold everything that CSV readers trip over.
ODD_TEXTS = ['a,b', 'say "hi"', 'back\\slash', 'two\nlines', 'win\r\nlines', 'old\rmac', ' outer ', 'null', 'NaN', '#x', "'", '""',
             'é ü', '007', '-', '\\', '\\"', '2024-01-05', ' ', '\t']


def counted(df):
    return Counter(map(tuple, df.collect()))


def results_file(path, *notes, source="s.jpg"):
    entries = [{"driver_name": n, "notes": n, "vehicle_id": "0042", "log_date": "2024-01-05", "miles_driven": 0.1 + i}
               for i, n in enumerate(notes)]
    return path, json.dumps({"results": [{"source_file": source, "extraction_date": "2024-02-01", "entries": entries}]})


@pytest.fixture
def files(spark):
    rows = [results_file("/a/driver_logs_1.json", *ODD_TEXTS, "", None), results_file("/b/driver_logs_1.json", "other"),
            results_file("/a/driver_logs_20240101.json", "late"), ("/a/driver_logs_3.json", "{broken"),
            results_file("/a/else.json", "x"), results_file("/a/driver_logs_4.json")]
    times = F.expr("timestamp'2024-01-01' + make_interval(0, 0, 0, file_id)")
    return (spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "file_id int, path string, content string")
            .withColumn("modification_time", times))


def test_csv_comes_back_unchanged(spark, files):
    flat = exports.convert_result_exports(files)
    back = reports.write_entries_csv(flat, tempfile.mkdtemp(prefix="sheetwise-csv-") + "/out")
    assert back.columns == [*exports.FLAT_ENTRY_COLUMNS, "labor_name", "export_name"]
    emptied = flat.select(*[F.when(F.col(c).cast("string") != "", F.col(c)).alias(c) for c in back.columns])
    assert counted(back) == counted(emptied)


def test_exports_are_converted_alike_however_they_are_chosen(files):
    def convert(**choice):
        out = tempfile.mkdtemp(prefix="sheetwise-convert-")
        return reports.convert_exports(reports.choose_exports(files, **choice), out)

    every = convert(pattern="driver_logs").collect()
    assert {r["reason"] for r in every if r["path"] == "/a/driver_logs_3.json"} == {"malformed"}
    assert Counter(r["path"] for r in every) == {
        "/a/driver_logs_1.json": len(ODD_TEXTS) + 2, "/b/driver_logs_1.json": 1, "/a/driver_logs_20240101.json": 1,
        "/a/driver_logs_3.json": 1}
    assert {r["export_name"] for r in every} == {"driver_logs_1", "driver_logs_20240101", "driver_logs_3"}
    named = convert(name="driver_logs_1.json").collect()
    assert Counter(named) == Counter(r for r in every if r["export_name"] == "driver_logs_1")
    assert convert(latest=True).count() == 0
    assert convert(pattern="nothing").count() == 0
    with pytest.raises(ValueError):
        reports.choose_exports(files, name="a", latest=True)


def test_reports_are_replaced_together(files):
    out = tempfile.mkdtemp(prefix="sheetwise-report-")
    first, second = reports.write_entry_report(files, out), reports.write_entry_report(files.limit(2), out)
    assert counted(first.filter("dataset = 'entries'").drop("dataset", "metric", "value")) == \
        counted(exports.convert_result_exports(files))
    totals = {r["export_name"]: r["value"] for r in second.filter("metric = 'Total Records'").collect()}
    entries = Counter(r["export_name"] for r in second.filter("dataset = 'entries'").collect())
    assert totals == entries


def test_visit_report_holds_detail_and_summary(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    report = jobs.write_visit_report(spark, root).cache()
    summary = report.filter("dataset = 'summary'").select("section", "rank", "metric", "value")
    expected = exports.build_visit_report(read_table(spark, root, "export_files"))
    assert counted(summary) == counted(expected) == counted(jobs.build_visit_report(spark, root))
    newest = jobs.latest_export(spark, root).filter("kind = 'visits'").select("path")
    visits = jobs.read_visits_json(spark, root).join(newest, "path", "left_semi").select(*exports.FLAT_VISIT_COLUMNS)
    assert counted(report.filter("dataset = 'visits'").select(*exports.FLAT_VISIT_COLUMNS)) == counted(visits)
    none = read_table(spark, root, "export_files").limit(0)
    assert reports.write_visit_report(none, tempfile.mkdtemp(prefix="sheetwise-report-")).count() == 0


def test_invoices_are_totalled_by_the_customer_that_is_meant(spark):
    values = spark.createDataFrame([("location", "Old Mill", 1), ("location", "OLD mill", 2), ("person", "Quarry", 1)],
                                   "kind string, value string, priority int")
    aliases = spark.createDataFrame([("location", "Old Mil", "Old Mill", 1), ("location", "Qry", "Quarry", 2),
                                     ("location", "Junk", "", 3)], "kind string, alias string, value string, priority int")
    bills = [("Bill To: OLD MILL", "10"), ("bill to  old  mil ", "1,005.5"), ("Bill To: qry", None), ("Bill To: Junk", "1"),
             ("Bill To:", "7"), ("", "8")]
    texts = [(i, f"INVOICE\nInvoice Number: A-{i}\n{bill}\n" + (f"Amount Due: ${amount}" if amount else ""))
             for i, (bill, amount) in enumerate(bills)]
    got = documents.invoice_totals_by_customer(spark.createDataFrame(texts, "image_id long, text string"), values, aliases)
    assert set(map(tuple, got.collect())) == {("Old Mill", True, 2, 1015.5), ("Quarry", False, 1, None), ("Junk", False, 1, 1.0)}
