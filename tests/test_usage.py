"""Monitoring the recogniser and the vehicles. Calls and entries are made up for the tests unless read from a table."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from helpers import duck_rows, rows_of

from sheetwise import jobs
from sheetwise.operators import exports, recognitions
from sheetwise.streaming import intake


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backlog_matches_its_sql(spark, data_root, folder):
    got = rows_of(jobs.recognition_backlog(spark, f"{data_root}/{folder}"))
    assert got == duck_rows(f"{data_root}/{folder}", recognitions.RECOGNITION_BACKLOG_SQL)
    assert {r[3] for r in got} == {"never_tried", "failed"}


def test_calls_count_once_over_restarts(spark):
    schema = "image_id long, attempt int, recognized_at timestamp, error string"
    work = tempfile.mkdtemp(prefix="sheetwise-usage-")
    at = dt.datetime(2024, 1, 5, 12, tzinfo=dt.timezone.utc)
    first = [(1, 1, at, "Timeout: slow"), (1, 2, at, None), (2, 1, at, "Quota"), (1, 1, at, "Timeout: slow")]
    late = [(1, 1, at, "Timeout: slow"), (3, 1, at + dt.timedelta(days=1), None), (4, 2, at, "Timeout: a: b")]
    for rows in (first, late):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{work}/in")
        calls = intake.collect_calls(spark.readStream.schema(schema).parquet(f"{work}/in"), f"{work}/out", f"{work}/checkpoint")
    day, next_day = dt.date(2024, 1, 5), dt.date(2024, 1, 6)
    assert set(map(tuple, recognitions.recognition_usage(calls).collect())) == {
        (day, "Timeout", 2, 1), (day, "ok", 1, 1), (day, "Quota", 1, 0), (next_day, "ok", 1, 0)}


def test_usage_covers_all_calls(spark, data_root):
    root = f"{data_root}/odd"
    calls = {(r["image_id"], r["attempt"]): (r["recognized_at"].date(), (r["error"] or "").split(":")[0] if r["error"] is not None else "ok")
             for r in spark.read.parquet(f"{root}/ocr_results.parquet").collect()}
    got = {(r["day"], r["outcome"]): r["calls"] for r in jobs.recognition_usage(spark, root).collect()}
    assert got == Counter(calls.values())


def test_economy_uses_entries_with_both_measures(spark):
    day = dt.date(2024, 1, 31)
    rows = [("K1", day, 100.0, 5.0), ("K1", day, 50.0, None), ("K1", dt.date(2024, 1, 1), 5000.0, 10.0), ("K1", dt.date(2024, 2, 1), 9.0, 0.0),
            ("K2", day, None, None), (None, day, 1.0, 1.0), ("K2", None, 1.0, 1.0)]
    got = exports.vehicle_fuel_economy(spark.createDataFrame(rows, "vehicle_id string, log_date date, miles_driven double, fuel_used double"))
    assert set(map(tuple, got.collect())) == {("K1", dt.date(2024, 1, 1), 3, 150.0, 15.0, 20.0), ("K1", dt.date(2024, 2, 1), 1, 9.0, 0.0, None),
                                              ("K2", dt.date(2024, 1, 1), 1, 0.0, 0.0, None)}
