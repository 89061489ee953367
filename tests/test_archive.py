"""Jobs over archived visits against SQL and against plain loops. Drivers, sheets and places are made up for the tests."""

import datetime as dt
import json
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from helpers import duck_rows, rows_of
from pyspark.sql import functions as F

from sheetwise import jobs
from sheetwise.operators import archive, exports
from sheetwise.plans import groups, reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.resubmitted_sheets, archive.RESUBMITTED_SHEETS_SQL), (jobs.vehicle_conflicts, archive.VEHICLE_CONFLICTS_SQL),
    (jobs.leg_travel_times, archive.LEG_TRAVEL_TIMES_SQL), (jobs.visit_durations, archive.VISIT_DURATIONS_SQL)])
def test_jobs_match_their_sql(spark, data_root, job, sql, folder):
    got = rows_of(job(spark, f"{data_root}/{folder}"))
    assert got and got == duck_rows(f"{data_root}/{folder}", sql)


def test_newest_export_of_a_sheet_replaces_it(spark, data_root):
    root = f"{data_root}/sf0.001"
    archived, files = jobs.archived_visits(spark, root), jobs.export_files(spark, root)
    # Made up: an export of two archived sheets and a visit without an image, and an older one of the first sheet.
    first, second = [r[0] for r in archived.select("source_image").distinct().orderBy("source_image").limit(2).collect()]
    made = [(-1, "/x/driver_logs_visits_b.json", [first, second, second, None], dt.datetime(2030, 1, 2)),
            (-2, "/x/driver_logs_visits_a.json", [first, first], dt.datetime(2030, 1, 1))]
    rows = [(i, path, at, json.dumps({"metadata": {}, "visits": [{"source_image": s, "location": "Pier"} for s in images]}))
            for i, path, images, at in made]
    files = files.select("file_id", "path", "modification_time", "content")
    files = files.union(spark.createDataFrame(rows, files.schema))
    out = tempfile.mkdtemp(prefix="sheetwise-merge-")
    merged = reports.merge_exports(archived, files, out).cache()
    places = {}
    exported = exports.read_visits_json(files, "modification_time", "file_id").collect()
    for r in exported:
        place = r["modification_time"], r["path"], r["file_id"]
        places[r["source_image"]] = max(place, places.get(r["source_image"], place))
    columns = ["path", *exports.FLAT_VISIT_COLUMNS]
    expected = [tuple(r[c] for c in columns) for r in exported if r["source_image"] is not None
                and (r["modification_time"], r["path"], r["file_id"]) == places[r["source_image"]]]
    expected += [(None, *[r[c] for c in columns[1:]]) for r in archived.collect() if r["source_image"] not in places]
    assert Counter(map(tuple, merged.collect())) == Counter(expected)
    assert merged.filter("location = 'Pier'").count() == 3
    again = reports.merge_exports(merged.drop("path"), files, out)
    assert Counter(map(tuple, again.collect())) == Counter(expected)


def lowest(pairs):
    group = {n: n for pair in pairs for n in pair}
    for _ in group:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_connected_nodes_share_a_group(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 140)]
    pairs = [*chain, (7, 7), *[(rng.randrange(60), rng.randrange(60)) for _ in range(35)], (300, 299), (299, 300)]
    got = groups.connected(spark.createDataFrame(pairs, "a int, b int"))
    assert {r["node"]: r["group"] for r in got.collect()} == lowest(pairs)
    assert groups.connected(spark.createDataFrame([], "a int, b int")).count() == 0


def test_one_copy_of_each_sheet_stays(spark, data_root):
    visits = jobs.archived_visits(spark, f"{data_root}/sf0.01")
    out = tempfile.mkdtemp(prefix="sheetwise-archive-")
    cleaned = reports.store_archive(visits, out).cache()
    stops = defaultdict(set)
    for r in visits.collect():
        if None not in (r["driver_name"], r["log_date"], r["location"], r["arrival_time"]):
            stops[r["driver_name"], r["source_image"]].add((r["log_date"], r["location"], r["arrival_time"]))
    pairs = [((r[0], r[1]), (r[0], r[2])) for r in archive.resubmitted_sheets(visits).collect()]
    members = defaultdict(list)
    for sheet, group in lowest(pairs).items():
        members[group].append(sheet)
    kept = {s: min(m, key=lambda x: (-len(stops[x]), x[1])) for m in members.values() for s in m}
    gone = {s for s, k in kept.items() if s != k}
    assert gone
    assert Counter(map(tuple, cleaned.collect())) == Counter(
        tuple(r) for r in visits.collect() if (r["driver_name"], r["source_image"]) not in gone)
    removed = spark.read.parquet(f"{reports.newest_version(spark, out)}/removed")
    assert {(r["driver_name"], r["source_image"]): r["kept_image"] for r in removed.collect()} == {s: kept[s][1] for s in gone}
    assert archive.resubmitted_sheets(cleaned).isEmpty()


def test_hours_count_each_second_once(spark):
    rng = random.Random(5)
    times = [f"{h:02}:{m:02}:00" for h in range(24) for m in (0, 20, 40)] + [None, "24:00:00", "7:00", ""]
    rows = [(rng.choice(["Ana", "Bo", "Unknown Driver", None]), rng.choice([dt.date(2024, 1, 30), dt.date(2024, 1, 31), None]),
             rng.choice(times), rng.choice(times)) for _ in range(60)]
    worked = defaultdict(set)
    for name, day, *clock in rows:
        if name in ("Ana", "Bo") and day and all(t and len(t) == 8 and t < "24" for t in clock):
            start, end = [int(t[:2]) * 60 + int(t[3:5]) for t in clock]
            for minute in range(start, end + (1440 if end < start else 0)):
                worked[name, day + dt.timedelta(minute // 1440)].add(minute % 1440)
    entries = spark.createDataFrame(rows, "driver_name string, log_date date, start_time string, end_time string")
    got = {(r["driver_name"], r["day"]): round(r["hours"] * 60, 6) for r in archive.driver_hours(entries.union(entries)).collect()}
    assert got == {key: len(minutes) for key, minutes in worked.items()}
    assert archive.driver_hours(entries.filter(F.lit(False))).count() == 0
