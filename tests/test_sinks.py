"""Writers read back: per-export CSVs, the merged lexicon, validated entries, recognitions."""

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from sheetwise import jobs
from sheetwise.operators import exports, lexicon_jobs, recognitions
from sheetwise.plans import reports, run
from sheetwise.sources.lexicon import Lexicon
from sheetwise.tables import read_table


def fresh_dir():
    return tempfile.mkdtemp(prefix="sheetwise-sink-")


def rows(df):
    return Counter(map(repr, df.select(*sorted(df.columns)).collect()))


def test_converted_exports_round_trip(spark, data_root):
    files = read_table(spark, os.path.join(data_root, "sf0.01"), "export_files")
    out = fresh_dir()
    flat = exports.convert_result_exports(files)
    assert rows(reports.convert_all_exports(files, out)) == rows(flat)
    assert rows(reports.read_part(spark, out, "rejects", exports.export_rejects(files).schema)) == rows(exports.export_rejects(files))
    folder = reports.newest_version(spark, f"{out}/csv")
    back = spark.read.options(**exports.CSV_OPTIONS, multiLine="true").schema(flat.schema).csv(f"{folder}/entries")
    assert rows(back) == rows(flat.select(*[F.when(F.col(c).cast("string") != "", F.col(c)).alias(c) for c in flat.columns]))
    stems = {r[0] for r in flat.select("export_name").distinct().collect()}
    assert {d.split("=", 1)[1] for d in os.listdir(f"{folder}/entries") if d.startswith("export_name=")} == stems
    summary = exports.entry_summary(files)
    assert rows(spark.read.options(**exports.CSV_OPTIONS).schema(summary.schema).csv(f"{folder}/summary")) == rows(summary)


def test_merged_lexicon_written_and_idempotent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    values, subs = read_table(spark, root, "lexicon_values"), read_table(spark, root, "name_submissions")
    out = fresh_dir()
    stored = reports.store_lexicon(values, subs, out)
    assert rows(stored) == rows(lexicon_jobs.extend_lexicon(values, subs)) == rows(reports.store_lexicon(stored, subs, out))
    assert stored.count() > values.select("kind", "value").distinct().count()


def test_validated_entries_split(spark, data_root):
    entries = jobs.numbered_entries(spark, os.path.join(data_root, "odd"))
    out = fresh_dir()
    assert rows(reports.store_validated(entries, out)) == rows(exports.validate_entries(entries))
    checked = exports.with_violations(entries)
    for name, part in {"valid": checked.filter("valid").drop("valid", "violations"),
                       "rejected": checked.filter("not valid").drop("valid")}.items():
        assert rows(reports.read_part(spark, out, name, part.schema)) == rows(part)


def test_recognition_upsert_replaces_only_older_rows(spark, data_root):
    attempts = read_table(spark, os.path.join(data_root, "sf0.01"), "ocr_results")
    out = fresh_dir()
    stored = reports.store_recognitions(attempts, out).cache()
    assert rows(stored) == rows(recognitions.latest_recognitions(attempts)) == rows(reports.store_recognitions(attempts, out))
    some = stored.orderBy("image_id").limit(3).collect()
    # Made-up later attempts for two stored images, an earlier one for a third and the first of a new image.
    days = [1, 2, -1000]
    new = [(r["image_id"], 3, r["source_file"], "re-read text", 0.5, None, r["recognized_at"] + dt.timedelta(days=d))
           for r, d in zip(some, days)] + [(-5, 1, "new.jpg", "re-read text", 0.5, None, dt.datetime(2024, 1, 1))]
    merged = reports.store_recognitions(spark.createDataFrame(new, attempts.select(
        "image_id", "attempt", *recognitions.RECOGNITION_COLUMNS[1:]).schema), out)
    changed = {some[0]["image_id"], some[1]["image_id"], -5}
    assert {r["image_id"] for r in merged.filter("text = 're-read text'").collect()} == changed
    assert rows(merged.filter(~F.col("image_id").isin(changed))) == rows(stored.filter(~F.col("image_id").isin(changed)))


def test_incremental_intake_survives_restart(spark):
    from sheetwise.streaming import intake

    work = fresh_dir()
    folder = os.path.join(work, "in")
    os.makedirs(folder)

    def drop(name, body):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(body)

    # Made-up sheet files; the stub recogniser reads their bytes as text.
    drop("a.jpg", b"Driver: Ana Lopez")
    drop("b.PNG", b"Driver: Bo Chen")
    drop("notes.txt", b"not an image")
    out, ckpt = os.path.join(work, "docs"), os.path.join(work, "ckpt")
    first = intake.run_intake(spark, intake.image_folder_stream(spark, folder), out, ckpt)
    assert sorted(r["source_file"] for r in first.collect()) == ["a.jpg", "b.PNG"]
    drop("c.jpeg", b"Driver: Cy Dunn")
    second = intake.run_intake(spark, intake.image_folder_stream(spark, folder), out, ckpt)
    rows = second.collect()
    assert sorted(r["source_file"] for r in rows) == ["a.jpg", "b.PNG", "c.jpeg"]
    assert {r["text"] for r in rows} == {"Driver: Ana Lopez", "Driver: Bo Chen", "Driver: Cy Dunn"}
    batches = [d for d in os.listdir(out) if d.startswith("batch_id=")]
    assert len(batches) == 2


def test_whole_run_summary_matches_written_exports(spark, data_root):
    import json

    from sheetwise.plans import run
    from sheetwise.sources.lexicon import load_lexicon

    root = os.path.join(data_root, "sf0.001")
    out = fresh_dir()
    summary = run.run_log_sheet_ingest(read_table(spark, root, "sheet_images"), load_lexicon(spark, root),
                                       dt.date(2024, 2, 1), out).collect()[0]

    def envelopes(kind):
        found = []
        for folder, _, names in os.walk(os.path.join(out, kind)):
            for name in names:
                if name.startswith("part-"):
                    with open(os.path.join(folder, name), encoding="utf-8") as fh:
                        found += [json.loads(line) for line in fh if line.strip()]
        return found

    results = envelopes("results")
    visits = envelopes("visits")
    assert sum(e["metadata"]["total_images_processed"] for e in results) == summary["images"]
    assert sum(len(e["results"]) for e in results) == summary["images"]
    assert sum(e["metadata"]["total_entries_extracted"] for e in results) == summary["entries"]
    assert sum(len(e["visits"]) for e in visits) == summary["visits"]
    drivers = {v["driver_name"] for e in visits for v in e["visits"]}
    assert len(drivers) == summary["visit_drivers"]


def test_whole_run_parses_each_sheet_once(spark):
    # A sheet made up for the test.
    sheet = b"Driver: Ana Lopez\nDate: 01/15/2024\nCanal Plaza 8:00 AM 9:30 AM"
    files = spark.createDataFrame([("/in/a.jpg", sheet), ("/in/b.jpg", b"")], "path string, content binary")
    summary = run.run_log_sheet_ingest(files, Lexicon(), dt.date(2024, 2, 1), f"{fresh_dir()}/run")
    assert "ArrowEvalPython" not in summary._jdf.queryExecution().optimizedPlan().toString()
    assert summary.first().asDict() == {"images": 2, "images_with_entries": 1, "entries": 1, "visits": 1,
                                        "visit_drivers": 1, "visit_locations": 1}
