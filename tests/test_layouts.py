"""Results do not depend on a document's length or on how a table is stored."""

import os
import re

from pyspark.sql import functions as F

from sheetwise import jobs
from sheetwise.plans import visits
from sheetwise.streaming import intake


def test_long_forms_are_cut_below_the_column_heads(spark):
    # Invented sheet lines.
    lines = "\n".join(f"6:{i % 60:02d} AM 7:00 AM Depot {i}" for i in range(20_000))
    texts = [lines, f"Driver Name: A\nTIME ARRIVED  Time Departed\n{lines}", "Time arrived"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = [r["b"] for r in rows.orderBy("id").select(visits.table_body(F.col("text")).alias("b")).collect()]
    assert got == [lines, lines, ""]


def test_table_rows_are_stops(spark, data_root):
    rows = jobs.table_rows(spark, os.path.join(data_root, "sf0.001"))
    assert rows.count() > 0
    assert rows.filter("arrival is null or line like 'Driver Name%'").count() == 0


def test_intake_reads_a_table_of_part_files(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{source}/sheet_images.parquet").repartition(3).write.parquet(str(tmp_path / "in/sheet_images.parquet"))
    counts = [intake.run_intake(spark, intake.table_stream(spark, folder, "sheet_images"), str(tmp_path / f"out{i}"),
                                str(tmp_path / f"checkpoint{i}")).count()
              for i, folder in enumerate((source, str(tmp_path / "in")))]
    assert counts[0] == counts[1] > 0


def test_failed_documents_are_exported_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    documents = jobs.current_recognitions(spark, folder).filter("text is not null or error is not null").count()
    assert jobs.parsed_results(spark, folder).count() == documents


def test_notes_match_a_plain_reading(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    texts = {r["image_id"]: r["text"] for r in jobs.latest_recognitions(spark, folder).collect() if r["text"] is not None}

    def note(text):
        for label in ("note", "comment", "remark"):
            for at in re.finditer(label, text, re.I):
                rest = text[at.end():]
                rest = rest[1:] if rest[:1] in ("s", "S") else rest
                rest = rest.removeprefix(":").lstrip(" ")
                value = re.match(r"(?:[^\W_]|[ ,.\-]){0,200}", rest)[0]
                if len(value) >= 10:
                    return value.strip()
        return None

    got = {r["image_id"]: r["notes"] for r in jobs.extract_notes(spark, folder).collect()}
    assert got == {i: note(t) for i, t in texts.items()}
