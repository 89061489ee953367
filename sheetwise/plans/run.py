"""The whole run and its sinks: results and visits JSON exports, and the run summary.

Exports are JSON envelopes ``{"metadata": {...}, "results": [...]}`` (or ``"visits"``). A single envelope
for a whole corpus would have to be assembled in one task, so rows are hash-partitioned into shards of a
bounded number of documents, and each shard becomes one envelope with its own metadata totals. A document's
rows always land in the same shard. Dates are ISO strings, times ``HH:MM:SS``, and null fields are kept.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, functions as F

from sheetwise.operators import recognitions
from sheetwise.plans import entries as entry_plan, visits as visit_plan
from sheetwise.session import materialize
from sheetwise.sources import images
from sheetwise.sources.lexicon import Lexicon

RESULTS_VERSION = "1.0.0"
VISITS_VERSION = "2.1.0 - Location Visits"
SHARD_DOCUMENTS = 10_000

JSON_OPTIONS = {"ignoreNullFields": "false"}

ENTRY_EXPORT_FIELDS = ["driver_name", "log_date", "vehicle_id", "start_time", "end_time", "start_location",
                       "end_location", "miles_driven", "fuel_used", "labor_name", "notes"]
VISIT_EXPORT_FIELDS = ["source_image", "driver_name", "labor_name", "log_date", "location", "location_category",
                       "arrival_time", "departure_time", "vehicle_id", "visit_sequence", "notes"]


def export_stamp(at: dt.datetime) -> str:
    return at.strftime("%Y%m%d_%H%M%S")


def shard_count(documents: int, per_shard: int = SHARD_DOCUMENTS) -> int:
    """Shards needed so that each holds about ``per_shard`` documents."""
    return max(1, math.ceil(documents / per_shard))


def _shards(df: DataFrame, key: str, per_shard: int, shards: int | None = None) -> tuple[DataFrame, int]:
    """Tag rows with a shard number by hashing ``key``; the shard count keeps shards near ``per_shard`` keys.

    Pass ``shards`` when the number of documents is already known (from the input, which is cheap to count);
    otherwise the distinct keys of ``df`` are counted, which computes ``df`` once more.
    """
    n = shards if shards else shard_count(df.select(key).distinct().count(), per_shard)
    return df.withColumn("shard", F.pmod(F.xxhash64(F.col(key)), F.lit(n)).cast("int")), n


def _json_array(items: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def results_with_failures(parsed: DataFrame, docs: DataFrame, as_of: dt.date) -> DataFrame:
    """Parsed documents plus failed recognitions as results with no entries and an error note."""
    ok = parsed.select("image_id", "source_file", "extraction_date", "ocr_confidence", "processing_notes", "entries")
    failed = recognitions.capture_errors(docs).select(
        "image_id", "source_file", F.lit(as_of).cast("date").alias("extraction_date"), "ocr_confidence",
        "processing_notes", F.lit(None).cast(ok.schema["entries"].dataType).alias("entries"))
    return ok.unionByName(failed)


def result_json(results: DataFrame) -> DataFrame:
    """One JSON object per document; a document without entries gets one placeholder entry."""
    notes = F.coalesce(F.col("processing_notes"), F.lit(""))
    placeholder = F.to_json(F.struct(
        F.lit(recognitions.NO_DATA_DRIVER).alias("driver_name"), F.lit(None).cast("string").alias("log_date"),
        F.lit("failed").alias("extraction_status"),
        F.when(notes == "", F.lit(recognitions.NO_DATA_REASON)).otherwise(notes).alias("error_reason")), JSON_OPTIONS)
    real = F.transform(F.coalesce(F.col("entries"), F.array()),
                       lambda e: F.to_json(F.struct(*[e[c].alias(c) for c in ENTRY_EXPORT_FIELDS]), JSON_OPTIONS))
    n_real = F.size(F.coalesce(F.col("entries"), F.array()))
    entries_json = F.when(n_real > 0, _json_array(real)).otherwise(_json_array(F.array(placeholder)))
    head = F.to_json(F.struct("source_file", "extraction_date", "ocr_confidence", "processing_notes"), JSON_OPTIONS)
    body = F.concat(F.expr("substring(_head, 1, length(_head) - 1)"), F.lit(', "entries": '), entries_json, F.lit("}"))
    return (results.withColumn("_head", head)
            .select("image_id", "source_file", n_real.alias("real_entries"), body.alias("json")))


def results_envelopes(results: DataFrame, exported_at: dt.datetime, per_shard: int = SHARD_DOCUMENTS,
                      prefix: str = "driver_logs", shards: int | None = None) -> DataFrame:
    """Results export envelopes, one per shard: ``file_name``, ``documents``, ``entries``, ``content``."""
    rows, _ = _shards(result_json(results), "image_id", per_shard, shards)
    per = rows.groupBy("shard").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("real_entries").cast("bigint").alias("entries"),
        F.array_sort(F.collect_list(F.struct("source_file", "image_id", "json"))).alias("docs"))
    meta = F.to_json(F.struct(F.lit(exported_at.isoformat(timespec="seconds")).alias("export_timestamp"),
                              F.col("documents").alias("total_images_processed"),
                              F.col("entries").alias("total_entries_extracted"),
                              F.lit(RESULTS_VERSION).alias("pipeline_version")), JSON_OPTIONS)
    content = F.concat(F.lit('{"metadata": '), meta, F.lit(', "results": '),
                       _json_array(F.transform("docs", lambda d: d["json"])), F.lit("}"))
    name = F.format_string(f"{prefix}_{export_stamp(exported_at)}_%05d.json", F.col("shard"))
    return per.select(name.alias("file_name"), "documents", "entries", content.alias("content"))


def visits_envelopes(visits: DataFrame, exported_at: dt.datetime, per_shard: int = SHARD_DOCUMENTS,
                     prefix: str = "driver_logs_visits", shards: int | None = None) -> DataFrame:
    """Visits export envelopes, one per shard of images, each with its own totals."""
    rows, _ = _shards(visits, "source_image", per_shard, shards)
    rows = rows.withColumn("json", F.to_json(F.struct(*[F.col(c) for c in VISIT_EXPORT_FIELDS]), JSON_OPTIONS))
    # Distinct counts come from the collected shard itself: separate count_distinct aggregates would make
    # Spark expand every row (JSON text included) once per distinct column before the shuffle.
    per = rows.groupBy("shard").agg(
        F.array_sort(F.collect_list(F.struct("source_image", "visit_sequence", "json", "driver_name", "location")))
        .alias("items"))

    def distinct_of(field: str) -> Column:
        values = F.filter(F.transform("items", lambda d: d[field]), lambda v: v.isNotNull())
        return F.size(F.array_distinct(values)).cast("bigint")

    per = per.select("shard", "items", F.size("items").cast("bigint").alias("total_visits"),
                     distinct_of("source_image").alias("total_images"),
                     distinct_of("driver_name").alias("unique_drivers"),
                     distinct_of("location").alias("unique_locations"))
    meta = F.to_json(F.struct(F.lit(exported_at.isoformat(timespec="seconds")).alias("export_timestamp"),
                              "total_visits", "total_images", "unique_drivers", "unique_locations",
                              F.lit(VISITS_VERSION).alias("pipeline_version")), JSON_OPTIONS)
    content = F.concat(F.lit('{"metadata": '), meta, F.lit(', "visits": '),
                       _json_array(F.transform("items", lambda d: d["json"])), F.lit("}"))
    name = F.format_string(f"{prefix}_{export_stamp(exported_at)}_%05d.json", F.col("shard"))
    return per.select(name.alias("file_name"), "total_visits", "total_images", "unique_drivers",
                      "unique_locations", content.alias("content"))


def write_envelopes(envelopes: DataFrame, out_dir: str) -> None:
    """Write each envelope as its own text file under ``<out_dir>/file_name=<name>/``; ``out_dir`` must be new."""
    (envelopes.select("file_name", "content").repartition("file_name")
     .write.partitionBy("file_name").text(out_dir))


def run_summary(results: DataFrame, visits: DataFrame) -> DataFrame:
    """One row: images, images with an entry, entries, visits, distinct visit drivers and locations."""
    n = F.size(F.coalesce(F.col("entries"), F.array()))
    docs = results.agg(F.count(F.lit(1)).alias("images"), F.count_if(n > 0).alias("images_with_entries"),
                       F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("entries"))
    vis = visits.agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("driver_name").alias("visit_drivers"),
                     F.count_distinct("location").alias("visit_locations"))
    # Both sides are single-row aggregates; an equi-join on a constant key puts them side by side.
    return docs.withColumn("_one", F.lit(1)).join(vis.withColumn("_one", F.lit(1)), "_one").drop("_one")


def run_log_sheet_ingest(image_files: DataFrame, lexicon: Lexicon, as_of: dt.date, out_dir: str,
                         recognizer_factory=images.text_recognizer_factory,
                         exported_at: dt.datetime | None = None) -> DataFrame:
    """Whole run: recognise every image once, parse entries and visits, write both exports; returns the
    run summary."""
    exported_at = exported_at or dt.datetime.combine(as_of, dt.time())
    recognized = images.as_documents(images.recognize_once(image_files, recognizer_factory))
    texts = recognized.filter(F.col("error").isNull())
    parsed = entry_plan.parse_entries(texts, lexicon, as_of)
    # The exports and the summary read the same rows, so each sheet is parsed once.
    found = materialize(visit_plan.extract_visits(texts, lexicon, as_of))
    results = materialize(results_with_failures(parsed, recognized, as_of))
    shards = shard_count(recognized.count())
    write_envelopes(results_envelopes(results, exported_at, shards=shards), f"{out_dir}/results")
    write_envelopes(visits_envelopes(found, exported_at, shards=shards), f"{out_dir}/visits")
    return run_summary(results, found)
