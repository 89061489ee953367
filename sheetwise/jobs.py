"""Ready-made jobs: each takes a session and the folder holding the input tables and returns a DataFrame.

The folder holds one Parquet dataset per table (``ocr_results``, ``lexicon_values``, ``export_files``, ...).
Jobs over recognised text first merge recognition attempts into one current row per image
(``latest_recognitions``) and keep the rows that carry text.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetwise.operators import archive, documents, exports, header, lexicon_jobs, lookups, recognitions
from sheetwise.plans import entries, plain_entries, reports, run, visits
from sheetwise.session import materialize, scratch_path
from sheetwise.sources import images
from sheetwise.sources.lexicon import load_lexicon
from sheetwise.streaming import intake
from sheetwise.tables import read_table

AS_OF = documents.DEFAULT_AS_OF
INTAKE_FOLDER = "/intake/north/2023-12"


def report_folder(spark: SparkSession, name: str) -> str:
    """A new folder for the tables that a job writes."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def current_recognitions(spark: SparkSession, root: str) -> DataFrame:
    return recognitions.latest_recognitions(read_table(spark, root, "ocr_results"))


def current_documents(spark: SparkSession, root: str) -> DataFrame:
    """Current recognitions that carry text: ``image_id``, ``source_file``, ``text``, ..."""
    return recognitions.recognised_documents(current_recognitions(spark, root))


def form_documents(spark: SparkSession, root: str) -> DataFrame:
    docs = current_documents(spark, root)
    return docs.filter(documents.form_marker_count(F.col("text")) >= documents.FORM_MIN_MARKERS)


# --- recognitions -------------------------------------------------------------------------------------------

def latest_recognitions(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_recognitions(read_table(spark, root, "ocr_results"), report_folder(spark, "recognitions"))


def capture_errors(spark: SparkSession, root: str) -> DataFrame:
    return recognitions.capture_errors(current_recognitions(spark, root))


def placeholder_entries(spark: SparkSession, root: str) -> DataFrame:
    return recognitions.placeholder_entries(capture_errors(spark, root))


def token_confidence(spark: SparkSession, root: str) -> DataFrame:
    return recognitions.token_confidence(read_table(spark, root, "ocr_annotations"))


# --- documents ----------------------------------------------------------------------------------------------

def normalize_whitespace(spark: SparkSession, root: str) -> DataFrame:
    return documents.normalize_whitespace(current_documents(spark, root))


def repair_digits(spark: SparkSession, root: str) -> DataFrame:
    return documents.repair_digits(normalize_whitespace(spark, root))


def classify_form(spark: SparkSession, root: str) -> DataFrame:
    return documents.classify_form(current_documents(spark, root))


def table_lines(spark: SparkSession, root: str) -> DataFrame:
    return documents.table_lines(form_documents(spark, root))


def split_entries(spark: SparkSession, root: str) -> DataFrame:
    return documents.split_entries(current_documents(spark, root))


def extract_date(spark: SparkSession, root: str) -> DataFrame:
    return documents.extract_date(current_documents(spark, root), AS_OF)


def extract_distance(spark: SparkSession, root: str) -> DataFrame:
    return documents.extract_distance(current_documents(spark, root))


def extract_fuel(spark: SparkSession, root: str) -> DataFrame:
    return documents.extract_fuel(current_documents(spark, root))


def extract_notes(spark: SparkSession, root: str) -> DataFrame:
    return documents.extract_notes(current_documents(spark, root))


def form_dates(spark: SparkSession, root: str) -> DataFrame:
    return documents.form_dates(form_documents(spark, root))


def find_times(spark: SparkSession, root: str) -> DataFrame:
    return documents.find_times(current_documents(spark, root))


def extract_invoice_fields(spark: SparkSession, root: str) -> DataFrame:
    return documents.extract_invoice_fields(current_documents(spark, root))


def invoice_totals_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return documents.invoice_totals_by_customer(current_documents(spark, root), read_table(spark, root, "lexicon_values"),
                                                read_table(spark, root, "lexicon_aliases"))


# --- lookups ------------------------------------------------------------------------------------------------

def alias_lookup(spark: SparkSession, root: str) -> DataFrame:
    return lookups.alias_lookup(current_documents(spark, root), load_lexicon(spark, root))


def find_mentions(spark: SparkSession, root: str) -> DataFrame:
    return lookups.find_mentions(current_documents(spark, root), load_lexicon(spark, root))


def pair_by_position(spark: SparkSession, root: str) -> DataFrame:
    return lookups.pair_by_position(current_documents(spark, root), load_lexicon(spark, root))


def fuzzy_person_lookup(spark: SparkSession, root: str) -> DataFrame:
    names = read_table(spark, root, "name_submissions").filter(F.col("kind") == "person")
    return lookups.fuzzy_person_lookup(names, read_table(spark, root, "lexicon_values"))


def route_places(spark: SparkSession, root: str) -> DataFrame:
    return lookups.labelled_values(current_documents(spark, root), lookups.ROUTE_LABEL_VALUE)


def partial_fuzzy_location_lookup(spark: SparkSession, root: str) -> DataFrame:
    return lookups.partial_fuzzy_location_lookup(route_places(spark, root), read_table(spark, root, "lexicon_values"))


def resolve_locations(spark: SparkSession, root: str) -> DataFrame:
    return lookups.resolve_locations(route_places(spark, root), load_lexicon(spark, root))


def resolve_form_persons(spark: SparkSession, root: str) -> DataFrame:
    raws = lookups.labelled_values(current_documents(spark, root), lookups.FORM_PERSON_VALUE)
    return lookups.resolve_persons(raws, load_lexicon(spark, root))


def exact_vehicle_lookup(spark: SparkSession, root: str) -> DataFrame:
    raws = exported_entries(spark, root).select(F.col("vehicle_id").alias("raw"))
    return lookups.exact_vehicle_lookup(raws, read_table(spark, root, "lexicon_values"),
                                        read_table(spark, root, "lexicon_aliases"))


def categorize_locations(spark: SparkSession, root: str) -> DataFrame:
    return exports.categorize_visit_locations(read_visits_json(spark, root),
                                              read_table(spark, root, "location_categories"))


# --- lexicon curation ---------------------------------------------------------------------------------------

def name_variants(spark: SparkSession, root: str) -> DataFrame:
    return lexicon_jobs.name_variants(read_table(spark, root, "lexicon_values"))


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    return lexicon_jobs.normalize_names(read_table(spark, root, "name_submissions"))


def extend_lexicon_from_submissions(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_lexicon(read_table(spark, root, "lexicon_values"), read_table(spark, root, "name_submissions"),
                                 report_folder(spark, "lexicon"))


# --- exports ------------------------------------------------------------------------------------------------

def export_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_files")


def exported_entries(spark: SparkSession, root: str) -> DataFrame:
    """The flat entries of all results exports, read from the exports and not stored."""
    return exports.convert_result_exports(export_files(spark, root))


def convert_result_exports(spark: SparkSession, root: str) -> DataFrame:
    return reports.convert_all_exports(export_files(spark, root), report_folder(spark, "entries"))


def numbered_entries(spark: SparkSession, root: str) -> DataFrame:
    return exports.flat_entries(export_files(spark, root), with_positions=True)


def export_rejects(spark: SparkSession, root: str) -> DataFrame:
    return exports.export_rejects(export_files(spark, root))


def entry_summary(spark: SparkSession, root: str) -> DataFrame:
    return exports.entry_summary(export_files(spark, root))


def result_totals(spark: SparkSession, root: str) -> DataFrame:
    return exports.result_totals(export_files(spark, root))


def read_results_json(spark: SparkSession, root: str) -> DataFrame:
    return exports.read_results_json(export_files(spark, root))


def read_visits_json(spark: SparkSession, root: str) -> DataFrame:
    return exports.read_visits_json(export_files(spark, root))


def visit_totals(spark: SparkSession, root: str) -> DataFrame:
    return exports.visit_totals(read_visits_json(spark, root))


def visit_counts(spark: SparkSession, root: str) -> DataFrame:
    return exports.visit_counts(read_visits_json(spark, root))


def build_visit_report(spark: SparkSession, root: str) -> DataFrame:
    return write_visit_report(spark, root).filter("dataset = 'summary'").select("section", "rank", "metric", "value")


def convert_exports_by_name(spark: SparkSession, root: str, name: str | None = None, latest: bool = False,
                            pattern: str | None = None) -> DataFrame:
    """Convert one export, the newest, or all that hold ``pattern`` in their names (by default ``driver_logs``)."""
    by_default = "driver_logs" if name is None and not latest else None
    chosen = reports.choose_exports(export_files(spark, root), name, latest, pattern or by_default)
    return reports.convert_exports(chosen, report_folder(spark, "converted"))


def write_entries_csv(spark: SparkSession, root: str) -> DataFrame:
    return reports.write_entries_csv(exported_entries(spark, root), report_folder(spark, "entries-csv"))


def write_entry_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.write_entry_report(export_files(spark, root), report_folder(spark, "entry-report"))


def write_visit_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.write_visit_report(export_files(spark, root), report_folder(spark, "visit-report"))


def audit_driver_names(spark: SparkSession, root: str) -> DataFrame:
    return exports.audit_driver_names(exported_entries(spark, root))


def distinct_people(spark: SparkSession, root: str) -> DataFrame:
    return exports.distinct_people(exported_entries(spark, root))


def validate_entries(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_validated(numbered_entries(spark, root), report_folder(spark, "validated"))


def null_implausible(spark: SparkSession, root: str) -> DataFrame:
    return exports.null_implausible(numbered_entries(spark, root))


def normalize_vehicle_ids(spark: SparkSession, root: str) -> DataFrame:
    return exports.normalize_vehicle_ids(exported_entries(spark, root))


def discover_exports(spark: SparkSession, root: str) -> DataFrame:
    return exports.discover_exports(export_files(spark, root))


def latest_export(spark: SparkSession, root: str) -> DataFrame:
    return exports.latest_export(export_files(spark, root))


def vehicle_fuel_economy(spark: SparkSession, root: str) -> DataFrame:
    return exports.vehicle_fuel_economy(exported_entries(spark, root))


def driver_hours(spark: SparkSession, root: str) -> DataFrame:
    return archive.driver_hours(exported_entries(spark, root))


# --- archived visits ----------------------------------------------------------------------------------------

def archived_visits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archived_visits")


def resubmitted_sheets(spark: SparkSession, root: str) -> DataFrame:
    return archive.resubmitted_sheets(archived_visits(spark, root))


def deduplicate_archive(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_archive(archived_visits(spark, root), report_folder(spark, "archive"))


def merge_exports_into_archive(spark: SparkSession, root: str) -> DataFrame:
    return reports.merge_exports(archived_visits(spark, root), export_files(spark, root), report_folder(spark, "merged"))


def vehicle_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return archive.vehicle_conflicts(archived_visits(spark, root))


def leg_travel_times(spark: SparkSession, root: str) -> DataFrame:
    return archive.leg_travel_times(archived_visits(spark, root))


def visit_durations(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_durations(archived_visits(spark, root), report_folder(spark, "durations"))


# --- shift entries ------------------------------------------------------------------------------------------

def entry_blocks(spark: SparkSession, root: str) -> DataFrame:
    return entries.blocks(current_documents(spark, root))


def extract_driver(spark: SparkSession, root: str) -> DataFrame:
    out = header.extract_driver(entry_blocks(spark, root), load_lexicon(spark, root))
    return out.select(*entries.KEYS, "driver_name", "driver_confidence", "driver_method")


def extract_vehicle(spark: SparkSession, root: str) -> DataFrame:
    out = header.extract_vehicle(entry_blocks(spark, root), load_lexicon(spark, root))
    return out.select(*entries.KEYS, "vehicle_id", "vehicle_confidence", "vehicle_method")


def extract_shift_times(spark: SparkSession, root: str) -> DataFrame:
    out = header.extract_shift_times(entry_blocks(spark, root))
    return out.select(*entries.KEYS, "start_time", "end_time", "times_confidence")


def extract_route(spark: SparkSession, root: str) -> DataFrame:
    out = header.extract_route(entry_blocks(spark, root), load_lexicon(spark, root))
    return out.select(*entries.KEYS, "start_location", "end_location", "route_confidence")


def parse_entries(spark: SparkSession, root: str) -> DataFrame:
    return entries.parse_entries(current_documents(spark, root), load_lexicon(spark, root), AS_OF)


def parse_entries_basic(spark: SparkSession, root: str) -> DataFrame:
    return plain_entries.parse_entries(current_documents(spark, root), load_lexicon(spark, root), AS_OF)


def document_notes(spark: SparkSession, root: str) -> DataFrame:
    return entries.document_notes(current_documents(spark, root), load_lexicon(spark, root), AS_OF)


# --- stop visits --------------------------------------------------------------------------------------------

def extract_visits(spark: SparkSession, root: str) -> DataFrame:
    return visits.extract_visits(current_documents(spark, root), load_lexicon(spark, root), AS_OF)


def form_header(spark: SparkSession, root: str) -> DataFrame:
    return visits.form_header(form_documents(spark, root), load_lexicon(spark, root))


def table_rows(spark: SparkSession, root: str) -> DataFrame:
    return visits.table_rows(current_documents(spark, root))


def form_visits(spark: SparkSession, root: str) -> DataFrame:
    found = visits.extract_visits(form_documents(spark, root), load_lexicon(spark, root), AS_OF)
    return visits.visit_method_rows(found, "form")


def free_text_visits(spark: SparkSession, root: str) -> DataFrame:
    return visits.visit_method_rows(extract_visits(spark, root), "free_text")


def fallback_visits(spark: SparkSession, root: str) -> DataFrame:
    return visits.visit_method_rows(extract_visits(spark, root), "fallback")


def stops_per_driver_category(spark: SparkSession, root: str) -> DataFrame:
    return visits.stops_per_driver_category(current_documents(spark, root), load_lexicon(spark, root), AS_OF)


# --- intake, exports and the whole run ----------------------------------------------------------------------

def sheet_images(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_images")


def scan_images(spark: SparkSession, root: str) -> DataFrame:
    return images.scan_images(sheet_images(spark, root), INTAKE_FOLDER)


# Reference SQL (DuckDB dialect) of scan_images over a table named sheet_images.
SCAN_IMAGES_SQL = images.scan_images_sql(INTAKE_FOLDER)


def recognition_backlog(spark: SparkSession, root: str) -> DataFrame:
    return recognitions.recognition_backlog(sheet_images(spark, root), read_table(spark, root, "ocr_results"))


def recognition_usage(spark: SparkSession, root: str) -> DataFrame:
    work = report_folder(spark, "usage")
    calls = intake.collect_calls(intake.table_stream(spark, root, "ocr_results"), f"{work}/calls", f"{work}/checkpoint")
    return recognitions.recognition_usage(calls)


def recognize_text(spark: SparkSession, root: str) -> DataFrame:
    return images.recognize_once(sheet_images(spark, root))


def incremental_image_ingest(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_path(spark, f"intake-{uuid.uuid4().hex}")
    stream = intake.table_stream(spark, root, "sheet_images")
    return intake.run_intake(spark, stream, f"{work}/documents", f"{work}/checkpoint")


def exported_at() -> dt.datetime:
    return dt.datetime.combine(AS_OF, dt.time())


def parsed_results(spark: SparkSession, root: str) -> DataFrame:
    docs = current_recognitions(spark, root)
    readable = recognitions.recognised_documents(docs.filter(F.col("error").isNull()))
    parsed = entries.parse_entries(readable, load_lexicon(spark, root), AS_OF)
    return run.results_with_failures(parsed, docs, AS_OF)


def document_shards(spark: SparkSession, root: str) -> int:
    """Export shards for the current recognitions, from their count (no parsing needed to size them)."""
    return run.shard_count(current_recognitions(spark, root).count())


def write_results_json(spark: SparkSession, root: str) -> DataFrame:
    envelopes = run.results_envelopes(parsed_results(spark, root), exported_at(),
                                      shards=document_shards(spark, root))
    return materialize(envelopes)


def write_visits_json(spark: SparkSession, root: str) -> DataFrame:
    envelopes = run.visits_envelopes(extract_visits(spark, root), exported_at(), shards=document_shards(spark, root))
    return materialize(envelopes)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return run.run_summary(parsed_results(spark, root), extract_visits(spark, root))


def run_log_sheet_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, f"run-{uuid.uuid4().hex}")
    return run.run_log_sheet_ingest(sheet_images(spark, root), load_lexicon(spark, root), AS_OF, out,
                                    exported_at=exported_at())
