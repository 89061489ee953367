"""Jobs over earlier JSON exports: sorting files by kind, flattening entries and visits, totals and reports.

An export file is one row ``(path, modification_time, content)``. Each file is parsed once with an explicit
schema (never inferred), so malformed and wrong-kind files are told apart by columns instead of exceptions
and one bad file never stops a batch. Flattening is a generator (``posexplode``) with no shuffle; totals and
counts are partial-then-final aggregates keyed by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from sheetwise.plans.ordinal import with_ordinal
from sheetwise.plans.sizing import broadcast_if_small

ENTRY_FIELDS = [
    ("driver_name", T.StringType()), ("log_date", T.StringType()), ("vehicle_id", T.StringType()),
    ("start_time", T.StringType()), ("end_time", T.StringType()), ("start_location", T.StringType()),
    ("end_location", T.StringType()), ("miles_driven", T.DoubleType()), ("fuel_used", T.DoubleType()),
    ("notes", T.StringType()), ("extraction_status", T.StringType()), ("error_reason", T.StringType()),
    ("labor_name", T.StringType()),
]
RESULT_SCHEMA = T.StructType([
    T.StructField("metadata", T.StructType([
        T.StructField("export_timestamp", T.StringType()),
        T.StructField("total_images_processed", T.LongType()),
        T.StructField("total_entries_extracted", T.LongType()),
        T.StructField("pipeline_version", T.StringType()),
    ])),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("extraction_date", T.StringType()),
        T.StructField("ocr_confidence", T.DoubleType()),
        T.StructField("processing_notes", T.StringType()),
        T.StructField("entries", T.ArrayType(T.StructType([T.StructField(n, t) for n, t in ENTRY_FIELDS]))),
    ]))),
])

VISIT_FIELDS = [
    ("source_image", T.StringType()), ("driver_name", T.StringType()), ("labor_name", T.StringType()),
    ("log_date", T.StringType()), ("location", T.StringType()), ("location_category", T.StringType()),
    ("arrival_time", T.StringType()), ("departure_time", T.StringType()), ("vehicle_id", T.StringType()),
    ("visit_sequence", T.IntegerType()), ("notes", T.StringType()),
]
# Metadata values are read as text so a report can show them exactly as stored.
VISIT_METADATA_FIELDS = ["export_timestamp", "total_visits", "total_images", "unique_drivers", "unique_locations",
                         "pipeline_version"]
VISITS_SCHEMA = T.StructType([
    T.StructField("metadata", T.StructType([T.StructField(n, T.StringType()) for n in VISIT_METADATA_FIELDS])),
    T.StructField("visits", T.ArrayType(T.StructType([T.StructField(n, t) for n, t in VISIT_FIELDS]))),
])

# The flat entry table's columns, in export order; labor_name follows them.
FLAT_ENTRY_COLUMNS = [
    "source_file", "extraction_date", "ocr_confidence", "driver_name", "log_date", "vehicle_id", "start_time",
    "end_time", "start_location", "end_location", "miles_driven", "fuel_used", "notes", "extraction_status",
    "error_reason", "processing_notes",
]
# The flat visit table's columns, in export order.
FLAT_VISIT_COLUMNS = ["source_image", "driver_name", "labor_name", "log_date", "location", "location_category",
                      "arrival_time", "departure_time", "vehicle_id", "visit_sequence", "notes"]

FAILED = "failed"


def base_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def export_name(path: Column) -> Column:
    """The file's base name without a trailing ``.json``."""
    return F.regexp_replace(base_name(path), r"\.json$", "")


def iso_date(s: Column) -> Column:
    """A ``YYYY-MM-DD`` string as a date; anything else (or an impossible day) is null."""
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


# Strict JSON: the reader otherwise takes single quotes and NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _valid_json(content: Column) -> Column:
    """True when ``content`` is exactly one JSON value, of any size and with keys repeated or not.

    Readers stop at the end of the first value, so the content is read inside larger values: it must be the only
    element of an array, and a member written after it must be reached.
    """
    alone = F.json_array_length(F.concat(F.lit("["), content, F.lit("]"))) == 1
    mark = F.xxhash64(content)
    wrapped = F.concat(F.lit('{"value":'), content, F.lit(',"mark":'), mark.cast("string"), F.lit("}"))
    return F.coalesce(alone & (F.from_json(wrapped, "mark bigint", _STRICT)["mark"] == mark), F.lit(False))


def classify_exports(files: DataFrame) -> DataFrame:
    """Tag each export file: ``valid`` JSON or not, and its ``kind`` (results, visits or null).

    A file is of kind ``results`` when its content is a JSON object with a ``results`` array, ``visits`` when
    it has a ``visits`` array instead.
    """
    valid = _valid_json(F.col("content"))
    lists = F.from_json(F.col("content"), "results array<string>, visits array<string>")
    is_object = valid & F.col("content").rlike(r"^\s*\{")
    kind = (F.when(is_object & lists["results"].isNotNull(), F.lit("results"))
            .when(is_object & lists["visits"].isNotNull(), F.lit("visits")))
    return files.withColumns({"valid": valid, "kind": kind})


def read_results_json(files: DataFrame) -> DataFrame:
    """One row per file: ``ok`` with its number of results, ``malformed``, or ``no_results`` (wrong kind)."""
    tagged = classify_exports(files)
    results = F.from_json(F.col("content"), RESULT_SCHEMA)["results"]
    status = (F.when(~F.col("valid"), F.lit("malformed"))
              .when(F.col("kind") == "results", F.lit("ok"))
              .otherwise(F.lit("no_results")))
    return tagged.select("path", status.alias("status"),
                         F.when(status == "ok", F.size(results).cast("bigint")).alias("results"))


def _parsed_results(files: DataFrame) -> DataFrame:
    """Results files with their parsed envelope and a rejection reason (null when accepted)."""
    tagged = classify_exports(files)
    env = F.from_json(F.col("content"), RESULT_SCHEMA)
    bad_date = F.exists(env["results"], lambda r: iso_date(r["extraction_date"]).isNull())
    reason = (F.when(~F.col("valid"), F.lit("malformed"))
              .when(F.coalesce(F.col("kind"), F.lit("")) != "results", F.lit("wrong_kind"))
              .when(bad_date, F.lit("bad_date")))
    return tagged.select("path", "modification_time", export_name(F.col("path")).alias("export_name"),
                         F.when(F.col("kind") == "results", env).alias("env"), reason.alias("reason"))


def export_rejects(files: DataFrame) -> DataFrame:
    """Files the entry converter cannot take, with the reason: malformed, wrong_kind or bad_date."""
    return _parsed_results(files).filter(F.col("reason").isNotNull()).select("path", "reason")


def accepted_results(files: DataFrame) -> DataFrame:
    """Accepted results files: ``export_name``, ``path`` and the parsed envelope ``env``."""
    return _parsed_results(files).filter(F.col("reason").isNull()).select("export_name", "path", "env")


def flat_entries(files: DataFrame, with_positions: bool = False, with_path: bool = False) -> DataFrame:
    """One row per entry of every accepted results file, with the document's fields repeated.

    A missing entry field is null; a missing status is ``success``; a log date that is not ISO is null.
    Placeholder entries are kept. ``with_positions`` adds ``result_no`` and ``entry_no`` (1-based), ``with_path`` the
    file's ``path``.
    """
    # Rejected files are dropped by exploding a null list and filtering above the explode: a filter on the
    # reason, or the size filter Spark infers for a plain explode, would be pushed under the JSON parse and
    # parse every file twice.
    results = F.when(F.col("reason").isNull(), F.col("env.results"))
    docs = (_parsed_results(files)
            .select("path", "export_name", F.posexplode_outer(results).alias("result_pos", "r"))
            .filter(F.col("result_pos").isNotNull()))
    rows = (docs.select("path", "export_name", "result_pos", "r", F.posexplode_outer("r.entries").alias("entry_pos", "e"))
            .filter(F.col("entry_pos").isNotNull()))
    cols = {
        "source_file": F.col("r.source_file"),
        "extraction_date": iso_date(F.col("r.extraction_date")),
        "ocr_confidence": F.col("r.ocr_confidence"),
        "driver_name": F.col("e.driver_name"),
        "log_date": iso_date(F.col("e.log_date")),
        "vehicle_id": F.col("e.vehicle_id"),
        "start_time": F.col("e.start_time"),
        "end_time": F.col("e.end_time"),
        "start_location": F.col("e.start_location"),
        "end_location": F.col("e.end_location"),
        "miles_driven": F.col("e.miles_driven"),
        "fuel_used": F.col("e.fuel_used"),
        "notes": F.col("e.notes"),
        "extraction_status": F.coalesce(F.col("e.extraction_status"), F.lit("success")),
        "error_reason": F.col("e.error_reason"),
        "processing_notes": F.col("r.processing_notes"),
    }
    out = [F.col("export_name")] + [cols[c].alias(c) for c in FLAT_ENTRY_COLUMNS] + [F.col("e.labor_name").alias("labor_name")]
    if with_positions:
        out += [(F.col("result_pos") + 1).cast("int").alias("result_no"),
                (F.col("entry_pos") + 1).cast("int").alias("entry_no")]
    return rows.select(*out, "path") if with_path else rows.select(*out)


def convert_result_exports(files: DataFrame) -> DataFrame:
    """Every accepted results export as one flat entry table (export_name, 16 flat columns, labor_name)."""
    return flat_entries(files)


CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "lineSep": "\n", "quote": '"', "escape": '"', "emptyValue": "",
               "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# Names of the eight entry summary metrics, in report order.
SUMMARY_METRICS = ["Total Records", "Successful Extractions", "Failed Extractions", "Unique Drivers",
                   "Unique Vehicles", "Total Miles", "Total Fuel (gallons)", "Average OCR Confidence"]


def entry_summary_of(entries: DataFrame) -> DataFrame:
    """Eight metrics per export over flat entries, as ``(export_name, metric, value)`` rows."""
    failed = F.col("extraction_status") == FAILED
    agg = entries.groupBy("export_name").agg(
        F.count(F.lit(1)).cast("double").alias("m0"),
        F.count_if(~failed).cast("double").alias("m1"),
        F.count_if(failed).cast("double").alias("m2"),
        F.count_distinct("driver_name").cast("double").alias("m3"),
        F.count_distinct("vehicle_id").cast("double").alias("m4"),
        F.coalesce(F.sum("miles_driven"), F.lit(0.0)).alias("m5"),
        F.coalesce(F.sum("fuel_used"), F.lit(0.0)).alias("m6"),
        F.avg("ocr_confidence").alias("m7"),
    )
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("order"), F.lit(m).alias("metric"), F.col(f"m{i}").alias("value"))
                      for i, m in enumerate(SUMMARY_METRICS)])
    return agg.select("export_name", F.inline(pairs)).select("export_name", "metric", "value")


def entry_summary(files: DataFrame) -> DataFrame:
    return entry_summary_of(convert_result_exports(files))


def result_totals(files: DataFrame) -> DataFrame:
    """Per accepted results file: documents, real entries (placeholders excluded) and the stored totals."""
    env = F.col("env")
    real = F.aggregate(env["results"], F.lit(0).cast("bigint"), lambda acc, r: acc + F.coalesce(F.size(
        F.filter(r["entries"], lambda e: F.coalesce(e["extraction_status"], F.lit("")) != FAILED)), F.lit(0)))
    return accepted_results(files).select(
        "export_name", F.size(env["results"]).cast("bigint").alias("documents"), real.alias("entries"),
        env["metadata"]["total_entries_extracted"].alias("stored_entries"),
        env["metadata"]["pipeline_version"].alias("pipeline_version"))


def read_visits_json(files: DataFrame, *more: str) -> DataFrame:
    """Every visit of every valid visits envelope as a flat row with its file's path, and ``more`` columns of the file."""
    tagged = classify_exports(files).filter(F.col("valid"))
    visits = F.from_json(F.col("content"), VISITS_SCHEMA)["visits"]
    rows = tagged.select("path", *more, F.explode(visits).alias("v"))
    cols = [F.col("v." + c).alias(c) for c in FLAT_VISIT_COLUMNS]
    cols[3] = iso_date(F.col("v.log_date")).alias("log_date")
    return rows.select("path", *more, *cols)


def visit_totals(visits: DataFrame) -> DataFrame:
    """Per visits file: visits, and distinct images, drivers and locations among them."""
    return visits.groupBy("path").agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.count_distinct("source_image").alias("total_images"),
        F.count_distinct("driver_name").alias("unique_drivers"),
        F.count_distinct("location").alias("unique_locations"))


VISIT_SECTIONS = [("driver", "driver_name"), ("category", "location_category"), ("location", "location")]


def visit_counts(visits: DataFrame) -> DataFrame:
    """Visits per driver, category and location for each file, ranked by count (ties by key).

    The three groupings come from one scan: each visit is expanded into its three keys and counted in one
    aggregate, which combines map-side before the shuffle.
    """
    keys = F.array(*[F.struct(F.lit(s).alias("section"), F.col(c).alias("key")) for s, c in VISIT_SECTIONS])
    counted = (visits.select("path", F.inline(keys)).filter(F.col("key").isNotNull())
               .groupBy("path", "section", "key").agg(F.count(F.lit(1)).alias("visits")))
    w = Window.partitionBy("path", "section").orderBy(F.desc("visits"), F.asc("key"))
    return counted.withColumn("rank", F.row_number().over(w).cast("int"))


def latest_export(files: DataFrame) -> DataFrame:
    """Newest file of each kind (results, visits) by modification time, ties to the greater path."""
    newest = F.max_by(F.struct("path", "modification_time"), F.struct("modification_time", "path"))
    return (classify_exports(files).filter(F.col("kind").isNotNull())
            .groupBy("kind").agg(newest.alias("f"))
            .select("kind", "f.path", "f.modification_time"))


def discover_exports(files: DataFrame, pattern: str | None = None) -> DataFrame:
    """JSON export files (base name ends in ``.json``), optionally containing ``pattern``, ranked newest first."""
    name = base_name(F.col("path"))
    cond = name.endswith(".json")
    if pattern is not None:
        cond = cond & (F.instr(name, F.lit(pattern)) > 0)
    listed = files.filter(cond).select("path", "modification_time")
    ranked = with_ordinal(listed, [F.desc("modification_time"), F.desc("path")], name="rank")
    return ranked.select("path", "modification_time", "rank")


REPORT_METRICS = [("Export Timestamp", "export_timestamp", None), ("Total Visits", "total_visits", "total_visits"),
                  ("Total Images", "total_images", "total_images"),
                  ("Unique Drivers", "unique_drivers", "unique_drivers"),
                  ("Unique Locations", "unique_locations", "unique_locations"),
                  ("Pipeline Version", "pipeline_version", None)]


def build_visit_report(files: DataFrame) -> DataFrame:
    """Metric/Value report of the newest visits file: six metadata rows, then ranked count sections.

    A stored metadata value is shown as written; a missing count is recomputed from the visits, and a missing
    timestamp or version shows ``N/A``.
    """
    newest = latest_export(files).filter(F.col("kind") == "visits").select("path")
    chosen = files.join(newest, "path", "left_semi")
    visits = read_visits_json(chosen)
    totals = visit_totals(visits)
    meta = chosen.select("path", F.from_json(F.col("content"), VISITS_SCHEMA)["metadata"].alias("m"))
    joined = meta.join(totals, "path", "left")
    rows = []
    for i, (label, stored, counted) in enumerate(REPORT_METRICS):
        fallback = F.col(counted).cast("string") if counted else F.lit(None).cast("string")
        rows.append(F.struct(F.lit("metadata").alias("section"), F.lit(i + 1).alias("rank"),
                             F.lit(label).alias("metric"),
                             F.coalesce(F.col("m." + stored), fallback, F.lit("N/A")).alias("value")))
    head = joined.select(F.inline(F.array(*rows)))
    counts = visit_counts(visits).select(
        "section", "rank", F.col("key").alias("metric"),
        F.concat(F.col("visits").cast("string"), F.lit(" visits")).alias("value"))
    return head.unionByName(counts)


def audit_driver_names(entries: DataFrame) -> DataFrame:
    """Sorted distinct extracted driver names for lexicon curation; failed rows and placeholders left out."""
    name = F.col("driver_name")
    return (entries.filter(name.isNotNull() & (name != "") & (name != "Unknown Driver")
                           & (F.col("extraction_status") != FAILED))
            .select("driver_name").distinct().orderBy("driver_name"))


def distinct_people(entries: DataFrame) -> DataFrame:
    """Per exported document, its distinct drivers and distinct non-empty labour names (sorted)."""
    labor = F.when(F.col("labor_name") != "", F.col("labor_name"))
    return (entries.filter(F.col("extraction_status") != FAILED)
            .groupBy("export_name", "source_file")
            .agg(F.sort_array(F.collect_set("driver_name")).alias("drivers"),
                 F.sort_array(F.collect_set(labor)).alias("labor_names")))


def with_violations(entries: DataFrame) -> DataFrame:
    """Add ``violations`` (required driver and date, confidence in [0, 1]) and ``valid`` to each entry."""
    name_missing = F.coalesce(F.regexp_replace(F.col("driver_name"), r"(?U)^\s+|\s+$", ""), F.lit("")) == ""
    conf = F.col("ocr_confidence")
    checks = F.array(F.when(name_missing, F.lit("driver_name")),
                     F.when(F.col("log_date").isNull(), F.lit("log_date")),
                     F.when(conf.isNotNull() & ~conf.between(0.0, 1.0), F.lit("ocr_confidence")))
    violations = F.array_compact(checks)
    return entries.withColumn("violations", violations).withColumn("valid", F.size("violations") == 0)


def validate_entries(entries: DataFrame) -> DataFrame:
    """Per entry: the list of violated rules and ``valid``."""
    return with_violations(entries).select("export_name", "source_file", "entry_no", "valid", "violations")


PLAUSIBLE_MILES = (0.0, 1000.0)
PLAUSIBLE_FUEL = (0.0, 100.0)


def vehicle_fuel_economy(entries: DataFrame) -> DataFrame:
    """Per vehicle and month: entries, plausible miles and fuel, and the miles per gallon of entries that have both."""
    miles, fuel = [F.when(F.col(c).between(*limits), F.col(c))
                   for c, limits in (("miles_driven", PLAUSIBLE_MILES), ("fuel_used", PLAUSIBLE_FUEL))]
    both_miles, both_fuel = F.sum(F.when(fuel.isNotNull(), miles)), F.sum(F.when(miles.isNotNull(), fuel))
    return (entries.dropna(subset=["vehicle_id", "log_date"])
            .groupBy("vehicle_id", F.trunc("log_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("entries"), F.coalesce(F.sum(miles), F.lit(0.0)).alias("miles"),
                 F.coalesce(F.sum(fuel), F.lit(0.0)).alias("fuel"),
                 F.when(both_fuel > 0, both_miles / both_fuel).alias("miles_per_gallon")))


def null_implausible(entries: DataFrame, miles: tuple[float, float] = PLAUSIBLE_MILES,
                     fuel: tuple[float, float] = PLAUSIBLE_FUEL) -> DataFrame:
    """Distances outside ``miles`` and fuel amounts outside ``fuel`` (inclusive bounds) become null."""
    m, f = F.col("miles_driven"), F.col("fuel_used")
    return entries.select("export_name", "source_file", "entry_no",
                          F.when(m.between(*miles), m).alias("miles_driven"),
                          F.when(f.between(*fuel), f).alias("fuel_used"))


def normalize_vehicle_ids(entries: DataFrame) -> DataFrame:
    """Distinct exported vehicle ids with spaces removed and upper-cased."""
    raw = entries.select(F.col("vehicle_id").alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", F.upper(F.regexp_replace("raw", " ", "")).alias("vehicle_norm"))


def categorize_visit_locations(visits: DataFrame, categories: DataFrame) -> DataFrame:
    """Category of every distinct visited location by exact match, ``Other`` when it has none."""
    cats = categories.groupBy("location").agg(F.min("category").alias("category"))
    base = visits.select("location").filter(F.col("location").isNotNull()).distinct()
    return (base.join(broadcast_if_small(cats), "location", "left")
            .select("location", F.coalesce(F.col("category"), F.lit("Other")).alias("category")))


# Reference SQL (DuckDB dialect) of some export jobs over a table named export_files.
READ_RESULTS_JSON_SQL = """
SELECT path, status, CASE WHEN status = 'ok' THEN CAST(json_array_length(content, '$.results') AS BIGINT) END AS results
FROM (SELECT path, content,
             CASE WHEN NOT json_valid(content) THEN 'malformed'
                  WHEN json_type(content) = 'OBJECT' AND coalesce(json_type(content, '$.results') = 'ARRAY', false)
                  THEN 'ok' ELSE 'no_results' END AS status
      FROM export_files)
"""

VISIT_TOTALS_SQL = """
WITH f AS (SELECT path, content FROM export_files
           WHERE json_valid(content) AND json_type(content) = 'OBJECT'
             AND coalesce(json_type(content, '$.visits') = 'ARRAY', false)),
v AS (SELECT path, unnest(json_extract(content, '$.visits[*]')) AS j FROM f)
SELECT path, count(*) AS total_visits, count(DISTINCT j ->> 'source_image') AS total_images,
       count(DISTINCT j ->> 'driver_name') AS unique_drivers, count(DISTINCT j ->> 'location') AS unique_locations
FROM v GROUP BY path
"""

LATEST_EXPORT_SQL = """
WITH k AS (SELECT path, modification_time,
                  CASE WHEN NOT json_valid(content) OR json_type(content) <> 'OBJECT' THEN NULL
                       WHEN coalesce(json_type(content, '$.results') = 'ARRAY', false) THEN 'results'
                       WHEN coalesce(json_type(content, '$.visits') = 'ARRAY', false) THEN 'visits' END AS kind
           FROM export_files)
SELECT kind, path, modification_time
FROM (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY modification_time DESC, path DESC) AS rn
      FROM k WHERE kind IS NOT NULL)
WHERE rn = 1
"""

DISCOVER_EXPORTS_SQL = """
SELECT path, modification_time,
       CAST(row_number() OVER (ORDER BY modification_time DESC, path DESC) AS INTEGER) AS rank
FROM export_files
WHERE regexp_extract(path, '([^/]*)$', 1) LIKE '%.json'
"""
