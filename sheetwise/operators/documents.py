"""Document-level jobs: one row (or one row per part) per recognised document.

Every job is a projection or a generator over the documents table with JVM-side expressions only; none of them
shuffles, so they scale with the number of input partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from sheetwise.functions import dates, fields, shifts, text as tx, times

DEFAULT_AS_OF = dt.date(2024, 2, 1)

# Phrases that mark a structured log form: sheet titles, the column heads of the stop table and header
# labels. A document holding at least FORM_MIN_MARKERS of them is a form.
FORM_MARKERS = [
    "Driver's Daily Time Log",
    "Time Log & Run Sheet",
    "Time Arrived",
    "Time Departed",
    "Location & Purpose",
    "Daily Movement & Stop Log",
    "Vehicle ID / Plate",
    "Driver Name:",
    "Labor Name:",
    "Time Started Work:",
    "Time Ended Work:",
]
FORM_MIN_MARKERS = 3


def form_marker_count(text_col):
    low = F.lower(text_col)
    return sum((F.instr(low, F.lower(F.lit(m))) > 0).cast("int") for m in FORM_MARKERS)


def classify_form(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Count the form markers of each document and flag forms."""
    markers = form_marker_count(F.col(text_col))
    return (docs.select("image_id", markers.alias("markers"))
            .withColumn("is_form", F.col("markers") >= FORM_MIN_MARKERS))


def normalize_whitespace(docs: DataFrame) -> DataFrame:
    return docs.select("image_id", tx.collapse_whitespace(F.col("text")).alias("text_norm"))


def repair_digits(normalized: DataFrame, text_col: str = "text_norm") -> DataFrame:
    return normalized.select("image_id", tx.repair_digits(F.col(text_col)).alias("text_fixed"))


def extract_date(docs: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    log_date = dates.find_log_date(F.col("text"))
    return (docs.select("image_id", log_date.alias("log_date"))
            .withColumn("date_confidence", dates.date_confidence(F.col("log_date"), as_of)))


def _measure(docs: DataFrame, spec: fields.FieldSpec, name: str) -> DataFrame:
    out = fields.apply_specs(docs.select("image_id", "text"), "text", [spec])
    return out.select("image_id", F.col(spec.name).alias(name), F.col(spec.name + "_unit").alias("unit"),
                      fields.field_confidence(F.col(spec.name), spec).alias("confidence"))


def extract_distance(docs: DataFrame) -> DataFrame:
    """Distance driven with its unit (miles or km) and a plausibility score."""
    return _measure(docs, fields.DISTANCE, "distance")


def extract_fuel(docs: DataFrame) -> DataFrame:
    """Fuel used with its unit (gallons or litres) and a plausibility score."""
    return _measure(docs, fields.FUEL, "fuel")


def extract_notes(docs: DataFrame) -> DataFrame:
    notes = fields.field_value(F.col("text"), fields.NOTES)
    return docs.select("image_id", tx.strip_whitespace(notes).alias("notes"))


def find_times(docs: DataFrame) -> DataFrame:
    """Every AM/PM clock time of each document in text order, one row per time."""
    return (docs.select("image_id", F.posexplode(times.find_ampm_times(F.col("text"))).alias("pos", "time"))
            .select("image_id", (F.col("pos") + 1).cast("int").alias("position"), "time"))


def extract_invoice_fields(docs: DataFrame, specs: list[fields.FieldSpec] | None = None) -> DataFrame:
    """Invoice documents with the fields of an invoice spec; documents lacking a required field drop out."""
    specs = specs or fields.INVOICE_SPECS
    invoices = docs.filter(F.instr(F.lower(F.col("text")), "invoice number") > 0).select("image_id", "text")
    out = fields.apply_specs(invoices, "text", specs)
    return out.select("image_id", *[s.name for s in specs])


def invoice_totals_by_customer(docs: DataFrame, values: DataFrame, aliases: DataFrame) -> DataFrame:
    """Number and total amount of the invoices of each customer, with customers resolved through the lexicon tables."""
    specs = [*fields.INVOICE_SPECS, fields.INVOICE_CUSTOMER]
    read = fields.resolve_fields(extract_invoice_fields(docs, specs), specs, values, aliases)
    return read.groupBy("customer").agg(F.max("customer_in_lexicon").alias("in_lexicon"), F.count(F.lit(1)).alias("invoices"),
                                        F.sum("amount").alias("amount"))


# Block boundaries when a document holds no date: lines naming a driver.
_DRIVER_LINE = r"(?imdU)^(?=[^\n]*\b(?:driver|name)\b)"
# A line that begins with a driver or date label.
_SHIFT_LABEL = r"(?im)^[\s\uFEFF]*(?:(?:driver|operator|employee|name)(?:[ \t]+name)?|date)[ \t]*:"
# A private-use character marks block starts before the text is split.
_CUT = "\ue000"


def block_array(text):
    """Cut a text into disjoint shift blocks (array of trimmed, non-empty strings in text order).

    The first date format (case-sensitive, in format order) that occurs anywhere starts a block at each of its
    matches; with no date, each line naming a driver starts one; text before the first start joins the first
    block. Otherwise the whole text is one block.
    """
    marked = F.coalesce(*(
        [F.when(text.rlike(dates.format_regex(i, ignore_case=False)),
                F.regexp_replace(text, dates.format_regex(i, ignore_case=False), _CUT + "$0"))
         for i in range(len(dates.DATE_FORMATS))]
        + [F.when(text.rlike(_DRIVER_LINE), F.regexp_replace(text, _DRIVER_LINE, _CUT)), text]))
    return _split_marked(marked)


def shift_array(text: Column) -> Column:
    """Cut a text into one block per shift, each with its own labels.

    Labelled lines are read one by one (see ``functions.shifts``). A text without driver and date labels is cut at its
    written dates.
    """
    dated = F.coalesce(*[F.when(text.rlike(dates.format_regex(i, ignore_case=False)),
                                F.regexp_replace(text, dates.format_regex(i, ignore_case=False), _CUT + "$0"))
                         for i in range(len(dates.DATE_FORMATS))], text)
    labelled = text.rlike(_SHIFT_LABEL)
    return F.coalesce(shifts.shift_texts(F.when(labelled, text)), _split_marked(dated))


def _split_marked(marked: Column) -> Column:
    """Trimmed, non-empty parts between block marks; what precedes the first mark joins the first block."""
    def join(parts: Column) -> Column:
        n = F.size(parts)
        return F.when(n > 1, F.concat(F.array(F.concat(F.get(parts, 0), F.get(parts, 1))),
                                      F.slice(parts, 3, F.greatest(n - 2, F.lit(0))))).otherwise(parts)

    joined = tx.once(F.split(marked, _CUT, -1), join)
    return F.filter(F.transform(joined, tx.strip_whitespace), lambda b: b != "")


def split_entries(docs: DataFrame) -> DataFrame:
    return (docs.select("image_id", F.posexplode(block_array(F.col("text"))).alias("pos", "block"))
            .select("image_id", (F.col("pos") + 1).cast("int").alias("block_no"), "block"))


# Lines of a form's stop table that are headings, not stops.
TABLE_HEADER_WORDS = ["time arrived", "time departed", "location", "instructions"]


def table_lines(forms: DataFrame) -> DataFrame:
    """Candidate stop lines of form documents, numbered by position before blank and heading lines drop."""
    lines = forms.select("image_id", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "line"))
    line = tx.strip_whitespace(F.col("line"))
    low = F.lower(line)
    heading = None
    for w in TABLE_HEADER_WORDS:
        cond = F.instr(low, w) > 0
        heading = cond if heading is None else heading | cond
    return (lines.select("image_id", (F.col("pos") + 1).cast("int").alias("line_no"), line.alias("line"))
            .filter((F.col("line") != "") & ~heading))


def form_dates(forms: DataFrame, day_first: bool = False) -> DataFrame:
    """The date after a form's Date label, falling back to the free-text date finder."""
    labelled = dates.labelled_date(F.col("text"), day_first=day_first)
    fallback = dates.find_log_date(F.col("text"))
    return forms.select(
        "image_id",
        F.coalesce(labelled, fallback).alias("log_date"),
        F.when(labelled.isNotNull(), F.lit("label")).when(fallback.isNotNull(), F.lit("fallback")).alias("method"))


def _marker_sql() -> str:
    return " + ".join("CAST(contains(lower(text), lower('{}')) AS INTEGER)".format(m.replace("'", "''"))
                      for m in FORM_MARKERS)


# Reference SQL (DuckDB dialect) of classify_form over a table named ocr_results.
CLASSIFY_FORM_SQL = f"""
SELECT image_id, markers, markers >= {FORM_MIN_MARKERS} AS is_form
FROM (SELECT image_id, CAST({_marker_sql()} AS INTEGER) AS markers
      FROM (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY recognized_at DESC, attempt DESC) AS rn
            FROM ocr_results)
      WHERE rn = 1 AND text IS NOT NULL)
"""


# Unicode whitespace (the White_Space property) spelled out for engines whose \s is ASCII-only.
UNICODE_WS_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Reference SQL (DuckDB dialect) of normalize_whitespace and repair_digits over a table named ocr_results.
RECOGNISED_TEXT_SQL = """
SELECT image_id, text
FROM (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY recognized_at DESC, attempt DESC) AS rn
      FROM ocr_results)
WHERE rn = 1 AND text IS NOT NULL
"""

NORMALIZE_WHITESPACE_SQL = f"""
SELECT image_id,
       regexp_replace(regexp_replace(text, '{UNICODE_WS_CLASS}+', ' ', 'g'), '^ | $', '', 'g') AS text_norm
FROM ({RECOGNISED_TEXT_SQL}) AS d
"""

REPAIR_DIGITS_SQL = f"""
SELECT image_id,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(text_norm,
           '([0-9])O([0-9:])', '\\1' || '0' || '\\2', 'g'),
           '([0-9])l([0-9:])', '\\1' || '1' || '\\2', 'g'),
           '([0-9])S([0-9:])', '\\1' || '5' || '\\2', 'g'),
           '([0-9])G([0-9:])', '\\1' || '6' || '\\2', 'g') AS text_fixed
FROM ({NORMALIZE_WHITESPACE_SQL}) AS n
"""
