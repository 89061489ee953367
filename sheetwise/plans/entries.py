"""The shift-entry branch: documents to scored, validated shift entries nested under their document.

Steps, all on DataFrames:

1. ``blocks``: each document is cut into disjoint blocks, one per shift: where a labelled line repeats what the shift
   already tells, else at its written dates. The cut happens on the raw text so line structure survives.
2. ``clean``: inside every line whitespace runs become one space, and letters misread
   inside numbers are repaired. Lines are kept, so a labelled value ends at the end of its line.
3. ``fields``: driver, date, vehicle, shift times, route, distance, fuel, notes and labourer. Fuzzy lookups
   score distinct candidate strings only.
4. ``score and gate``: the entry confidence is the mean of the positive field scores; a block with neither
   driver nor date scores 0. Entries at or above the gate are accepted.
5. ``nest``: per document, accepted entries in block order, processing notes and the document confidence.

The only shuffle is the final nesting by document (a handful of blocks per key, so no key is hot). A simpler set of rules
for step 3, without scores and gate, is in ``plans.plain_entries``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from sheetwise.functions import dates, fields, text as tx
from sheetwise.operators import documents, header, lookups
from sheetwise.sources.lexicon import Lexicon

UNKNOWN_DRIVER = "Unknown Driver"
KEYS = ["image_id", "block_no"]


#: Entries with a lower confidence are not accepted.
GATE = 0.3

# A labourer written after a Labor Name or Labour Name label, up to the end of the line.
LABOR_VALUE = r"(?iU)\blabou?r name[ \t]*:?[ \t]*([^\n]*)"


def clean_lines(text: Column, repair: bool) -> Column:
    """Collapse whitespace inside each line (lines stay), drop empty lines, optionally repair digits."""
    lines = F.filter(F.transform(F.split(text, r"\r?\n", -1), tx.collapse_whitespace), lambda s: s != "")
    joined = F.array_join(lines, "\n")
    return tx.repair_digits(joined) if repair else joined


def blocks(docs: DataFrame, repair: bool = True, keep_empty: bool = False) -> DataFrame:
    """Blocks of every document with the document's id columns and the cleaned block text ``text``.

    With ``keep_empty`` a document without any block keeps one row with a null ``block_no`` and ``text``, so
    later per-document steps need no join back to the documents.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    cut = docs.select("image_id", "source_file", "ocr_confidence",
                      dates.writes_day_first(F.col("text")).alias("day_first"),
                      explode(documents.shift_array(F.col("text"))).alias("pos", "raw"))
    return cut.select("image_id", "source_file", "ocr_confidence", "day_first",
                      (F.col("pos") + 1).cast("int").alias("block_no"),
                      clean_lines(F.col("raw"), repair).alias("text"))


def labourer_text(text: Column) -> Column:
    """What is written after a labourer label, or null."""
    return tx.once(tx.strip_whitespace(F.regexp_extract(text, LABOR_VALUE, 1)), lambda raw: F.when(raw != "", raw))


def extract_fields(blocks_df: DataFrame, lexicon: Lexicon, as_of: dt.date) -> DataFrame:
    """All entry fields of each block with their confidences."""
    text = F.col("text")
    # All names are looked up in one step, so each block goes to Python once.
    out = blocks_df.withColumns({
        "_driver": header.driver_search(text, lexicon),
        "_vehicle": header.vehicle_search(text, lexicon),
        "_start": header.place_search(text, header.ROUTE_START, lexicon),
        "_end": header.place_search(text, header.ROUTE_END, lexicon),
        "labor_name": lookups.person_name(labourer_text(text), lexicon)})
    out = header.driver_columns(out, "_driver", text)
    out = header.vehicle_columns(out, "_vehicle", text)
    out = header.route_columns(out, "_start", "_end", text)
    out = header.extract_shift_times(out)
    log_date = dates.written_date(text, F.col("day_first"))
    out = (out.withColumn("log_date", log_date)
           .withColumn("date_confidence", dates.date_confidence(F.col("log_date"), as_of)))
    out = fields.apply_specs(out, "text", [fields.DISTANCE, fields.FUEL])
    return (out.withColumnRenamed("distance", "miles_driven")
           .withColumnRenamed("fuel", "fuel_used")
           .withColumn("distance_confidence", fields.field_confidence(F.col("miles_driven"), fields.DISTANCE))
           .withColumn("fuel_confidence", fields.field_confidence(F.col("fuel_used"), fields.FUEL))
           .withColumn("notes", tx.strip_whitespace(fields.field_value(text, fields.NOTES))))


SCORE_COLUMNS = ["driver_confidence", "date_confidence", "vehicle_confidence", "times_confidence",
                 "route_confidence", "distance_confidence", "fuel_confidence"]


def identify_entries(fields_df: DataFrame, as_of: dt.date) -> DataFrame:
    """Whether a block names a driver or a date (``has_identity``), the defaults for what it lacks, and normal forms."""
    name = tx.title_case(F.col("driver_name"))
    return fields_df.withColumns({
        "has_identity": F.col("driver_name").isNotNull() | F.col("log_date").isNotNull(),
        "date_imputed": F.col("log_date").isNull(),
        "driver_name": F.coalesce(F.when(name != "", name), F.lit(UNKNOWN_DRIVER)),
        "log_date": F.coalesce(F.col("log_date"), F.lit(as_of).cast("date")),
        "vehicle_id": tx.normalize_vehicle_id(F.col("vehicle_id"))})


def score_entries(fields_df: DataFrame, as_of: dt.date) -> DataFrame:
    """Entry confidence, identity defaults, normalisation and the acceptance gate."""
    scores = F.filter(F.array(*[F.col(c) for c in SCORE_COLUMNS]), lambda s: s > 0)
    mean = F.when(F.size(scores) > 0, F.aggregate(scores, F.lit(0.0), lambda a, s: a + s) / F.size(scores))
    return (identify_entries(fields_df, as_of)
            .withColumn("entry_confidence", F.when(F.col("has_identity"), F.coalesce(mean, F.lit(0.0))).otherwise(F.lit(0.0)))
            .withColumn("accepted", F.col("has_identity") & (F.col("entry_confidence") >= GATE)))


def block_note() -> Column:
    n, conf = F.col("block_no").cast("string"), F.format_number(F.col("entry_confidence"), 2)
    return F.when(F.col("accepted"), F.concat(F.lit("Entry "), n, F.lit(": extracted with "), conf, F.lit(" confidence"))) \
        .otherwise(F.concat(F.lit("Entry "), n, F.lit(": rejected (confidence: "), conf, F.lit(")")))


ENTRY_STRUCT_FIELDS = ["driver_name", "log_date", "vehicle_id", "start_time", "end_time", "start_location",
                       "end_location", "miles_driven", "fuel_used", "notes", "labor_name", "distance_unit",
                       "fuel_unit", "date_imputed", "entry_confidence"]


def scored_entries(docs: DataFrame, lexicon: Lexicon, as_of: dt.date) -> DataFrame:
    """One row per block with every field, the entry confidence, ``accepted`` and the block's note."""
    cut = blocks(docs, keep_empty=True)
    return (score_entries(extract_fields(cut, lexicon, as_of), as_of)
            .withColumn("accepted", F.col("block_no").isNotNull() & F.col("accepted"))
            .withColumn("note", F.when(F.col("block_no").isNotNull(), block_note())))


def nest_entries(scored: DataFrame, as_of: dt.date, with_blocks: bool = False) -> DataFrame:
    """Per document: accepted entries in block order, notes joined by ``; `` and the document confidence.

    ``scored`` holds every block row plus one row with a null ``block_no`` for a document without blocks, so
    one aggregation by ``image_id`` gives every document (no join back to the documents). Without
    accepted entries that have a confidence, the recogniser's stays. ``with_blocks`` adds the number of ``blocks``.
    """
    entry = F.struct(*[F.col(c) for c in ["block_no"] + ENTRY_STRUCT_FIELDS])
    per_doc = scored.groupBy("image_id").agg(
        F.max("source_file").alias("source_file"),
        F.max("ocr_confidence").alias("recognizer_confidence"),
        F.array_sort(F.collect_list(F.when(F.col("accepted"), entry))).alias("entries"),
        F.sort_array(F.collect_list(F.when(F.col("block_no").isNotNull(), F.struct("block_no", "note"))))
        .alias("notes"))
    # The mean is summed in block order, so it does not depend on the order rows arrive in.
    accepted = F.col("entries")
    mean = F.when(F.size(accepted) > 0,
                  F.aggregate(accepted, F.lit(0.0), lambda acc, e: acc + e["entry_confidence"]) / F.size(accepted))
    return per_doc.select(
        "image_id", "source_file", F.lit(as_of).cast("date").alias("extraction_date"),
        F.coalesce(mean, F.col("recognizer_confidence")).alias("ocr_confidence"), "recognizer_confidence",
        F.array_join(F.transform(F.col("notes"), lambda n: n["note"]), "; ").alias("processing_notes"),
        F.transform(F.col("entries"), lambda e: e.dropFields("block_no")).alias("entries"),
        *[F.size("notes").cast("long").alias("blocks")] * with_blocks)


def parse_entries(docs: DataFrame, lexicon: Lexicon, as_of: dt.date) -> DataFrame:
    """Documents to results: one row per document with its accepted entries nested in block order."""
    return nest_entries(scored_entries(docs, lexicon, as_of), as_of)


def document_notes(docs: DataFrame, lexicon: Lexicon, as_of: dt.date) -> DataFrame:
    """Per document: its processing notes, document confidence and the counts of blocks and accepted entries."""
    return nest_entries(scored_entries(docs, lexicon, as_of), as_of, with_blocks=True).select(
        "image_id", "processing_notes", F.col("ocr_confidence").alias("document_confidence"), "blocks",
        F.size("entries").cast("long").alias("accepted_entries"))
