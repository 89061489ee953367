"""The visit branch: documents to flat stop visits (one row per place a driver stopped at).

Each document is routed to one method, and the first that yields stops wins:

* ``form``: a structured log form (``classify_form``). Its header (driver, labourer, vehicle, date) is read
  after the labels and repeated on every stop line of its table (``table_rows``) that names a place.
* ``free_text``: every line is tried against four place-and-time shapes; the first shape that matches a
  line gives that line's stop.
* ``fallback``: known-location mentions in order of first appearance paired with AM/PM times two by two.

Stops are built as arrays inside the document row and exploded once, so sequence numbers come from array
positions and no shuffle is needed for numbering. Header names and place names are resolved in one Python step of the same
task (known mistake, else fuzzy match against the size-checked lexicon, else the raw text), with each task
remembering the strings it has scored, so the whole branch from recognised text to flat visits is one
map-only stage: it scales with the number of input partitions and a hot driver or place never piles up in
one shuffle partition.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, functions as F

from sheetwise.functions import dates, lexmatch, text as tx, times
from sheetwise.operators import documents, header, lookups
from sheetwise.plans.entries import LABOR_VALUE, UNKNOWN_DRIVER
from sheetwise.sources.lexicon import Lexicon

# A clock time on a stop line: hour and minutes (colon or dot) with an optional AM/PM, or an hour with AM/PM.
# A time may not start inside a number, so long reference numbers never yield times.
TIME = (r"(?<![0-9:.])(?:[0-9]{1,2}[:.][0-9]{2}(?![0-9])(?:[ \t]*(?:AM|PM|am|pm)\b)?"
        r"|[0-9]{1,2}[ \t]*(?:AM|PM|am|pm)\b)")
# A place on a form line: 3 to 30 letters, spaces or dashes starting with a letter.
FORM_PLACE = r"(?U)\p{L}[\p{L} \-]{2,29}"
# A reference number noted on a form line: a run of 6 to 10 digits.
FORM_NOTE = r"(?<![0-9])[0-9]{6,10}(?![0-9])"
# A place in free text: 3 to 25 letters or spaces starting with a letter at a word start.
PLACE = r"\b\p{L}[\p{L} ]{2,24}"

TWO_TIMES = r"(?U)^(.*?)(" + TIME + r")(.*?)(" + TIME + r")(.*)$"
ONE_TIME = r"(?U)^(.*?)(" + TIME + r")(.*)$"

# Free-text shapes, tried in this order on each line: (a) place time time, (b) time place time,
# (c) place time. Shape (d), a known location then one or two times, is built from the lexicon.
SHAPE_A = r"(?U)(" + PLACE + r")[ \t]+(" + TIME + r")[ \t]+(" + TIME + r")"
SHAPE_B = r"(?U)(" + TIME + r")[ \t]+(" + PLACE + r")[ \t]+(" + TIME + r")"
SHAPE_C = r"(?U)(" + PLACE + r")[ \t]+(" + TIME + r")"

# A form's driver, up to the end of the line or the next label on it.
FORM_DRIVER = [r"(?iU)\bdriver name[ \t]*:?[ \t]*([^\n]*)",
               r"(?imU)^[ \t]*(?:driver|name)[ \t]*:[ \t]*([^\n]*?)[ \t]*(?=$|\b(?:labou?r|vehicle|plate|date|time)\b)"]
FORM_VEHICLE = [r"(?iU)vehicle id / plate[ \t]*:?[ \t]*([A-Za-z0-9][A-Za-z0-9 ]{1,11})",
                r"(?iU)\bvehicle\b[ \t]*:?[ \t]*([A-Za-z0-9][A-Za-z0-9 ]{1,11})",
                r"(?iU)\bplate\b[ \t]*:?[ \t]*([A-Za-z0-9][A-Za-z0-9 ]{1,11})"]

STOP_TYPE = "struct<place:string,arrival:string,departure:string,notes:string>"


def _nonempty(c: Column) -> Column:
    return tx.once(tx.strip_whitespace(c), tx.null_if_empty)


def _place_in(segment: Column) -> Column:
    return tx.once(tx.strip_whitespace(F.regexp_extract(segment, FORM_PLACE, 0)), lambda p: F.when(F.length(p) >= 3, p))


def table_row(line: Column) -> Column:
    """Arrival, departure, place and note of one form line by the positions of its time tokens.

    With two or more times the first two are arrival and departure, and the place is taken between them,
    else after, else before; the note is the first 6-10 digit run. With one time there is no departure, the
    place is after or else before it, and the note is empty. Without a time, or a place, the result is null.
    """
    two = [F.regexp_extract(line, TWO_TIMES, g) for g in range(1, 6)]
    one = [F.regexp_extract(line, ONE_TIME, g) for g in range(1, 4)]
    has_two = line.rlike(TWO_TIMES)
    has_one = line.rlike(ONE_TIME)
    note = F.regexp_extract(line, FORM_NOTE, 0)
    place_two = F.coalesce(_place_in(two[2]), _place_in(two[4]), _place_in(two[0]))
    place_one = F.coalesce(_place_in(one[2]), _place_in(one[0]))
    stop_two = F.struct(place_two.alias("place"), two[1].alias("arrival"), two[3].alias("departure"),
                        note.alias("notes"))
    stop_one = F.struct(place_one.alias("place"), one[1].alias("arrival"),
                        F.lit(None).cast("string").alias("departure"), F.lit("").alias("notes"))
    return F.when(has_two, stop_two).when(has_one, stop_one).cast(STOP_TYPE)


def form_lines(text: Column) -> Column:
    """Stop-line candidates of a form: lines trimmed, blank and heading lines dropped."""
    lines = F.transform(F.split(text, "\n", -1), tx.strip_whitespace)

    def keep(line: Column) -> Column:
        low = F.lower(line)
        heading = None
        for w in documents.TABLE_HEADER_WORDS:
            cond = F.instr(low, w) > 0
            heading = cond if heading is None else heading | cond
        return (line != "") & ~heading

    return F.filter(lines, keep)


# A column head of the stop table and the rest of its line.
TABLE_HEAD = r"(?i)time (?:arrived|departed)[^\n]*\n?"


def table_body(text: Column) -> Column:
    """The text after the stop table's column-heading line, or the whole text when there is none."""
    return F.coalesce(F.get(F.split(text, TABLE_HEAD, 2), F.lit(1)), text)


def form_stops(text: Column) -> Column:
    """Array of raw stops (place, arrival, departure, notes) of a form's table, lines with a place only.

    Only lines below the table's column heads are stop lines when the heads are present, so header lines
    such as a work start time never become stops.
    """
    rows = F.transform(form_lines(table_body(text)), table_row)
    return F.filter(rows, lambda r: r.isNotNull() & r["place"].isNotNull())


def _known_shape(lexicon: Lexicon) -> str | None:
    names = sorted({v for v, _ in lexicon.known("location")}, key=lambda s: (-len(s), s))
    if not names:
        return None
    alt = "|".join(re.escape(n) for n in names)
    return r"(?iU)(" + alt + r")[^\p{L}0-9\n]*(" + TIME + r")(?:[ \t]+(" + TIME + r"))?"


def free_text_stop(line: Column, known_shape: str | None) -> Column:
    """The stop of one free-text line: the first of the shapes a, b, c, d that matches, else null."""
    def stop(pattern: str, place: int, arrival: int, departure: int | None) -> Column:
        dep = _nonempty(F.regexp_extract(line, pattern, departure)) if departure else F.lit(None).cast("string")
        return F.struct(_nonempty(F.regexp_extract(line, pattern, place)).alias("place"),
                        _nonempty(F.regexp_extract(line, pattern, arrival)).alias("arrival"),
                        dep.alias("departure"), F.lit(None).cast("string").alias("notes"))

    chain = (F.when(line.rlike(SHAPE_A), stop(SHAPE_A, 1, 2, 3))
             .when(line.rlike(SHAPE_B), stop(SHAPE_B, 2, 1, 3))
             .when(line.rlike(SHAPE_C), stop(SHAPE_C, 1, 2, None)))
    if known_shape:
        chain = chain.when(line.rlike(known_shape), stop(known_shape, 1, 2, 3))
    return chain.cast(STOP_TYPE)


def free_text_stops(text: Column, lexicon: Lexicon) -> Column:
    shape = _known_shape(lexicon)
    rows = F.transform(F.split(text, "\n", -1), lambda line: free_text_stop(line, shape))
    return F.filter(rows, lambda r: r.isNotNull() & (F.length(r["place"]) > 2))


def written_stops(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per document: the raw ``stops`` that it writes with their places, null if none, and the ``method`` that read them.

    A document without such stops has its AM/PM ``times``, for pairing with the known locations that it mentions. Each
    later method is computed only for documents the earlier ones left without stops.
    """
    def none(c: str) -> Column:
        return F.coalesce(F.size(F.col(c)), F.lit(0)) <= 0

    text = F.col("text")
    is_form = documents.form_marker_count(text) >= documents.FORM_MIN_MARKERS
    return (docs.withColumn("_form", F.when(is_form, form_stops(text)))
            .withColumn("_free", F.when(none("_form"), free_text_stops(text, lexicon)))
            .withColumn("method", F.when(~none("_form"), F.lit("form")).when(~none("_free"), F.lit("free_text")))
            .withColumns({"stops": F.when(F.col("method") == "form", F.col("_form"))
                          .when(F.col("method") == "free_text", F.col("_free")),
                          "times": F.when(F.col("method").isNull(), times.find_ampm_times(text))})
            .drop("_form", "_free"))


def _written(patterns: list[str]) -> Column:
    """What the first of the patterns that finds anything reads in the text, or null."""
    return F.coalesce(*[_nonempty(F.regexp_extract(F.col("text"), p, 1)) for p in patterns])


def _exact_vehicle(raw: Column, lexicon: Lexicon) -> Column:
    """Known vehicle ids stay, an exactly equal known mistake is corrected, others pass unchanged."""
    known = [(v, v) for v, _ in lexicon.known("vehicle")]
    fixes = [(a, v) for a, v, _ in lexicon.mistakes("vehicle", non_empty=True)]
    return F.coalesce(lexmatch.exact_value(raw, known + fixes), raw)


def visit_headers(routed: DataFrame, lexicon: Lexicon, **searches: Column) -> DataFrame:
    """Header of every routed document, read the way its ``method`` reads it; other columns stay.

    Form documents: driver after ``Driver Name`` resolved against the person lexicon (alias, fuzzy at 70,
    title case), else the free-text driver finder; vehicle after ``Vehicle ID / Plate``, ``Vehicle`` or
    ``Plate``, normalised and corrected by exact lookup, else the free-text vehicle finder. Other documents use
    the free-text finders. The date is read by ``dates.written_date``. The labourer is the resolved value after ``Labor Name``/``Labour Name``.
    All finders run in one pass over all documents, together with further lexicon ``searches``.
    """
    is_form, text = F.col("method") == "form", F.col("text")
    base = routed.withColumns({"_raw_driver": F.when(is_form, _written(FORM_DRIVER)),
                               "_raw_vehicle": F.when(is_form, tx.normalize_vehicle_id(_written(FORM_VEHICLE)))})
    # The free-text finders run only where the form header leaves the field open.
    driver_text, vehicle_text = F.when(F.col("_raw_driver").isNull(), text), F.when(F.col("_raw_vehicle").isNull(), text)
    # All names are looked up in one step, so each document goes to Python once.
    free = base.withColumns({"_form_driver": lookups.person_name(F.col("_raw_driver"), lexicon),
                             "labor_name": lookups.person_name(_written([LABOR_VALUE]), lexicon),
                             "_form_vehicle": _exact_vehicle(F.col("_raw_vehicle"), lexicon),
                             "_driver": header.driver_search(driver_text, lexicon),
                             "_vehicle": header.vehicle_search(vehicle_text, lexicon), **searches})
    free = header.vehicle_columns(header.driver_columns(free, "_driver", driver_text), "_vehicle", vehicle_text)
    kept = [c for c in routed.columns if c not in ("image_id", "source_file", "text")]
    return free.select("image_id", "source_file", *kept, *searches,
                       F.coalesce("_form_driver", "driver_name").alias("driver_name"), "labor_name",
                       F.coalesce("_form_vehicle", "vehicle_id").alias("vehicle_id"),
                       dates.written_date(text, dates.writes_day_first(text)).alias("log_date"))


def form_header(forms: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Header of each form document: driver, labourer, vehicle and date after their labels, with fallbacks."""
    routed = forms.select("image_id", "source_file", "text", F.lit("form").alias("method"))
    return visit_headers(routed, lexicon).drop("method")


VISIT_COLUMNS = ["source_image", "driver_name", "labor_name", "log_date", "location", "location_category",
                 "arrival_time", "departure_time", "vehicle_id", "visit_sequence", "notes", "method",
                 "date_imputed", "image_id"]


def extract_visits(docs: DataFrame, lexicon: Lexicon, as_of: dt.date) -> DataFrame:
    """Flat visits of every document with the method that found them.

    Form documents take the form header, others the free-text header. Times are read as written (an
    unmarked hour from 1 to 7 counts as afternoon); places are resolved and categorised; a missing driver
    becomes ``Unknown Driver`` and a missing date the run date (flagged by ``date_imputed``).
    """
    routed = written_stops(docs.select("image_id", "source_file", "text"), lexicon)
    places = F.transform("stops", lambda s: s["place"])
    headed = visit_headers(routed, lexicon, placed=lookups.placed(places, F.when(F.col("method").isNull(), F.col("text")), lexicon))

    def stop(place: Column, i: Column) -> Column:
        written = F.get("stops", i)
        # Each stop carries its document's method, so a later filter on the method stays above the explode.
        return F.struct(place["location"].alias("location"), place["category"].alias("category"),
                        F.coalesce(written["arrival"], F.get("times", 2 * i)).alias("arrival"),
                        F.coalesce(written["departure"], F.get("times", 2 * i + 1)).alias("departure"),
                        written["notes"].alias("notes"), F.coalesce("method", F.lit("fallback")).alias("method"))

    # Documents without stops are dropped after the explode, never before it: a filter on the size of the array (which
    # Spark infers for a plain explode) is pushed under the projection computing it and would repeat the whole routing
    # expression. ``posexplode_outer`` infers no such filter.
    stops = (headed.select("*", F.posexplode_outer(F.transform("placed", stop)).alias("pos", "s"))
             .drop("stops", "times", "placed", "method").filter(F.col("pos").isNotNull()))
    method = F.col("s.method")
    note = (F.when(method == "form", F.col("s.notes"))
            .when(method == "free_text", F.concat(F.lit("Extracted from "), F.col("source_file")))
            .otherwise(F.concat(F.lit("Extracted from "), F.col("source_file"), F.lit(" (fallback method)"))))
    name = tx.title_case(F.col("driver_name"))
    return stops.select(
        F.col("source_file").alias("source_image"),
        F.coalesce(F.when(name != "", name), F.lit(UNKNOWN_DRIVER)).alias("driver_name"),
        "labor_name",
        F.coalesce(F.col("log_date"), F.lit(as_of).cast("date")).alias("log_date"),
        "s.location", F.col("s.category").alias("location_category"),
        times.parse_time(F.col("s.arrival")).alias("arrival_time"),
        times.parse_time(F.col("s.departure")).alias("departure_time"),
        tx.normalize_vehicle_id(F.col("vehicle_id")).alias("vehicle_id"),
        (F.col("pos") + 1).cast("int").alias("visit_sequence"),
        note.alias("notes"), method.alias("method"),
        F.col("log_date").isNull().alias("date_imputed"),
        "image_id")


def table_rows(docs: DataFrame) -> DataFrame:
    """Every stop line of the form documents with its raw arrival, departure, place and note.

    Stop lines stand below the table's column heads, where there are any, and hold a time.
    """
    forms = docs.filter(documents.form_marker_count(F.col("text")) >= documents.FORM_MIN_MARKERS)
    rows = forms.select("image_id", F.posexplode(F.transform(form_lines(table_body(F.col("text"))),
                                                               lambda l: F.struct(l.alias("line"),
                                                                                  table_row(l).alias("r")))
                                                  ).alias("pos", "x"))
    stops = rows.filter(F.col("x.r.arrival").isNotNull())
    return stops.select("image_id", (F.col("pos") + 1).cast("int").alias("row_no"), F.col("x.line").alias("line"),
                       F.col("x.r.arrival").alias("arrival"), F.col("x.r.departure").alias("departure"),
                       F.col("x.r.place").alias("place"), F.col("x.r.notes").alias("notes"))


def stops_per_driver_category(docs: DataFrame, lexicon: Lexicon, as_of: dt.date) -> DataFrame:
    """Stops per driver and location category on form sheets.

    Only form documents are routed (a form whose table yields no stop falls to another method and is left
    out). The count is combined map-side before the shuffle on the two keys, so a driver writing a third
    of all sheets adds one partial count per task, not a hot partition.
    """
    forms = docs.filter(documents.form_marker_count(F.col("text")) >= documents.FORM_MIN_MARKERS)
    return (extract_visits(forms, lexicon, as_of).filter(F.col("method") == "form")
            .groupBy("driver_name", "location_category").agg(F.count(F.lit(1)).alias("stops")))


def visit_method_rows(visits: DataFrame, method: str) -> DataFrame:
    return visits.filter(F.col("method") == method)
