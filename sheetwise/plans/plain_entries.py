"""Shift entries by a plain set of rules, for clean sheets or as a second opinion on ``plans.entries``.

Blocks, identity defaults and nesting are shared with ``plans.entries``. The rules differ: letters inside numbers are not
repaired, fields have no scores and entries no gate, so every block that names a driver or a date becomes an entry and the
recogniser's confidence stays that of the document. Names match more loosely, vehicles only exactly, and places without a
start or end label count too.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from sheetwise.functions import dates, fields, lexmatch, similarity, text as tx, times
from sheetwise.operators import header, lookups
from sheetwise.plans import entries
from sheetwise.sources.lexicon import Lexicon

PERSON_THRESHOLD = 70

# 2 to 30 letters or spaces after a driver, operator, name or labourer's name label.
PERSON_LABELLED = r"(?iU)\b(?:(?:driver|operator)(?:[ \t]+name)?|(?:labou?r[ \t]+)?name)\b[ \t]*:?[ \t]*([\p{L} ]{2,30})"
# Each two neighbouring words of three or more letters that begin with capitals; pairs may share a word.
CAPITALISED_WORDS = r"(?U)(?<!\S)(?=(\p{Lu}\p{L}{2,}[ \t]+\p{Lu}\p{L}{2,})(?!\S))\p{Lu}"
LABOURER = r"(?iU)\blabou?r[ \t]+name\b[ \t]*:?[ \t]*([\p{L} ]{2,30})"
VEHICLE_LABELLED = r"(?iU)\b(?:vehicle|truck|unit)\b(?:[ \t]+id)?[ \t]*[:#]?[ \t]*([A-Za-z0-9]{3,10})\b"
VEHICLE_NUMBER = r"(?U)\b([0-9]{5,6})\b"
# A place that isn't said to be the start or the end.
PLACE_LABELLED = r"(?iU)(?<!\b(?:start|from|end|to)[ \t])\blocation\b[ \t]*:[ \t]*([\p{L}0-9 ,.\-]{5,50})"

# Measures are read as written: the first three shapes of each, whatever their size.
DISTANCE = dataclasses.replace(fields.DISTANCE, rules=fields.DISTANCE.rules[:3], low=None, high=None)
FUEL = dataclasses.replace(fields.FUEL, rules=fields.FUEL.rules[:3], low=None, high=None)


def _all(text: Column, *patterns: str) -> Column:
    """What the patterns find in a text, trimmed, pattern by pattern."""
    found = F.concat(*[F.regexp_extract_all(text, F.lit(p), 1) for p in patterns])
    return F.filter(F.transform(found, tx.strip_whitespace), lambda value: value != "")


def look_up(blocks: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add what the lexicon knows of each text. All lookups stand in one step, so each block goes to Python once for them."""
    text = F.col("text")
    written = blocks.withColumns({"_names": _all(text, PERSON_LABELLED, CAPITALISED_WORDS),
                                  "_ids": F.transform(_all(text, VEHICLE_LABELLED, VEHICLE_NUMBER), F.upper),
                                  "_labourer": F.get(_all(text, LABOURER), 0)})
    return written.withColumns({
        "_driver": similarity.find_name(text, F.col("_names"), lexicon.mistakes("person", non_empty=True), True,
                                        lexicon.known("person"), PERSON_THRESHOLD),
        "_vehicle": lexmatch.first_contained(text, lexicon.mistakes("vehicle", non_empty=True), False),
        "_known_id": lexmatch.first_known(F.col("_ids"), lexicon.known("vehicle")),
        "_mistake": lexmatch.first_contained(text, lexicon.mistakes("location", non_empty=True), True),
        "_mentions": lexmatch.mentions(text, lexmatch.location_targets(lexicon)),
        "labor_name": lookups.person_name(F.col("_labourer"), lexicon)}).drop("_labourer")


def extract_driver(df: DataFrame) -> DataFrame:
    """Add ``driver_name``: a known mistake's correction, the closest known person, else the first name as written."""
    written = F.get(F.filter("_names", lambda name: F.length(name).between(2, 30)), 0)
    return df.withColumn("driver_name", F.coalesce("_driver.value", tx.title_case(written))).drop("_names", "_driver")


def extract_vehicle(df: DataFrame) -> DataFrame:
    """Add ``vehicle_id``: a known mistake's correction, the first known id, else the first number of 5 or 6 digits."""
    number = F.get(F.filter("_ids", lambda i: i.rlike("^[0-9]{5,6}$")), 0)
    return df.withColumn("vehicle_id", F.coalesce("_vehicle.value", "_known_id", number)).drop("_ids", "_vehicle", "_known_id")


def route_places(text: Column, mentions: Column) -> Column:
    """The places of a text and the known ones it mentions, with the ``role`` that their label gives them: start, end, or null for all others."""
    def tagged(places: Column, role: str | None) -> Column:
        return F.transform(places, lambda p: F.struct(F.lit(role).cast("string").alias("role"),
                                                      F.regexp_replace(p, r"[,.\-\s]+$", "").alias("place")))

    known = F.transform(mentions, lambda m: m["location"])
    places = F.concat(tagged(_all(text, header.ROUTE_START), "start"), tagged(_all(text, header.ROUTE_END), "end"),
                      tagged(F.concat(_all(text, PLACE_LABELLED), known), None))
    return F.filter(places, lambda p: p["place"] != "")


def fold_route(places: Column, keep_end: bool) -> Column:
    """Start and end of a route from its places in turn.

    A place is the start if its role says so or there is none yet; any other is the end and replaces an earlier one. With
    ``keep_end`` a place without a role never replaces an end.
    """
    def step(route: Column, p: Column) -> Column:
        starts = (F.coalesce(p["role"], F.lit("")) == "start") | route["start"].isNull()
        stays = p["role"].isNull() & route["end"].isNotNull() if keep_end else F.lit(False)
        return F.struct(F.when(starts, p["place"]).otherwise(route["start"]).alias("start"),
                        F.when(starts | stays, route["end"]).otherwise(p["place"]).alias("end"))

    nowhere = F.struct(F.lit(None).cast("string").alias("start"), F.lit(None).cast("string").alias("end"))
    return F.aggregate(places, nowhere, step)


def extract_route(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``start_location`` and ``end_location``.

    A known mistake in the text gives the start alone. Otherwise the places that resemble known ones are folded into a route
    (see ``fold_route``), or all places as written if none does.
    """
    df = df.withColumns({"_mistake": F.col("_mistake.value"), "_places": route_places(F.col("text"), F.col("_mentions"))})
    df = df.withColumn("_known", similarity.best_values(F.col("_places.place"), lexicon.known("location"), True,
                                                        header.LOCATION_THRESHOLD))
    known = F.filter(F.zip_with("_places", "_known", lambda p, value: F.struct(p["role"].alias("role"), value.alias("place"))),
                     lambda p: p["place"].isNotNull())
    route = F.when(F.size(known) > 0, fold_route(known, False)).otherwise(fold_route(F.col("_places"), True))
    df = df.withColumn("_route", route)
    return df.withColumns({
        "start_location": F.coalesce("_mistake", "_route.start"),
        "end_location": F.when(F.col("_mistake").isNull(), F.col("_route.end"))}).drop(
            "_mistake", "_mentions", "_places", "_known", "_route")


def extract_fields(blocks: DataFrame, lexicon: Lexicon) -> DataFrame:
    """All entry fields of each block."""
    text = F.col("text")
    out = extract_route(extract_vehicle(extract_driver(look_up(blocks, lexicon))), lexicon)
    clock = times.minute_times(text)
    out = out.withColumns({
        "log_date": dates.written_date(text, F.col("day_first"), formats=3, ignore_case=False),
        "start_time": F.get(clock, 0), "end_time": F.get(clock, 1),
        "notes": tx.strip_whitespace(fields.field_value(text, fields.NOTES))})
    return (fields.apply_specs(out, "text", [DISTANCE, FUEL])
            .withColumnsRenamed({"distance": "miles_driven", "fuel": "fuel_used"}))


def parse_entries(docs: DataFrame, lexicon: Lexicon, as_of: dt.date) -> DataFrame:
    """One row per document with its entries nested in block order, in the form of ``entries.parse_entries``."""
    found = entries.identify_entries(extract_fields(entries.blocks(docs, repair=False, keep_empty=True), lexicon), as_of)
    number = F.col("block_no").cast("string")
    accepted = F.col("block_no").isNotNull() & F.col("has_identity")
    note = (F.when(accepted, F.concat(F.lit("Successfully parsed entry "), number))
            .otherwise(F.concat(F.lit("Could not parse entry "), number, F.lit(" - insufficient data"))))
    return entries.nest_entries(found.withColumns({
        "entry_confidence": F.lit(None).cast("double"), "accepted": accepted, "note": note}), as_of)
