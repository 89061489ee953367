"""Reading the header fields of a block of text: driver, vehicle, route and shift times.

Each extractor takes a DataFrame with key columns and a text column and adds typed columns with a confidence.
Candidate strings are cut out with regular expressions on the JVM. Fuzzy scoring is the only Python step: each
row's candidate array goes to an Arrow-batched function holding the lexicon, which picks the
best passing candidate and remembers the score of every string it has seen in its task. The extractors are
therefore map-only: no shuffle to de-duplicate candidates, no join to bring scores back, and a name written on
a third of all sheets costs one score per task rather than one hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sheetwise.functions import similarity, text as tx, times
from sheetwise.sources.lexicon import Lexicon

PERSON_THRESHOLD = 80
VEHICLE_THRESHOLD = 85
LOCATION_THRESHOLD = 70

ALIAS_CONFIDENCE = 0.95
DRIVER_FALLBACK_CONFIDENCE = 0.3
VEHICLE_FALLBACK_CONFIDENCE = 0.4
RAW_PLACE_CONFIDENCE = 0.3

# A person written after a driver, name, operator or employee label: 2 to 30 letters or spaces on the line.
DRIVER_LABELLED = r"(?iU)\b(?:(?:driver|operator|employee)(?:[ \t]+name)?|name)\b[ \t]*:?[ \t]*([\p{L} ]{2,30})"
# A labourer's name line; it never names the driver.
LABOURER_LINE = r"(?iU)\blabou?r(?:er)?(?:[ \t]+name)?[ \t]*:[^\n]*"
# Two adjacent capitalised words of three or more letters each.
CAPITALISED_PAIR = r"(?U)\b(\p{Lu}\p{Ll}{2,}[ \t]+\p{Lu}\p{Ll}{2,})\b"
# A vehicle id after a vehicle label (whole word, optional "ID"): 3 to 10 letters or digits.
VEHICLE_LABELLED = r"(?iU)\b(?:vehicle|truck|unit|car|van|bus)\b(?:[ \t]+id)?[ \t]*[:#]?[ \t]*([A-Za-z0-9]{3,10})\b"
# A bare id shaped like a plate: 2-4 letters then 2-4 digits.
VEHICLE_BARE = r"(?U)\b([A-Za-z]{2,4}[0-9]{2,4})\b"
# Route places after start/from and end/to labels ("Start Time", "End Time" and "Work Start" are not places).
ROUTE_START = r"(?iU)(?<!work[ \t])\b(?:start|from)\b(?![ \t]*time)(?:[ \t]+location)?[ \t]*:?[ \t]*([\p{L}0-9 ,.\-]{5,50})"
ROUTE_END = r"(?iU)(?<!work[ \t])\b(?:end|to)\b(?![ \t]*time)(?:[ \t]+location)?[ \t]*:?[ \t]*([\p{L}0-9 ,.\-]{5,50})"


def driver_candidates(text: Column) -> Column:
    labelled = F.filter(F.transform(F.regexp_extract_all(text, F.lit(DRIVER_LABELLED), 1), tx.strip_whitespace),
                        lambda c: F.size(F.split(c, " +")) >= 2)
    pairs = F.regexp_extract_all(text, F.lit(CAPITALISED_PAIR), 1)
    return F.concat(labelled, pairs)


def _trimmed(candidates: Column) -> Column:
    return F.transform(candidates, tx.strip_whitespace)


def driver_text(text: Column) -> Column:
    """The text in which a driver is searched: without the labourer's line."""
    return F.regexp_replace(text, LABOURER_LINE, "")


def driver_search(text: Column, lexicon: Lexicon, threshold: int = PERSON_THRESHOLD) -> Column:
    """The known driver that a block names, if any (see ``similarity.find_name``)."""
    text = driver_text(text)
    return similarity.find_name(text, _trimmed(driver_candidates(text)), lexicon.mistakes("person", non_empty=True), True,
                                lexicon.known("person"), threshold)


def driver_columns(df: DataFrame, found: str, text: Column) -> DataFrame:
    """``driver_name``, ``driver_confidence`` and ``driver_method`` from the result ``found`` of ``driver_search``."""
    fallback = F.get(F.filter(_trimmed(F.regexp_extract_all(driver_text(text), F.lit(DRIVER_LABELLED), 1)),
                              lambda c: F.length(c).between(5, 30) & c.rlike(r"^[\p{L} ]+$")), 0)
    return _named(df.withColumn("_raw", F.when(F.col(found).isNull(), tx.title_case(fallback))), found, "driver_name",
                  "driver", DRIVER_FALLBACK_CONFIDENCE)


def _named(df: DataFrame, found: str, name: str, prefix: str, fallback: float) -> DataFrame:
    """Value, confidence and method of a name: as found, else ``_raw``, which is dropped."""
    method = F.col(f"{found}.method")
    return df.withColumns({
        name: F.coalesce(f"{found}.value", "_raw"),
        f"{prefix}_confidence": F.when(method == "alias", F.lit(ALIAS_CONFIDENCE))
        .when(method == "fuzzy", F.col(f"{found}.score") / 100.0)
        .when(F.col("_raw").isNotNull(), F.lit(fallback)).otherwise(F.lit(0.0)),
        f"{prefix}_method": F.coalesce(method, F.when(F.col("_raw").isNotNull(), F.lit("fallback")))}).drop("_raw", found)


def extract_driver(df: DataFrame, lexicon: Lexicon, text_col: str = "text", threshold: int = PERSON_THRESHOLD) -> DataFrame:
    """Driver of a block: known mistake (0.95), else best candidate at ``threshold`` (score / 100), else the
    first letters-only labelled candidate of 5 to 30 characters, title-cased (0.3).

    Adds ``driver_name``, ``driver_confidence`` and ``driver_method`` (alias, fuzzy, fallback or null). A labourer's
    line is left out.
    """
    text = F.col(text_col)
    return driver_columns(df.withColumn("_driver", driver_search(text, lexicon, threshold)), "_driver", text)


def vehicle_candidates(text: Column) -> Column:
    labelled = F.regexp_extract_all(text, F.lit(VEHICLE_LABELLED), 1)
    bare = F.regexp_extract_all(text, F.lit(VEHICLE_BARE), 1)
    return F.transform(F.concat(labelled, bare), lambda c: F.upper(c))


def vehicle_search(text: Column, lexicon: Lexicon, threshold: int = VEHICLE_THRESHOLD) -> Column:
    """The known vehicle that a block names, if any; known mistakes respect case."""
    return similarity.find_name(text, vehicle_candidates(text), lexicon.mistakes("vehicle", non_empty=True), False,
                                lexicon.known("vehicle"), threshold)


def vehicle_columns(df: DataFrame, found: str, text: Column) -> DataFrame:
    """``vehicle_id``, ``vehicle_confidence`` and ``vehicle_method`` from the result ``found`` of ``vehicle_search``."""
    first = F.get(vehicle_candidates(text), 0)
    return _named(df.withColumn("_raw", F.when(F.col(found).isNull(), first)), found, "vehicle_id", "vehicle",
                  VEHICLE_FALLBACK_CONFIDENCE)


def extract_vehicle(df: DataFrame, lexicon: Lexicon, text_col: str = "text",
                    threshold: int = VEHICLE_THRESHOLD) -> DataFrame:
    """Vehicle id of a block: known mistake, exact case (0.95), else best candidate at ``threshold``, else the
    first candidate (0.4). Adds ``vehicle_id``, ``vehicle_confidence`` and ``vehicle_method``."""
    text = F.col(text_col)
    return vehicle_columns(df.withColumn("_vehicle", vehicle_search(text, lexicon, threshold)), "_vehicle", text)


def route_place(text: Column, label: str) -> Column:
    """The place written after a route label, or null."""
    return tx.once(tx.strip_whitespace(F.regexp_extract(text, label, 1)), lambda p: F.when(p != "", p))


def place_search(text: Column, label: str, lexicon: Lexicon, threshold: int = LOCATION_THRESHOLD) -> Column:
    """The known location that is closest to the place after a route label."""
    return similarity.best_match(route_place(text, label), lexicon.known("location"), True, threshold, report_all=False)


def route_columns(df: DataFrame, start: str, end: str, text: Column) -> DataFrame:
    """``start_location``, ``end_location`` and ``route_confidence`` from two results of ``place_search``."""
    df = df.withColumns({"_rstart": route_place(text, ROUTE_START), "_rend": route_place(text, ROUTE_END)})

    def confidence(raw: str, found: str) -> Column:
        return (F.when(F.col(f"{found}.value").isNotNull(), F.col(f"{found}.score") / 100.0)
                .when(F.col(raw).isNotNull(), F.lit(RAW_PLACE_CONFIDENCE)))

    both = F.array_compact(F.array(confidence("_rstart", start), confidence("_rend", end)))
    mean = tx.once(both, lambda c: F.when(F.size(c) > 0, F.aggregate(c, F.lit(0.0), lambda a, x: a + x) / F.size(c))
                   .otherwise(F.lit(0.0)))
    return df.withColumns({"start_location": F.coalesce(f"{start}.value", "_rstart"),
                           "end_location": F.coalesce(f"{end}.value", "_rend"),
                           "route_confidence": mean}).drop("_rstart", "_rend", start, end)


def extract_route(df: DataFrame, lexicon: Lexicon, text_col: str = "text",
                  threshold: int = LOCATION_THRESHOLD) -> DataFrame:
    """Start and end places after start/from and end/to labels, each matched to a known location by
    best-substring similarity (confidence score / 100) or kept raw (0.3). ``route_confidence`` is the mean of
    the places found, 0 with none."""
    text = F.col(text_col)
    found = df.withColumns({"_start": place_search(text, ROUTE_START, lexicon, threshold),
                            "_end": place_search(text, ROUTE_END, lexicon, threshold)})
    return route_columns(found, "_start", "_end", text)


def extract_shift_times(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Start and end of the shift: the first two written times in rank order, with 0.8 for two or more
    times, 0.6 for one and 0 for none."""
    found = times.shift_times(F.col(text_col))
    return (df.withColumn("_times", found)
            .withColumn("start_time", F.get(F.col("_times"), 0))
            .withColumn("end_time", F.get(F.col("_times"), 1))
            .withColumn("times_confidence", times.shift_time_confidence(F.col("_times")))
            .drop("_times"))
