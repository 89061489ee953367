"""Resolving noisy names against lexicons: known mistakes, exact lookups, fuzzy and partial matches.

The lookup jobs join distinct strings with the lexicon tables. The column resolvers (``resolved_location``,
``resolved_person``) look names up inside the row's task, so parsing plans that use them need no shuffle and no join back.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sheetwise.functions import lexmatch, similarity, text as tx, times
from sheetwise.plans.sizing import broadcast_if_small
from sheetwise.sources.lexicon import KINDS, Lexicon

# Similarity thresholds (0-100).
PERSON_THRESHOLD = 80
FORM_PERSON_THRESHOLD = 70
VEHICLE_THRESHOLD = 85
LOCATION_THRESHOLD = 70


def kind_ignores_case(kind: str) -> bool:
    """Person and location mistakes are matched ignoring case; vehicle ids respect case."""
    return kind != "vehicle"


def alias_lookup(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Per document and kind, the first known mistake in lexicon order that occurs in the text."""
    found = docs.select("image_id", *[lexmatch.first_contained(
        F.col(text_col), lexicon.mistakes(kind, non_empty=True), kind_ignores_case(kind)).alias(kind) for kind in KINDS])
    hits = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("hit")) for kind in KINDS])
    return (found.select("image_id", F.explode(hits).alias("h")).filter("h.hit is not null")
            .select("image_id", F.col("h.kind").alias("kind"), F.col("h.hit.alias").alias("alias"),
                    F.col("h.hit.value").alias("value"), F.col("h.hit.priority").cast("int").alias("priority")))


def mention_array(text, lexicon: Lexicon):
    return lexmatch.mentions(text, lexmatch.location_targets(lexicon))


def find_mentions(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Every known location a document mentions, directly or through a known mistake, ranked by position."""
    return (docs.select("image_id", F.posexplode(mention_array(F.col(text_col), lexicon)).alias("pos", "m"))
            .select("image_id", F.col("m.location").alias("location"),
                    F.col("m.first_offset").cast("int").alias("first_offset"),
                    (F.col("pos") + 1).cast("int").alias("mention_rank")))


def paired_stops(text, lexicon: Lexicon):
    """Mentions in order paired with AM/PM times two by two: array of (seq, location, arrival, departure)."""
    found = F.struct(mention_array(text, lexicon).alias("places"), times.find_ampm_times(text).alias("times"))
    return tx.once(found, lambda f: F.transform(f["places"], lambda m, i: F.struct(
        (i + 1).cast("int").alias("visit_sequence"), m["location"].alias("location"),
        F.get(f["times"], 2 * i).alias("arrival_time"), F.get(f["times"], 2 * i + 1).alias("departure_time"))))


def pair_by_position(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    return (docs.select("image_id", F.explode(paired_stops(F.col(text_col), lexicon)).alias("s"))
            .select("image_id", "s.visit_sequence", "s.location", "s.arrival_time", "s.departure_time"))


# ---------------------------------------------------------------------------------------------------------
# Fuzzy matching on distinct candidates


PLACED = ("array<struct<location:string,category:string>>",
          pa.list_(pa.struct([("location", pa.string()), ("category", pa.string())])))

# Lexicon rows compared in one task.
VALUES_PER_TASK = 50_000


def score_candidates(candidates: DataFrame, col: str, values: DataFrame, partial: bool, threshold: int) -> DataFrame:
    """The closest of the lexicon ``values`` (value, priority) for each distinct ``col``: value, score (0-100).

    ``value`` is null under the threshold. The lexicon may have any size: it is dealt into parts, each group of names
    meets every part in a task of its own, and the best of all parts counts.
    """
    spark = candidates.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, -(-values.count() // VALUES_PER_TASK))
    names = (candidates.select(F.col(col).alias("name")).filter("name is not null").distinct()
             .select("name", F.pmod(F.xxhash64("name"), F.lit(groups)).cast("int").alias("part"),
                     F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("piece")))
    entries = values.select("value", "priority", F.pmod(F.xxhash64("value"), F.lit(parts)).cast("int").alias("piece"),
                            F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))

    def compare(names: pa.Table, entries: pa.Table) -> pa.Table:
        choices = zip(entries.column("value").to_pylist(), entries.column("priority").to_pylist())
        scorer = similarity.Scorer(list(choices), partial, threshold=0)
        found = [(name, *scorer.best(name)) for name in names.column("name").to_pylist()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5, kinds)],
                        names=["name", "value", "score", "ratio", "priority"])

    kinds = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
    best = (names.groupBy("part", "piece").cogroup(entries.groupBy("part", "piece"))
            .applyInArrow(compare, "name string, value string, score int, ratio int, priority int")
            .groupBy("name").agg(F.max_by(F.struct("value", "score"), F.struct(
                "score", F.when(F.lit(partial), F.col("ratio")), -F.col("priority"))).alias("best")))
    return best.select(F.col("name").alias(col), F.when(F.col("best.score") >= threshold, F.col("best.value")).alias("value"),
                       F.coalesce("best.score", F.lit(0)).alias("score"))


def known_values(values: DataFrame, kind: str) -> DataFrame:
    """Each distinct value of a kind with its lowest priority."""
    return values.filter(F.col("kind") == kind).groupBy("value").agg(F.min("priority").cast("int").alias("priority"))


def fuzzy_person_lookup(names: DataFrame, values: DataFrame, threshold: int = PERSON_THRESHOLD) -> DataFrame:
    """Closest known person for each distinct trimmed name by whole-string similarity."""
    trimmed = names.select(tx.strip_whitespace(F.col("name")).alias("name")).filter(F.col("name") != "")
    return score_candidates(trimmed, "name", known_values(values, "person"), False, threshold)


# A route place written after a From: or To: label, up to the end of the line.
ROUTE_LABEL_VALUE = r"(?iU)\b(?:from|to):([^\n]*)"
# A person written after a form's driver or labourer label, up to the end of the line.
FORM_PERSON_VALUE = r"(?iU)(?:driver name|labou?r name):([^\n]*)"


def labelled_values(docs: DataFrame, pattern: str, text_col: str = "text") -> DataFrame:
    """Distinct trimmed, non-empty values written after a label anywhere in the documents."""
    vals = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(pattern), 1)).alias("raw"))
    return vals.select(tx.strip_whitespace(F.col("raw")).alias("raw")).filter(F.col("raw") != "").distinct()


def partial_fuzzy_location_lookup(raws: DataFrame, values: DataFrame, threshold: int = LOCATION_THRESHOLD) -> DataFrame:
    """Best known location for each raw place by best-substring similarity."""
    return score_candidates(raws, "raw", known_values(values, "location"), True, threshold)


def resolved_location(raw: Column, lexicon: Lexicon, threshold: int = LOCATION_THRESHOLD) -> Column:
    """The location that a raw place stands for: known mistake, else best partial match, else null (see ``resolve``)."""
    return similarity.resolve(raw, lexicon.mistakes("location"), lexicon.known("location"), True, threshold)


def placed(places: Column, text: Column, lexicon: Lexicon, threshold: int = LOCATION_THRESHOLD) -> Column:
    """Array with the ``location`` of each raw place, resolved or as written, and its ``category``, ``Other`` if it has none.

    Where ``places`` is null, the known locations that ``text`` mentions take their place, in order of appearance.
    """
    aliases, choices, categories = lexicon.mistakes("location"), lexicon.known("location"), lexicon.categories
    targets = lexmatch.location_targets(lexicon)

    def make():
        resolve, mentioned = similarity.resolver(aliases, choices, True, threshold), lexmatch.mention_finder(targets)

        def place(text: str | None) -> dict:
            found = resolve(text)
            location = found["value"] if found else text
            return {"location": location, "category": categories.get(location, "Other")}

        def find(row: dict) -> list[dict]:
            written = row["places"]
            if written is None:
                written = [m["location"] for m in mentioned(row["text"]) or []]
            return [place(text) for text in written]

        return find

    return lexmatch.computed(make, PLACED, F.struct(places.alias("places"), text.alias("text")))


def resolved_person(raw: Column, lexicon: Lexicon, threshold: int = FORM_PERSON_THRESHOLD) -> Column:
    """The person that a written name stands for: known mistake with a correction, else best person, else null."""
    return similarity.resolve(raw, lexicon.mistakes("person", non_empty=True), lexicon.known("person"), False, threshold)


def person_name(raw: Column, lexicon: Lexicon) -> Column:
    """The resolved person, or the written name in title case."""
    return F.coalesce(resolved_person(raw, lexicon)["value"], tx.title_case(raw))


def resolve_locations(raws: DataFrame, lexicon: Lexicon, threshold: int = LOCATION_THRESHOLD) -> DataFrame:
    """Each distinct raw place resolved: known mistake, else best partial match, else the raw text."""
    return (raws.select("raw").distinct().withColumn("r", resolved_location(F.col("raw"), lexicon, threshold))
            .select("raw", F.coalesce("r.value", "raw").alias("location"),
                    F.coalesce("r.method", F.lit("raw")).alias("method"), F.col("r.score").alias("score")))


def resolve_persons(raws: DataFrame, lexicon: Lexicon, threshold: int = FORM_PERSON_THRESHOLD) -> DataFrame:
    """Each distinct raw person resolved: known mistake, else best person at ``threshold``, else title case."""
    return (raws.select("raw").distinct().withColumn("r", resolved_person(F.col("raw"), lexicon, threshold))
            .select("raw", F.coalesce("r.value", tx.title_case(F.col("raw"))).alias("person"),
                    F.coalesce("r.method", F.lit("title")).alias("method")))


# ---------------------------------------------------------------------------------------------------------
# Exact lookups


def exact_vehicle_lookup(raws: DataFrame, values: DataFrame, aliases: DataFrame) -> DataFrame:
    """Known vehicle ids stay; an exactly equal known mistake is corrected; anything else passes unchanged."""
    known = values.filter(F.col("kind") == "vehicle").select(F.col("value").alias("raw")).distinct() \
        .withColumn("is_known", F.lit(True))
    fixes = (aliases.filter(F.col("kind") == "vehicle")
             .groupBy(F.col("alias").alias("raw"))
             .agg(F.min_by("value", F.struct("priority", "value")).alias("fix")))
    base = raws.select("raw").filter(F.col("raw").isNotNull()).distinct()
    out = (base.join(broadcast_if_small(known), "raw", "left")
           .join(broadcast_if_small(fixes), "raw", "left"))
    return out.select(
        "raw",
        F.when(F.col("is_known"), F.col("raw")).when(F.col("fix").isNotNull(), F.col("fix"))
        .otherwise(F.col("raw")).alias("vehicle_id"),
        F.when(F.col("is_known"), F.lit("known")).when(F.col("fix").isNotNull(), F.lit("alias"))
        .otherwise(F.lit("none")).alias("method"))


def categorize_locations(locations: DataFrame, categories: DataFrame) -> DataFrame:
    """Category of each distinct location by exact match, ``Other`` when it has none."""
    cats = categories.groupBy("location").agg(F.min("category").alias("category"))
    base = locations.select("location").filter(F.col("location").isNotNull()).distinct()
    return (base.join(broadcast_if_small(cats), "location", "left")
            .select("location", F.coalesce(F.col("category"), F.lit("Other")).alias("category")))
