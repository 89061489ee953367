"""Lexicons: known values, known mistakes (aliases) and location categories.

Lexicons are user data held in three tables:

* values     ``(kind, value, priority)``   kind is person, vehicle or location; priority is 1-based order
* aliases    ``(kind, alias, value, priority)``   a known mistake and its correction (empty: never a name)
* categories ``(location, category)``

Order decides results (the first alias in lexicon order wins), so priorities are carried explicitly. Parsing a document
looks up many short strings in the whole lexicon, so each task holds all of it: about 300 bytes a row, whatever the
number of documents. Lookups of whole columns of names join the tables instead (``operators.lookups``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetwise.tables import read_table

KINDS = ("person", "vehicle", "location")


@dataclass(frozen=True)
class Lexicon:
    values: dict[str, list[tuple[str, int]]] = field(default_factory=dict)
    aliases: dict[str, list[tuple[str, str, int]]] = field(default_factory=dict)
    categories: dict[str, str] = field(default_factory=dict)

    def known(self, kind: str) -> list[tuple[str, int]]:
        return self.values.get(kind, [])

    def mistakes(self, kind: str, non_empty: bool = False) -> list[tuple[str, str, int]]:
        rows = self.aliases.get(kind, [])
        return [r for r in rows if r[1]] if non_empty else rows


def lexicon_from_frames(values: DataFrame, aliases: DataFrame, categories: DataFrame | None = None) -> Lexicon:
    """Collect de-duplicated lexicon tables, ordered by priority (ties by text)."""
    vals: dict[str, list[tuple[str, int]]] = {}
    for r in values.select("kind", "value", "priority").distinct().toLocalIterator():
        vals.setdefault(r["kind"], []).append((r["value"], int(r["priority"])))
    for k in vals:
        vals[k].sort(key=lambda x: (x[1], x[0]))
    als: dict[str, list[tuple[str, str, int]]] = {}
    for r in aliases.select("kind", "alias", "value", "priority").distinct().toLocalIterator():
        als.setdefault(r["kind"], []).append((r["alias"], r["value"] if r["value"] is not None else "",
                                              int(r["priority"])))
    for k in als:
        als[k].sort(key=lambda x: (x[2], x[0]))
    cats: dict[str, str] = {}
    if categories is not None:
        for r in categories.select("location", "category").distinct().toLocalIterator():
            cats.setdefault(r["location"], r["category"])
    return Lexicon(vals, als, cats)


def load_lexicon(spark: SparkSession, root: str) -> Lexicon:
    """Load the lexicon tables ``lexicon_values``, ``lexicon_aliases`` and ``location_categories``."""
    return lexicon_from_frames(read_table(spark, root, "lexicon_values"),
                               read_table(spark, root, "lexicon_aliases"),
                               read_table(spark, root, "location_categories"))
