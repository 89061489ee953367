"""Lookup jobs against brute-force Python versions over the same tables, plus small invented cases."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import duck_rows
from sheetwise import jobs
from sheetwise.operators import lexicon_jobs, lookups, recognitions
from sheetwise.sources.lexicon import load_lexicon

FOLDERS = ["sf0.01", "odd"]


def documents(root):
    sql = f"SELECT image_id, text FROM ({recognitions.LATEST_RECOGNITIONS_SQL}) WHERE text IS NOT NULL"
    return duck_rows(root, sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_find_mentions_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    lex = load_lexicon(spark, root)
    targets = {}
    for value, prio in lex.known("location"):
        targets.setdefault(value, (prio, []))[1].append(value)
    nxt = max([p for p, _ in targets.values()] + [0]) + 1
    for alias, value, _ in lex.mistakes("location", non_empty=True):
        if value not in targets:
            targets[value] = (nxt, [])
            nxt += 1
        targets[value][1].append(alias)
    expected = []
    for image_id, text in documents(root):
        low = text.lower()
        found = []
        for loc, (prio, strings) in targets.items():
            offs = [low.find(s.lower()) + 1 for s in strings if s.lower() in low]
            if offs:
                found.append((min(offs), prio, loc))
        for rank, (off, _, loc) in enumerate(sorted(found), start=1):
            expected.append((image_id, loc, off, rank))
    got = sorted(tuple(r) for r in jobs.find_mentions(spark, root).collect())
    assert got == sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_alias_lookup_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    lex = load_lexicon(spark, root)
    expected = []
    for image_id, text in documents(root):
        for kind in ("person", "vehicle", "location"):
            for alias, value, prio in lex.mistakes(kind, non_empty=True):
                hay, probe = (text, alias) if kind == "vehicle" else (text.lower(), alias.lower())
                if probe in hay:
                    expected.append((image_id, kind, alias, value, prio))
                    break
    got = sorted(tuple(r) for r in jobs.alias_lookup(spark, root).collect())
    assert got == sorted(expected)


def test_exact_vehicle_lookup(spark):
    raws = spark.createDataFrame([("KX204",), ("KX2O4",), ("kx204",), (" KX204",)], "raw string")
    values = spark.createDataFrame([("vehicle", "KX204", 1), ("person", "KX2O4", 1)], "kind string, value string, priority int")
    aliases = spark.createDataFrame([("vehicle", "KX2O4", "KX204", 2), ("vehicle", "KX2O4", "BX1", 1)],
                                    "kind string, alias string, value string, priority int")
    got = {r.raw: (r.vehicle_id, r.method) for r in lookups.exact_vehicle_lookup(raws, values, aliases).collect()}
    assert got == {"KX204": ("KX204", "known"), "KX2O4": ("BX1", "alias"), "kx204": ("kx204", "none"),
                   " KX204": (" KX204", "none")}


def test_extend_lexicon_is_idempotent(spark):
    values = spark.createDataFrame([("person", "Ana Bell", 1), ("person", "Cy Dorn", 2)],
                                   "kind string, value string, priority int")
    subs = spark.createDataFrame([
        (1, "person", "  Eve Fox ", "2024-01-02 00:00:00"), (2, "person", "Ana Bell", "2024-01-01 00:00:00"),
        (3, "person", "Eve Fox", "2024-01-01 00:00:00"), (4, "person", "x", "2024-01-01 00:00:00"),
        (5, "location", "New Yard", "2024-01-03 00:00:00"), (6, "person", "Gus Hay", "2024-01-01 00:00:00"),
    ], "submission_id long, kind string, name string, submitted_at string").withColumn(
        "submitted_at", F.col("submitted_at").cast("timestamp"))
    once = lexicon_jobs.extend_lexicon(values, subs)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [("location", "New Yard", 1), ("person", "Ana Bell", 1), ("person", "Cy Dorn", 2),
                    ("person", "Eve Fox", 3), ("person", "Gus Hay", 4)]
    twice = sorted(tuple(r) for r in lexicon_jobs.extend_lexicon(once, subs).collect())
    assert twice == rows
