"""License notices in texts, found by diagonal voting.

Every rolling pair of words of every text is joined to the places where the same pair stands in the notices. A match
at text position ``p`` and notice position ``q`` votes for the diagonal ``p - q``, the place where that notice would
begin. An undisturbed notice puts all its votes on one diagonal; an added or missing word moves the rest to a
neighbouring one, so neighbouring diagonals are merged before a span is verified by the share of the notice it covers.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sheetwise.llm.common import word_array


class Notice(NamedTuple):
    label: str
    text: str
    exact: bool = False


#: Names that count only where their words stand one after the other.
NAMES = (
    Notice("mit", "mit license", True),
    Notice("apache", "apache license", True),
    Notice("gpl", "general public license", True),
)

#: The customary wording of notices; a few words may differ.
NOTICES = (
    Notice("apache", "licensed under the apache license version 2 0 the license you may not use this file except in "
                     "compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"),
    Notice("cc-by-nc", "licensed under cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license"),
)

#: Pairs of these words alone say nothing about a license and cast no vote.
FUNCTION_WORDS = frozenset("a and any are by in is it of or that the this to under with you".split())


def _template_rows(notices: tuple[Notice, ...]) -> list[Column]:
    """One struct per voting word pair of each notice, and one that meets the end of every text."""
    rows = [("", True, 0, 0, 0, None, None)]
    for number, notice in enumerate(notices, start=1):
        words = notice.text.split()
        pairs = [(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:]))
                 if not (a in FUNCTION_WORDS and b in FUNCTION_WORDS)]
        if not pairs or len(words) > 64 or re.search(r"[^0-9a-z ]", notice.text):
            raise ValueError(f"a notice takes 2 to 64 lower-case words, not only function words: {notice.text!r}")
        rows += [(notice.label, notice.exact, number, len(pairs), i, a, b) for i, a, b in pairs]
    names = ("label", "exact", "notice", "n_pairs", "at", "first", "second")
    kinds = ("string", "boolean", "int", "int", "int", "string", "string")
    return [F.struct(*[F.lit(v).cast(k).alias(n) for v, k, n in zip(row, kinds, names)]) for row in rows]


def notice_spans(docs: DataFrame, notices: tuple[Notice, ...] = NAMES + NOTICES, id_col: str = "doc_id",
                 text_col: str = "text", drift: int = 2) -> DataFrame:
    """Where each notice may stand in each text: id, label, exact, start (word number from 0), coverage.

    ``coverage`` is the share of the notice's word pairs that voted for the span. Each text also has one row with an
    empty label whose start is its number of words, so texts without any notice keep a row. Null text has no words;
    rows with the same id and text count once. Diagonals up to ``drift`` words apart are merged, but not those of
    ``exact`` notices.
    """
    spark: SparkSession = docs.sparkSession
    templates = (spark.range(1).select(F.inline(F.array(*_template_rows(notices))))
                 .withColumn("pair", F.xxhash64("first", "second")))
    words = docs.select(F.col(id_col).alias("_id"), word_array(F.col(text_col)).alias("_words"))
    pairs = words.select("_id", "_words", F.concat(
        F.zip_with("_words", F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1))),
                   lambda a, b: F.xxhash64(a, b)),
        F.array(F.xxhash64(F.lit(None).cast("string"), F.lit(None).cast("string")))).alias("_pairs"))
    # The array is never empty. The outer form keeps Spark from adding a size filter that computes it twice.
    rolled = pairs.select("_id", "_words", F.posexplode_outer("_pairs").alias("_pos", "_pair"))
    votes = rolled.join(
        F.broadcast(templates),
        (F.col("_pair") == F.col("pair")) & F.get("_words", F.col("_pos")).eqNullSafe(F.col("first"))
        & F.get("_words", F.col("_pos") + 1).eqNullSafe(F.col("second")))
    diagonals = (votes.select("_id", "label", "exact", "notice", "n_pairs", (F.col("_pos") - F.col("at")).alias("start"),
                              F.expr("shiftleft(1L, at)").alias("vote"))
                 .groupBy("_id", "label", "exact", "notice", "n_pairs", "start").agg(F.bit_or("vote").alias("votes")))
    along = Window.partitionBy("_id", "notice").orderBy("start")
    apart = F.col("start") - F.lag("start").over(along) > F.when(F.col("exact"), 0).otherwise(drift)
    merged = (diagonals.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("_span", F.sum("_new").over(along))
              .groupBy("_id", "label", "exact", "notice", "n_pairs", "_span")
              .agg(F.min("start").alias("start"), F.bit_or("votes").alias("votes")))
    return merged.select(
        F.col("_id").alias(id_col), "label", "exact", "start",
        F.when(F.col("n_pairs") > 0, F.bit_count("votes") / F.col("n_pairs")).otherwise(0.0).alias("coverage"))


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NAMES + NOTICES, id_col: str = "doc_id",
                  text_col: str = "text", least: float = 0.8, drift: int = 2) -> DataFrame:
    """The licenses each text names or grants, one row per id.

    Columns: id, n_words, n_base (places where an exact name stands), first_word and last_word (the first and last of
    them, null without any), base_labels (labels of exact names), labels (those and the labels of notices of which at
    least the share ``least`` is there; both sorted, comma-joined), score (largest share of any notice, 0 to 1).
    Empty and null texts give zeros and empty labels; an empty table gives an empty result.
    """
    spans = notice_spans(docs, notices, id_col, text_col, drift)
    named = F.col("exact") & (F.col("label") != "") & (F.col("coverage") == 1)
    found = named | (~F.col("exact") & (F.col("coverage") >= least))
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return spans.groupBy(id_col).agg(
        F.max(F.when(F.col("label") == "", F.col("start"))).cast("long").alias("n_words"),
        F.count(F.when(named, 1)).alias("n_base"),
        F.min(F.when(named, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(named, F.col("start"))).cast("long").alias("last_word"),
        joined(named).alias("base_labels"), joined(found).alias("labels"),
        F.max("coverage").alias("score"))
