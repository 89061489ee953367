"""Cutting a log sheet into its shifts, line by line."""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column

from sheetwise.functions import lexmatch

# Shipped to Python workers by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What a labelled line tells about its shift. Each shift has one line of a kind; the first two kinds head a shift.
LABELS = {
    "driver": r"(?:driver|operator|employee)(?:\s+name)?|name",
    "date": r"date",
    "start": r"(?:start\s+time|time\s+started(?:\s+work)?)",
    "end": r"(?:end\s+time|time\s+ended(?:\s+work)?)",
    "from": r"(?:from|start\s+location)",
    "to": r"(?:to|end\s+location)",
}
HEADS = ("driver", "date")
LABELLED_LINE = re.compile(r"[\s﻿]*(?:" + "|".join(f"(?P<{k}>{p})" for k, p in LABELS.items()) + r")\s*:", re.IGNORECASE)
TEXTS = "array<string>", pa.list_(pa.string())


def line_kind(line: str) -> str | None:
    """What the label at the start of a line tells, if it has one."""
    found = LABELLED_LINE.match(line)
    return found and found.lastgroup


def split_shifts(text: str | None) -> list[str] | None:
    """One text per shift: a shift begins where a line repeats what the current one already tells.

    A driver or date written after a shift's times and places may belong to it or head the next one. Such lines wait
    until a later line decides: if that repeats something, they head the new shift; at the end of the text they stay.
    """
    if text is None:
        return None
    shifts: list[list[str]] = []
    own, waiting = [], []
    told, told_waiting = set(), set()
    for line in text.split("\n"):
        kind = line_kind(line)
        if kind in told_waiting:
            shifts += [own, waiting]
            own, waiting, told, told_waiting = [line], [], {kind}, set()
        elif kind in told:
            shifts.append(own)
            own, waiting, told, told_waiting = [*waiting, line], [], {*told_waiting, kind}, set()
        elif waiting or (kind in HEADS and told.difference(HEADS)):
            waiting.append(line)
            told_waiting |= {kind} - {None}
        else:
            own.append(line)
            told |= {kind} - {None}
    blocks = ["\n".join(lines).strip() for lines in [*shifts, own + waiting]]
    return [block for block in blocks if block]


def shift_texts(text: Column) -> Column:
    return lexmatch.computed(lambda: split_shifts, TEXTS, text)
