"""Document and lookup jobs against brute-force Python versions over the real tables and the odd copy."""

import os
import re

import pytest

from helpers import duck_rows
from sheetwise import jobs
from sheetwise.operators import documents, recognitions

FOLDERS = ["sf0.01", "odd"]
# Unicode whitespace (the White_Space property).
WS = "[\t\n\x0b\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
AMPM = re.compile(f"(?<![0-9:])([0-9]{{1,2}})(?::([0-9]{{2}}))?{WS}*(AM|PM|am|pm)")
HEADINGS = ["time arrived", "time departed", "location", "instructions"]


def current_texts(root):
    sql = f"SELECT image_id, text FROM ({recognitions.LATEST_RECOGNITIONS_SQL}) WHERE text IS NOT NULL"
    return duck_rows(root, sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_find_times_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    expected = []
    for image_id, text in current_texts(root):
        pos = 0
        for m in AMPM.finditer(text):
            hour, minute = int(m.group(1)), int(m.group(2) or 0)
            if not (1 <= hour <= 12 and 0 <= minute <= 59):
                continue
            if m.group(3).upper() == "AM":
                hour = 0 if hour == 12 else hour
            else:
                hour = hour if hour == 12 else hour + 12
            pos += 1
            expected.append((image_id, pos, f"{hour:02d}:{minute:02d}:00"))
    got = [tuple(r) for r in jobs.find_times(spark, root).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_table_lines_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    forms = {r[0] for r in duck_rows(root, documents.CLASSIFY_FORM_SQL) if r[2]}
    expected = []
    for image_id, text in current_texts(root):
        if image_id not in forms:
            continue
        for no, line in enumerate(text.split("\n"), start=1):
            line = re.sub(f"^{WS}+|{WS}+$", "", line.removesuffix("\r"))
            if line and not any(h in line.lower() for h in HEADINGS):
                expected.append((image_id, no, line))
    got = [tuple(r) for r in jobs.table_lines(spark, root).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_placeholder_entries_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    expected = [(image_id, "No data extracted", None, "failed", notes if notes else "No parseable data found")
                for image_id, _, notes, _, _ in duck_rows(root, recognitions.CAPTURE_ERRORS_SQL)]
    got = [tuple(r) for r in jobs.placeholder_entries(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_vehicle_lookup_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    known = {v for k, v, _ in duck_rows(root, "SELECT kind, value, priority FROM lexicon_values") if k == "vehicle"}
    fixes = {}
    for alias, value, prio in sorted(duck_rows(root, "SELECT alias, value, priority FROM lexicon_aliases "
                                                     "WHERE kind = 'vehicle'"), key=lambda r: (r[2], r[1])):
        fixes.setdefault(alias, value)
    raws = {r["vehicle_id"] for r in jobs.convert_result_exports(spark, root).collect() if r["vehicle_id"] is not None}
    expected = [(raw, raw, "known") if raw in known else (raw, fixes[raw], "alias") if raw in fixes
                else (raw, raw, "none") for raw in raws]
    got = [tuple(r) for r in jobs.exact_vehicle_lookup(spark, root).collect()]
    assert sorted(got) == sorted(expected)


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
FULL = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
        "november", "december"]
MON = "|".join(sorted(set(MONTHS + FULL), key=len, reverse=True))
DATE_SHAPES = [
    (re.compile(r"(?<![0-9A-Za-z_])([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?![0-9A-Za-z_])"), lambda g: (g[2], g[0], g[1])),
    (re.compile(r"(?<![0-9A-Za-z_])([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})(?![0-9A-Za-z_])"), lambda g: g),
    (re.compile(rf"(?i)\b([0-9]{{1,2}}){WS}+({MON})\b{WS}+([0-9]{{4}})\b"), lambda g: (g[2], g[1], g[0])),
    (re.compile(rf"(?i)\b({MON})\b{WS}+([0-9]{{1,2}}),?{WS}+([0-9]{{4}})\b"), lambda g: (g[2], g[0], g[1])),
]


def first_date(text):
    import datetime as dt
    for pattern, order in DATE_SHAPES:
        m = pattern.search(text)
        if not m:
            continue
        y, mo, d = order(m.groups())
        mo = MONTHS.index(mo[:3].lower()) + 1 if not mo.isdigit() else int(mo)
        try:
            return dt.date(int(y), mo, int(d))
        except ValueError:
            continue
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_date_brute_force(spark, data_root, folder):
    import datetime as dt
    root = os.path.join(data_root, folder)
    as_of = dt.date(2024, 2, 1)
    expected = []
    for image_id, text in current_texts(root):
        d = first_date(text)
        days = abs((d - as_of).days) if d else None
        conf = 0.0 if d is None else 0.9 if days <= 30 else 0.7 if days <= 365 else 0.5
        expected.append((image_id, d, conf))
    got = [tuple(r) for r in jobs.extract_date(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


TITLE_MON = "|".join(f"{m[:3].title()}(?:{m[3:]})?" if len(m) > 3 else m.title() for m in FULL)
CASED_DATES = [
    re.compile(r"\b([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\b"),
    re.compile(r"\b([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})\b"),
    re.compile(rf"\b([0-9]{{1,2}}){WS}+({TITLE_MON}){WS}+([0-9]{{4}})\b"),
    re.compile(rf"\b({TITLE_MON}){WS}+([0-9]{{1,2}}),?{WS}+([0-9]{{4}})\b"),
]
DRIVER_WORD = re.compile(r"(?i)\b(?:driver|name)\b")


def brute_blocks(text):
    starts = []
    for pattern in CASED_DATES:
        starts = [m.start() for m in pattern.finditer(text)]
        if starts:
            break
    if not starts:
        offset = 0
        for line in text.split("\n"):
            if DRIVER_WORD.search(line):
                starts.append(offset)
            offset += len(line) + 1
    if starts:
        edges = starts + [len(text)]
        parts = [text[:starts[0]] + text[starts[0]:edges[1]]] + [text[a:b] for a, b in zip(edges[1:], edges[2:])]
    else:
        parts = [text]
    parts = [re.sub(f"^{WS}+|{WS}+$", "", p) for p in parts]
    return [p for p in parts if p]


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_entries_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    expected = [(image_id, no, block) for image_id, text in current_texts(root)
                for no, block in enumerate(brute_blocks(text), start=1)]
    got = [tuple(r) for r in jobs.split_entries(spark, root).collect()]
    assert sorted(got) == sorted(expected)
