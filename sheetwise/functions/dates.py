"""Finding and typing log dates written in free text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from sheetwise.functions import text as tx

# English month names; a month may be written as its three-letter abbreviation or in full.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
               "October", "November", "December"]
_MONTH_ALT = "|".join(f"{m[:3]}(?:{m[3:]})?" if len(m) > 3 else m for m in MONTH_NAMES)

# The written date formats, tried in this order. Each entry: name, regex, and which group holds the year,
# month and day. A month given by name is matched by its first three letters.
DATE_FORMATS = [
    ("m/d/y", r"\b([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\b", (3, 1, 2)),
    ("y-m-d", r"\b([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})\b", (1, 2, 3)),
    ("d mon y", r"(?U)\b([0-9]{1,2})\s+(" + _MONTH_ALT + r")\s+([0-9]{4})\b", (3, 2, 1)),
    ("mon d, y", r"(?U)\b(" + _MONTH_ALT + r")\s+([0-9]{1,2}),?\s+([0-9]{4})\b", (3, 1, 2)),
]


def format_regex(index: int, ignore_case: bool = True) -> str:
    pattern = DATE_FORMATS[index][1]
    return ("(?i)" + pattern) if ignore_case else pattern


def month_number(name: Column) -> Column:
    """1-12 for an English month name or abbreviation in any case, else null."""
    keys = F.array(*[F.lit(m[:3].lower()) for m in MONTH_NAMES])
    pos = F.array_position(keys, F.lower(F.substring(name, 1, 3)))
    return F.when(pos > 0, pos.cast("int"))


def safe_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date, or null when it does not exist (never raises, also under ANSI mode)."""
    y, m, d = year.cast("int"), month.cast("int"), day.cast("int")
    ok = (y >= 1) & m.between(1, 12) & d.between(1, 31)
    ts = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, ts.cast("date"))


def _format_date(text: Column, index: int, ignore_case: bool) -> Column:
    pattern = format_regex(index, ignore_case)
    yi, mi, di = DATE_FORMATS[index][2]

    def date(found: Column) -> Column:
        year, month, day = [F.regexp_extract(found, pattern, g) for g in (yi, mi, di)]
        parts = F.array(year.cast("int"), month_number(month) if index >= 2 else month.cast("int"), day.cast("int"))
        return F.when(found != "", tx.once(parts, lambda p: safe_date(p[0], p[1], p[2])))

    return tx.once(F.regexp_extract(text, pattern, 0), date)


def find_log_date(text: Column, formats: int = 4, ignore_case: bool = True) -> Column:
    """The first valid date among the first match of each format, in format order, else null.

    Only the first match of a format is tried; an impossible date falls through to the next format.
    """
    return F.coalesce(*[_format_date(text, i, ignore_case) for i in range(formats)])


def date_confidence(log_date: Column, as_of: dt.date | str) -> Column:
    """0.9 within 30 days of the run date either way, 0.7 within 365, else 0.5; 0 when there is no date."""
    days = F.abs(F.datediff(log_date, F.lit(str(as_of)).cast("date")))
    return (F.when(log_date.isNull(), F.lit(0.0))
            .when(days <= 30, F.lit(0.9))
            .when(days <= 365, F.lit(0.7))
            .otherwise(F.lit(0.5)))


def numeric_date(a: Column, b: Column, c: Column, day_first: bool | Column = False) -> Column:
    """A date written as three numbers: month A, day B (swapped with ``day_first``), year C (+2000 below 100)."""
    year = c.cast("int")
    year = F.when(year < 100, year + 2000).otherwise(year)
    swap = F.lit(day_first)
    return safe_date(year, F.when(swap, b).otherwise(a), F.when(swap, a).otherwise(b))


# A labelled numeric date whose first, or second, number is too large for a month.
_DAY_FIRST = r"(?i)date[ \t]*:?[ \t]*(?:1[3-9]|[23][0-9])[/-][0-9]{1,2}[/-][0-9]{2}"
_MONTH_FIRST = r"(?i)date[ \t]*:?[ \t]*[0-9]{1,2}[/-](?:1[3-9]|[23][0-9])[/-][0-9]{2}"


def _plain_spaces(text: Column) -> Column:
    return F.replace(text, F.lit("\u00a0"), F.lit(" "))


def writes_day_first(text: Column) -> Column:
    """Whether a document writes the day before the month: some labelled date needs it and none rules it out."""
    return tx.once(_plain_spaces(text), lambda plain: plain.rlike(_DAY_FIRST) & ~plain.rlike(_MONTH_FIRST))


FORM_DATE_REGEX = r"(?i)date\s*:?\s*([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{2,4})(?![0-9])"


def labelled_date(text: Column, day_first: bool | Column = False) -> Column:
    """The numeric date after the first ``Date`` label followed by one, else null."""
    def date(found: Column) -> Column:
        parts = F.array(*[F.regexp_extract(found, FORM_DATE_REGEX, g).cast("int") for g in (1, 2, 3)])
        return F.when(found != "", tx.once(parts, lambda p: numeric_date(p[0], p[1], p[2], day_first=day_first)))

    return tx.once(F.regexp_extract(text, FORM_DATE_REGEX, 0), date)


# A labelled date that begins with the year.
YEAR_FIRST_REGEX = r"(?i)date\s*:?\s*([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})(?![0-9])"


def written_date(text: Column, day_first: Column, formats: int = 4, ignore_case: bool = True) -> Column:
    """The date of a sheet: after its ``Date`` label in numbers, the year last or first, else the first one in the text."""
    def year_first(found: Column) -> Column:
        parts = F.array(*[F.regexp_extract(found, YEAR_FIRST_REGEX, g).cast("int") for g in (1, 2, 3)])
        return F.when(found != "", tx.once(parts, lambda p: safe_date(p[0], p[1], p[2])))

    return tx.once(_plain_spaces(text), lambda plain: F.coalesce(
        labelled_date(plain, day_first), tx.once(F.regexp_extract(plain, YEAR_FIRST_REGEX, 0), year_first),
        find_log_date(plain, formats, ignore_case)))
