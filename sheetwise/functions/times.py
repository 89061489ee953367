"""Clock times written on sheets: AM/PM tokens, shift start and end, and table-row times.

Times are carried as ``HH:mm:ss`` strings (Spark's TIME type is not enabled by default), built from integer
hours and minutes with ``format_string``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from sheetwise.functions import text as tx

# An hour, optional minutes, then AM or PM written all upper or all lower case. A token may not start right
# after a digit or colon, and it owns its marker, so "10:05 AM" is one time and never also "05 AM".
AMPM_TOKEN = r"(?U)(?<![0-9:])([0-9]{1,2})(?::([0-9]{2}))?\s*(AM|PM|am|pm)"


def hhmmss(hour: Column, minute: Column) -> Column:
    return F.format_string("%02d:%02d:00", hour, minute)


def to_24h(hour: Column, marker: Column) -> Column:
    """12 AM is hour 0; PM adds 12 except at 12; no marker leaves the hour as written."""
    m = F.upper(marker)
    return (F.when(m == "AM", F.when(hour == 12, F.lit(0)).otherwise(hour))
            .when(m == "PM", F.when(hour == 12, hour).otherwise(hour + 12))
            .otherwise(hour))


def ampm_token_time(token: Column) -> Column:
    """``HH:mm:ss`` for one AM/PM token, or null when the hour is not 1-12 or the minutes not 00-59."""
    hour = F.regexp_extract(token, AMPM_TOKEN, 1).cast("int")
    minute_raw = F.regexp_extract(token, AMPM_TOKEN, 2)
    minute = F.when(minute_raw == "", F.lit(0)).otherwise(minute_raw.cast("int"))
    marker = F.regexp_extract(token, AMPM_TOKEN, 3)
    ok = hour.between(1, 12) & minute.between(0, 59)
    return F.when(ok, hhmmss(to_24h(hour, marker), minute))


def find_ampm_times(text: Column) -> Column:
    """All valid AM/PM clock times of a text, in text order, as an array of ``HH:mm:ss`` strings."""
    tokens = F.regexp_extract_all(text, F.lit(AMPM_TOKEN), 0)
    return F.filter(F.transform(tokens, ampm_token_time), lambda t: t.isNotNull())


# Tokens of the shift-time finder. Colon times and hour-only AM/PM times come first in text order; times
# written with a dot (which also look like decimals) rank after them.
_COLON_OR_HOUR = (r"(?U)(?<![0-9:.])([0-9]{1,2})(?::([0-9]{2}))?(?![0-9])(?:\s*(AM|PM|am|pm)\b)?")
_COLON = r"(?U)(?<![0-9:.])([0-9]{1,2}):([0-9]{2})(?![0-9])(?:\s*(AM|PM|am|pm)\b)?"
_DOTTED = r"(?U)(?<![0-9:.])([0-9]{1,2})\.([0-9]{2})(?![0-9])(?:\s*(AM|PM|am|pm)\b)?"


def _token_times(text: Column, pattern: str, require_minutes_or_marker: bool) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(pattern), 0)

    def parts(tok: Column) -> Column:
        return tx.once(F.array(*[F.regexp_extract(tok, pattern, g) for g in (1, 2, 3)]), one)

    def one(found: Column) -> Column:
        hour, mraw, marker = found[0].cast("int"), found[1], found[2]
        minute = F.when(mraw == "", F.lit(0)).otherwise(mraw.cast("int"))
        has_marker = marker != ""
        shaped = (mraw != "") | has_marker if require_minutes_or_marker else F.lit(True)
        hour_ok = F.when(has_marker, hour.between(1, 12)).otherwise(hour.between(0, 23))
        return F.when(shaped & hour_ok & minute.between(0, 59), hhmmss(to_24h(hour, marker), minute))

    return F.filter(F.transform(tokens, parts), lambda t: t.isNotNull())


def shift_times(text: Column) -> Column:
    """Every written clock time of a block in rank order: colon and hour-with-marker times, then dotted ones.

    No afternoon guess is made. Each token owns its marker, so a lone ``5:30 PM`` is one time.
    """
    return F.concat(_token_times(text, _COLON_OR_HOUR, True), _token_times(text, _DOTTED, True))


def minute_times(text: Column) -> Column:
    """Every clock time that is written with minutes: those with a colon, then those with a dot."""
    return F.concat(_token_times(text, _COLON, True), _token_times(text, _DOTTED, True))


def shift_time_confidence(times: Column) -> Column:
    n = F.size(times)
    return F.when(n >= 2, F.lit(0.8)).when(n == 1, F.lit(0.6)).otherwise(F.lit(0.0))


# Forms a stop time may take at the start of a token, tried in order.
_PT_HM_MARK = r"(?i)^([0-9]{1,2})[:.]([0-9]{2})\s*(AM|PM)"
_PT_H_MARK = r"(?i)^([0-9]{1,2})\s*(AM|PM)"
_PT_HM = r"^([0-9]{1,2})[:.]([0-9]{2})"


def parse_time(token: Column, afternoon_guess: bool = True) -> Column:
    """Parse one written stop time into ``HH:mm:ss``.

    Forms, tried in order at the start of the trimmed token: ``H:MM AM/PM``, ``H AM/PM``, ``H:MM`` (colon or
    dot). A form whose result is not a valid time falls through to the next, so ``13:30 PM`` is 13:30. With
    ``afternoon_guess``, a time with no marker and hour 1-7 is taken as afternoon.
    """
    return tx.once(tx.strip_whitespace(token), lambda tok: _stop_time(tok, afternoon_guess))


def _stop_time(tok: Column, afternoon_guess: bool) -> Column:
    def valid(h: Column, m: Column) -> Column:
        return h.isNotNull() & m.isNotNull() & h.between(0, 23) & m.between(0, 59)

    def form(pattern: str, hour: Column, minute: Column) -> Column:
        time = tx.once(F.array(hour, minute), lambda t: F.when(valid(t[0], t[1]), hhmmss(t[0], t[1])))
        return F.when(tok.rlike(pattern), time)

    def number(pattern: str, group: int) -> Column:
        return F.regexp_extract(tok, pattern, group).cast("int")

    def marked(pattern: str, marker: int) -> Column:
        read = F.struct(number(pattern, 1).alias("hour"), F.regexp_extract(tok, pattern, marker).alias("marker"))
        return tx.once(read, lambda r: to_24h(r["hour"], r["marker"]))

    unmarked = tx.once(number(_PT_HM, 1), lambda h: F.when(F.lit(afternoon_guess) & h.between(1, 7), h + 12).otherwise(h))
    return F.coalesce(form(_PT_HM_MARK, marked(_PT_HM_MARK, 3), number(_PT_HM_MARK, 2)),
                      form(_PT_H_MARK, marked(_PT_H_MARK, 2), F.lit(0)), form(_PT_HM, unmarked, number(_PT_HM, 2)))


# A time token on a table row: hour and minutes (colon or dot) with an optional marker, or an hour with a
# marker. Digits right before or after are not part of a time, so long reference numbers never split.
ROW_TIME_TOKEN = (r"(?U)(?<![0-9:.])(?:[0-9]{1,2}[:.][0-9]{2}(?![0-9])(?:\s*(?:AM|PM|am|pm)\b)?"
                  r"|[0-9]{1,2}\s*(?:AM|PM|am|pm)\b)")
