"""Column builders for cleaning recognised text.

All functions take and return ``Column`` objects built from JVM-side SQL functions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

# Any Unicode whitespace character (tab, CR, LF, no-break space, ...). A byte-order mark is not whitespace.
WS = r"(?U)\s"
WS_RUN = r"(?U)\s+"


def collapse_whitespace(col: Column) -> Column:
    """Every run of whitespace, newlines included, becomes one ASCII space; the ends are trimmed."""
    return F.regexp_replace(F.regexp_replace(col, WS_RUN, " "), "^ | $", "")


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, keeping the inside untouched."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


# Letters that recognisers put in place of digits, with the digit each stands for, in repair order.
DIGIT_LOOKALIKES = [("O", "0"), ("l", "1"), ("S", "5"), ("G", "6")]


def repair_digits(col: Column) -> Column:
    """Replace a look-alike letter by its digit when it sits after a digit and before a digit or a colon.

    One left-to-right pass per letter, in the order of ``DIGIT_LOOKALIKES``. The following digit or colon is
    consumed by a match, so matches never overlap: ``1O1O1`` becomes ``101O1``.
    """
    out = col
    for letter, digit in DIGIT_LOOKALIKES:
        out = F.regexp_replace(out, f"([0-9]){letter}([0-9:])", f"$1{digit}$2")
    return out


def title_case(col: Column) -> Column:
    """Single-spaced title case: each space-separated word gets an upper-case first letter, the rest lower."""
    return F.initcap(collapse_whitespace(col))


def normalize_vehicle_id(col: Column) -> Column:
    """Vehicle ids are compared without spaces and in upper case (``kx 204`` is ``KX204``)."""
    return F.upper(F.regexp_replace(col, WS, ""))


def lines_of(col: Column) -> Column:
    """Split text at LF into an array of lines, each without a trailing CR and trimmed of whitespace."""
    return F.transform(F.split(col, "\n", -1), lambda line: strip_whitespace(line))


def null_if_empty(col: Column) -> Column:
    return F.when(col != "", col)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
