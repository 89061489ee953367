"""Searching texts for the strings of a lexicon.

All strings are compiled into one automaton, which reads a text once and reports every string in it, so the time hardly
depends on the size of the lexicon. Each task builds the automaton once. The results are marked as not deterministic:
Spark then computes them in one place and never moves a filter on them below it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F

# The search is shipped to Python workers by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Finder:
    """Finds strings in texts. Each string may carry several values; an empty string is never found."""

    def __init__(self, strings: Iterable[tuple[str, object]]):
        held: dict[str, list] = {}
        for string, value in strings:
            if string:
                held.setdefault(string, []).append(value)
        self.automaton = ahocorasick.Automaton() if held else None
        for string, values in held.items():
            self.automaton.add_word(string, (len(string), values))
        if held:
            self.automaton.make_automaton()

    def places(self, text: str | None) -> Iterator[tuple[int, object]]:
        """Start (from 0) and value of every string in the text, also of overlapping ones."""
        if text and self.automaton:
            for last, (length, values) in self.automaton.iter(text):
                for value in values:
                    yield last - length + 1, value


# Values turned into Python objects at a time. Spark hands over thousands of texts at once.
SLICE_ROWS = 500


def apply_sliced(function: Callable, values: pa.Array, kind: pa.DataType) -> pa.Array:
    """``function`` of each value. Only a slice of the values exists as Python objects at any time."""
    parts = [pa.array([function(value) for value in values.slice(at, SLICE_ROWS).to_pylist()], kind)
             for at in range(0, len(values), SLICE_ROWS)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def computed(make: Callable[[], Callable], kind: tuple[str, pa.DataType], column: Column) -> Column:
    """A column of ``make()(value)`` for each value; each task calls ``make`` once and keeps what it returns."""
    ready: list[Callable] = []

    def run(values: pa.Array) -> pa.Array:
        if not ready:
            ready.append(make())
        return apply_sliced(ready[0], values, kind[1])

    return F.arrow_udf(run, kind[0]).asNondeterministic()(column)


STRING = "string", pa.string()
HIT = ("alias string, value string, priority int",
       pa.struct([("alias", pa.string()), ("value", pa.string()), ("priority", pa.int32())]))
MENTIONS = ("array<struct<first_offset:int,priority:int,location:string>>",
            pa.list_(pa.struct([("first_offset", pa.int32()), ("priority", pa.int32()), ("location", pa.string())])))


def first_alias(entries: Sequence[tuple[str, str, int]], ignore_case: bool) -> Callable[[str | None], dict | None]:
    """Finds the first of ``entries`` (alias, value, priority), in their order, whose alias occurs in a text."""
    finder = Finder((alias.lower() if ignore_case else alias, order) for order, (alias, _, _) in enumerate(entries))

    def find(text: str | None) -> dict | None:
        text = text.lower() if text and ignore_case else text
        first = min((order for _, order in finder.places(text)), default=None)
        return None if first is None else dict(zip(("alias", "value", "priority"), entries[first]))

    return find


def first_contained(text: Column, entries: Sequence[tuple[str, str, int]], ignore_case: bool) -> Column:
    """The first ``(alias, value, priority)`` entry, in the given order, whose alias occurs in ``text``, else null."""
    return computed(lambda: first_alias(entries, ignore_case), HIT, text)


def exact_value(col: Column, mapping: Sequence[tuple[str, str]]) -> Column:
    """Look ``col`` up in a ``(key, value)`` list; the first pair with an equal key wins."""
    return computed(lambda: dict(reversed(mapping)).get, STRING, col)


def first_known(candidates: Column, values: Sequence[tuple[str, int]]) -> Column:
    """The first string of an array that is exactly one of the ``(value, priority)`` entries, else null."""
    def make() -> Callable[[list[str] | None], str | None]:
        known = {value for value, _ in values}
        return lambda found: next((c for c in found or [] if c in known), None)

    return computed(make, STRING, candidates)


def mention_finder(targets: Sequence[tuple[str, int, Sequence[str]]]) -> Callable[[str | None], list[dict] | None]:
    """Finds the known places that a text mentions (see ``mentions``)."""
    finder = Finder((s.lower(), (prio, location)) for location, prio, strings in targets for s in strings)

    def find(text: str | None) -> list[dict] | None:
        if text is None:
            return None
        first: dict[tuple[int, str], int] = {}
        for start, target in finder.places(text.lower()):
            first[target] = min(start + 1, first.get(target, start + 1))
        return [{"first_offset": start, "priority": prio, "location": location}
                for start, (prio, location) in sorted((start, target) for target, start in first.items())]

    return find


def mentions(text: Column, targets: Sequence[tuple[str, int, Sequence[str]]]) -> Column:
    """Known places mentioned in ``text`` ignoring case, as an array sorted by first offset then priority.

    ``targets`` are ``(location, priority, match_strings)``. An element is a struct
    ``(first_offset, priority, location)``; ``first_offset`` is the smallest 1-based position of any of the
    location's match strings. Overlapping mentions all count.
    """
    return computed(lambda: mention_finder(targets), MENTIONS, text)


def location_targets(lexicon) -> list[tuple[str, int, list[str]]]:
    """Each known location with the strings that mention it: itself and its aliases with a correction."""
    targets: dict[str, tuple[int, list[str]]] = {}
    for value, prio in lexicon.known("location"):
        if value not in targets:
            targets[value] = (prio, [value])
    extra_prio = max([p for p, _ in targets.values()] + [0]) + 1
    for alias, value, _ in lexicon.mistakes("location", non_empty=True):
        if value not in targets:
            targets[value] = (extra_prio, [])
            extra_prio += 1
        targets[value][1].append(alias)
    return [(loc, prio, strings) for loc, (prio, strings) in targets.items()]
