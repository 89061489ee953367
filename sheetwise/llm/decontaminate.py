"""Benchmark passages in training texts, found by Wu-Manber multi-pattern search.

Texts and benchmark items are reduced to their words, one space apart. Each run of ``window`` words of an item is a
pattern. The search looks at one block of bytes at a time: a table says how far the search may jump when the block
cannot end the common-length prefix of any pattern; where it can, the prefix's first and last blocks select candidate
patterns, and a direct comparison confirms them. Many places of a batch of texts are searched in step, so every move
of the search is a few array operations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from sheetwise.llm.common import WORD_BYTES

TABLE_BITS = 20
LANE = 2048
BATCH_BYTES = 16 << 20
MIXER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, with A-Z lower-cased; null has none."""
    return (text or b"").translate(WORD_BYTES).split()


def item_windows(text: bytes | None, window: int) -> set[bytes]:
    """The runs of ``window`` words of an item; a shorter item is one run, an empty one has none."""
    words = words_of(text)
    return {b" ".join(words[i:i + window]) for i in range(max(1, len(words) - window + 1))} if words else set()


def _blocks(data: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes (1 to 8) before each end, as one number."""
    out = np.zeros(len(ends), np.uint64)
    for back in range(width, 0, -1):
        out = (out << np.uint64(8)) | data[ends - back]
    return out


def _slot(blocks: np.ndarray) -> np.ndarray:
    return (blocks * MIXER) >> np.uint64(64 - TABLE_BITS)


class WuManber:
    """Searches for whole-word patterns; ``patterns`` maps each run of words to the ids of its items."""

    def __init__(self, patterns: dict[bytes, list[str]]):
        self.items = {b" " + words + b" ": ids for words, ids in patterns.items()}
        self.least = min(map(len, self.items))
        self.width = min(8, self.least)
        self.shift = np.full(1 << TABLE_BITS, self.least - self.width + 1, np.int32)
        heads = np.frombuffer(b"".join(p[:self.least] for p in self.items), np.uint8)
        starts = np.arange(len(self.items), dtype=np.int64) * self.least
        for end in range(self.width, self.least + 1):
            np.minimum.at(self.shift, _slot(_blocks(heads, starts + end, self.width)), self.least - end)
        keys = self._keys(heads, starts + self.least)
        self.known = np.unique(keys)
        self.buckets = defaultdict(list)
        for key, pattern in zip(keys.tolist(), self.items):
            self.buckets[key].append(pattern)

    def _keys(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """First and last block of the prefix that ends at each place, mixed into one number."""
        first = _blocks(data, ends - self.least + self.width, self.width)
        return (first * MIXER) ^ _blocks(data, ends, self.width)

    def find(self, text: bytes) -> list[tuple[int, bytes]]:
        """All places where patterns start, with the pattern."""
        data = np.frombuffer(text, np.uint8)
        at = np.arange(self.least, len(data) + 1, LANE, dtype=np.int64)
        stop = np.minimum(at + LANE, len(data) + 1)
        hits = []
        while len(at):
            move = self.shift[_slot(_blocks(data, at, self.width))]
            if not move.all():
                here = at[move == 0]
                hits.append(here[np.isin(self._keys(data, here), self.known)])
            at = at + np.maximum(move, 1)
            go = at < stop
            at, stop = at[go], stop[go]
        ends = np.concatenate(hits) if hits else np.zeros(0, np.int64)
        return [(end - self.least, pattern)
                for end, key in zip(ends.tolist(), self._keys(data, ends).tolist())
                for pattern in self.buckets[key] if text.startswith(pattern, end - self.least)]


def _find_all(texts: list[bytes], search: WuManber) -> dict[int, list[tuple[int, bytes]]]:
    """Places and patterns by text number, for texts of space-separated words; all are searched in one go."""
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    found = defaultdict(list)
    for place, pattern in search.find(b"\n".join(texts)):
        text = int(np.searchsorted(starts, place, "right")) - 1
        found[text].append((place - int(starts[text]), pattern))
    return found


def _scan(batches: Iterator[pa.RecordBatch], search: WuManber) -> Iterator[pa.RecordBatch]:
    def results(ids: pa.Array, docs: list[list[bytes]]) -> pa.RecordBatch:
        texts = [b" " + b" ".join(words) + b" " for words in docs]
        hit, items = [[] for _ in docs], [[] for _ in docs]
        for doc, matches in _find_all(texts, search).items():
            spaces = np.flatnonzero(np.frombuffer(texts[doc], np.uint8) == 32)
            marked = np.zeros(len(docs[doc]) + 1, np.int32)
            first = np.searchsorted(spaces, [place for place, _ in matches])
            np.add.at(marked, first, 1)
            np.add.at(marked, first + [pattern.count(b" ") - 1 for _, pattern in matches], -1)
            hit[doc] = np.flatnonzero(np.cumsum(marked)[:-1])
            items[doc] = sorted({i for pattern in {p for _, p in matches} for i in search.items[pattern]})
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([len(d) for d in docs], pa.int64()),
             pa.array(hit, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
            names=["_id", "n_words", "hit_words", "items"])

    for batch in batches:
        docs, size, begun = [], 0, 0
        for row in range(batch.num_rows):
            text = batch.column(1)[row].as_py() or b""
            docs.append(words_of(text))
            size += len(text)
            if size >= BATCH_BYTES or row == batch.num_rows - 1:
                yield results(batch.column(0).slice(begun, len(docs)), docs)
                docs, size, begun = [], 0, row + 1


def _pattern_blocks(benchmark: DataFrame, window: int, item_col: str, text_col: str,
                    block_bytes: int) -> Iterator[dict[bytes, list[str]]]:
    """The benchmark's patterns in blocks of bounded size, each of which fits a task's memory."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-size // block_bytes)
    for block in range(count):
        patterns = defaultdict(list)
        for item, text in items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block).toLocalIterator():
            for words in item_windows(text, window):
                patterns[words].append("" if item is None else item)
        if patterns:
            yield dict(patterns)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
                            item_col: str = "item_id", text_col: str = "text",
                            block_bytes: int = 8 << 20) -> DataFrame:
    """Where each text repeats benchmark items: id, n_words, hit_words (word numbers from 0), items (sorted ids).

    A text repeats an item if any ``window`` consecutive words of it occur in the text. Words are digits, a-z (A-Z
    are lower-cased) and characters beyond ASCII. One row per id: rows that repeat an id count as copies of one text.
    Null or empty texts have no words and no hits, and an empty benchmark hits nothing. Benchmarks larger than
    ``block_bytes`` are searched block by block, one pass over the texts for each.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"))
    schema = f"_id {docs.schema[id_col].dataType.simpleString()}, n_words long, hit_words array<int>, items array<string>"
    found = None
    for patterns in _pattern_blocks(benchmark, window, item_col, text_col, block_bytes):
        search = docs.sparkSession.sparkContext.broadcast(WuManber(patterns))
        one = texts.mapInArrow(lambda batches, s=search: _scan(batches, s.value), schema)
        found = found.unionAll(one) if found else one
    if found is None:
        search = WuManber({b"\n": []})
        found = texts.mapInArrow(lambda batches: _scan(batches, search), schema)
    return found.groupBy(F.col("_id").alias(id_col)).agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))


def _is_clean(search: Broadcast) -> Callable[[Column], Column]:
    """A function of a text column: whether the search finds nothing in it."""
    def clean(texts: pa.Array) -> pa.Array:
        marked = np.ones(len(texts), bool)
        for start in range(0, len(texts), 1000):
            part = [b" " + b" ".join(words_of(t.as_py())) + b" " for t in texts[start:start + 1000]]
            marked[[start + i for i in _find_all(part, search.value)]] = False
        return pa.array(marked)

    return F.arrow_udf(clean, "boolean")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                      item_col: str = "item_id", block_bytes: int = 8 << 20) -> DataFrame:
    """The rows of ``docs`` whose text repeats no benchmark item, with all their columns; no row moves."""
    clean = docs
    for patterns in _pattern_blocks(benchmark, window, item_col, text_col, block_bytes):
        search = docs.sparkSession.sparkContext.broadcast(WuManber(patterns))
        clean = clean.filter(_is_clean(search)(F.col(text_col).cast("binary")))
    return clean
