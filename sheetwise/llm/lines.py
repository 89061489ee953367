"""Repeated passages, removed wherever they stand.

A text is cut into chunks of lines where a rolling hash over the hashes of the last lines says so. The cuts depend on the
lines around them only, so texts that share lines are cut alike there, wherever the shared lines stand.

A shared run of lines rarely begins and ends at cuts. So the shortest passages that begin and end at each line are keyed
too: long lines, or several lines in a row that have a few words together. They cover whatever of a shared run lies
outside whole chunks. A chunk or passage that occurs more than once in the whole collection stays at its first place and
goes from all others, once its bytes have been compared with the first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from sheetwise.llm.common import stored

LONG_LINE = 50
LEAST_WORDS = 10

#: A chunk ends after a line if the rolling hash over the last ``ROLLED`` lines is divisible by ``CHUNK_LINES``.
ROLLED = 2
CHUNK_LINES = 8
FACTOR = 0x9E3779B97F4A7C15

#: The end of a line and the blank lines after it.
LINE_END = re.compile(r"\s*(?:\n|\Z)")


def chunks(text: str, lines: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Start and end of the chunks of several lines, with ``LEAST_WORDS`` words, that a text's ``lines`` are cut into."""
    out, first, words, rolling = [], 0, 0, 0
    hashes = [xxhash.xxh64_intdigest(text[start:end].encode("utf-8", "surrogatepass")) for start, end, _ in lines]
    gone = pow(FACTOR, ROLLED, 1 << 64)
    for at, (_, end, count) in enumerate(lines):
        rolling = (rolling * FACTOR + hashes[at] - (hashes[at - ROLLED] * gone if at >= ROLLED else 0)) % (1 << 64)
        words += count
        if (rolling >> 32) % CHUNK_LINES == 0 or at == len(lines) - 1:
            if at > first and words >= LEAST_WORDS:
                out.append((lines[first][0], end))
            first, words = at + 1, 0
    return out


def passages(text: str) -> list[tuple[int, int]]:
    """Start and end of the chunks and shortest passages of a text, the last line end left out.

    A passage is a line of ``LONG_LINE`` words, or several lines that have ``LEAST_WORDS`` words together. Blank lines
    count only between others. Any run of lines that is a passage is covered by the ones listed here that lie in it.
    """
    lines, at = [], 0
    for line in text.split("\n"):
        if count := len(line.split()):
            lines.append((at, at + len(line), count))
        at += len(line) + 1
    out = chunks(text, lines)
    # All lines before ``first`` begin a passage that has ended; ``words`` counts from ``first`` on.
    first = words = 0
    for last, (_, end, count) in enumerate(lines):
        words += count
        before = first
        while words >= LEAST_WORDS if first < last else first == last and count >= LONG_LINE:
            out.append((lines[first][0], end))
            words -= lines[first][2]
            first += 1
        if 0 < first == before:
            out.append((lines[first - 1][0], end))
    return list(dict.fromkeys(out))


def _list_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, starts, lengths, keys = [], [], [], []
        for row, text in enumerate(batch.column(2)):
            text = text.as_py()
            for start, end in passages(text):
                rows.append(row)
                starts.append(start)
                lengths.append(end - start)
                keys.append(xxhash.xxh64_intdigest(text[start:end].encode("utf-8", "surrogatepass")) - (1 << 63))
        rows = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(starts, pa.int32()),
             pa.array(lengths, pa.int32()), pa.array(keys, pa.int64())], names=["_id", "_copy", "_start", "_length", "_key"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the passages listed beside each text."""
    for batch in batches:
        keys, found = [], []
        for text, places in zip(batch.column(0), batch.column(1)):
            text = text.as_py()
            for place in places.as_py():
                keys.append(place["_key"])
                found.append(text[place["_start"]:place["_start"] + place["_length"]])
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.string())],
                                         names=["_key", "_passage"])


def _without(text: str, places: list[dict]) -> str:
    """The text without the passages that do stand at their places, and without the blank lines after them."""
    kept, at = [], 0
    for start, passage in sorted((p["_start"], p["_passage"]) for p in places):
        if text.startswith(passage, start):
            kept.append(text[at:start])
            at = max(at, LINE_END.match(text, start + len(passage)).end())
    if not kept:
        return text
    left = "".join([*kept, text[at:]])
    if not left.strip():
        return ""
    return left if text.endswith("\n") else left.removesuffix("\n")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [_without(text.as_py(), places.as_py()) if places.is_valid else text.as_py()
                 for text, places in zip(batch.column(1), batch.column(2))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["_row", "_text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, each repeated passage left at its first place (smallest id) only.

    Rows are never dropped: a text that only repeats others becomes empty. Null and empty texts and rows without an id
    stay as they are. Rows equal in id and text count as one row delivered twice and are treated alike. Where a text
    repeats itself line after line, a passage that overlaps its own first place stays.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rest = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*rest).alias("_row"), F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_copy"),
                       F.col(text_col).alias("_text"))
    texts = rows.select("_id", "_copy", "_text").filter("_id is not null and _text is not null")
    place = F.struct("_id", "_copy", "_start", "_length")
    places = stored(texts.mapInArrow(_list_passages, f"_id {kind}, _copy long, _start int, _length int, _key long"),
                    "passage-places")
    firsts = stored(places.groupBy("_key").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
                    .filter("_first != _last").select("_key", "_first"), "first-places")
    apart = ((F.struct("_id", "_copy") != F.struct("_first._id", "_first._copy"))
             | (F.col("_start") >= F.col("_first._start") + F.col("_first._length")))
    # Written, so that the next join deals the keys anew and can split those that occur everywhere.
    repeated = stored(places.join(firsts, "_key").filter(apart).select("_key", "_id", "_copy", "_start"), "repeated-places")
    wanted = (firsts.select("_key", "_first.*").groupBy("_id", "_copy")
              .agg(F.collect_list(F.struct("_start", "_length", "_key")).alias("_places")))
    found = stored(texts.join(wanted, ["_id", "_copy"]).select("_text", "_places")
                   .mapInArrow(_cut_out, "_key long, _passage string"), "passages")
    removals = (repeated.join(found, "_key").groupBy("_id", "_copy")
                .agg(F.collect_list(F.struct("_start", "_passage")).alias("_places")))
    cleaned = (rows.join(removals, ["_id", "_copy"], "left").select("_row", "_text", "_places")
               .mapInArrow(_remove, T.StructType([rows.schema["_row"], T.StructField("_text", T.StringType())])))
    return cleaned.select(*[F.col("_text").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns])
