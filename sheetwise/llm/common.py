"""Helpers shared by the text operators: word splitting, ASCII lower-casing and written intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from sheetwise.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A word after lower-casing A-Z: digits, a-z and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Byte table that lower-cases A-Z and turns every byte outside words into a space. UTF-8 keeps all bytes of
#: characters beyond ASCII at 0x80 and above, so the table finds the same words as ``WORD``.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256))

#: Byte table that lower-cases A-Z and turns every ASCII white space into a space.
BLANK_BYTES = bytes.maketrans(UPPER.encode() + b"\t\n\v\f\r", LOWER.encode() + b" " * 5)


def slices(batches: Iterator[pa.RecordBatch], texts: int, most_bytes: int = 16 << 20,
           most_rows: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """Cut batches where the texts in column number ``texts`` reach ``most_bytes``; a longer text is alone in its slice."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            room = (sizes[start - 1] if start else 0) + most_bytes
            end = min(max(start + 1, int(np.searchsorted(sizes, room, "right"))), start + most_rows)
            yield batch.slice(start, end - start)
            start = end


def word_codes(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of UTF-8 texts, the number of each word in text order, and how many words each text has.

    ``table`` maps bytes outside words to a space; null texts have no words.
    """
    parts = [(t or b"").translate(table) for t in texts.to_pylist()]
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    inside = data != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
    before = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts]))
    return words.dictionary, words.indices.to_numpy(), np.diff(before, prepend=0)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, UPPER, LOWER)


def word_array(text: Column) -> Column:
    """The words of a text in order; null has none."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and continue from the written copy.

    The table survives lost executors, and joins on it shuffle afresh, so adaptive execution can split hot keys.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
