"""Fingerprints for texts of very different length.

The sketch of a text keeps every shingle hash below a fixed fraction of the hash range. Its size follows the text's, the
sketch of two texts together is the union of theirs, and the share of a small sketch found in a large one estimates how
much of the small text the large one contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

SHINGLE = 16
FIRST, SECOND, LAST = (np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def sketch(text: str | None, one_in: int = 8) -> np.ndarray:
    """Sorted distinct hashes of the text's 16-byte shingles below ``1 / one_in`` of the range.

    Null is the empty text. A text shorter than a shingle is one shingle. If no hash is small enough, the smallest
    stands in, so that every text has a fingerprint.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    if len(data) < SHINGLE:
        return np.array([xxhash.xxh64_intdigest(data)], np.uint64)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = words[:-8] * FIRST
    hashes ^= hashes >> np.uint64(29)
    hashes += words[8:] * SECOND
    hashes ^= hashes >> np.uint64(32)
    hashes *= LAST
    hashes ^= hashes >> np.uint64(29)
    kept = hashes[hashes < np.uint64((1 << 64) // one_in)]
    return np.unique(kept) if len(kept) else hashes.min(keepdims=True)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The share of the smaller sketch that the larger one has too."""
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def _name(hashes: np.ndarray) -> str:
    return xxhash.xxh128_hexdigest(hashes.tobytes())


def add_sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", one_in: int = 8) -> DataFrame:
    """Id and ``sketch`` (hashes as signed longs) of every row, to be stored, united and compared later."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sketch(t.as_py(), one_in).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))],
                                             names=["_id", "sketch"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInArrow(scan, f"_id {kind}, sketch array<long>").withColumnRenamed("_id", id_col))


def compare_texts(rows: DataFrame, text_col: str, others: list[str], id_col: str = "doc_id",
                  one_in: int = 8) -> DataFrame:
    """Fingerprints of a text and of others in the same row, and how much of the smaller each pair shares.

    Columns: id, fingerprint, sketch (as ``add_sketches`` gives it), and for each of ``others``: <name>_fingerprint and <name>_containment (0 to 1). A
    fingerprint names a sketch by 32 hex digits; equal texts have equal ones. Null counts as the empty text.
    """
    kinds = [f"{name}_fingerprint string, {name}_containment double" for name in others]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, kept = [], []
            for i in range(batch.num_rows):
                own, *rest = [sketch(column[i].as_py(), one_in) for column in batch.columns[1:]]
                kept.append(own.view(np.int64))
                out.append([_name(own), *[x for other in rest for x in (_name(other), containment(own, other))]])
            columns = [pa.array(c) for c in zip(*out)] if out else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.list_(pa.int64())), *columns], names=names)

    names = ["_id", "sketch", "fingerprint", *[f"{n}_{x}" for n in others for x in ("fingerprint", "containment")]]
    kind = rows.schema[id_col].dataType.simpleString()
    return (rows.select(F.col(id_col).alias("_id"), text_col, *others)
            .mapInArrow(scan, ", ".join([f"_id {kind}, sketch array<long>, fingerprint string", *kinds])).withColumnRenamed("_id", id_col))
