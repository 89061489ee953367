"""Near duplicates by SimHash fingerprints, joined on shared blocks.

A fingerprint has 64 bits, each set if it is set in over half of the text's shingle hashes. Fingerprints that differ
in at most ``distance`` bits are cut into more blocks than that, so close pairs agree in several whole blocks; equal
choices of blocks bring them together, and the bits that differ are then counted. Equal fingerprints count once, and
within one set of candidates only enough links are kept to connect it, so a large group never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from sheetwise.llm.common import UPPER, LOWER, stored

FOLD = bytes.maketrans(UPPER.encode() + b"\t\n\v\f\r", LOWER.encode() + b" " * 5)
SIDE = 4096


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles, repeats included; a shorter text is one shingle, one without words gives 0."""
    words = (text or b"").translate(FOLD).split(b" ")
    words = [w for w in words if w]
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    ends = (ends - 1).tolist()[shingle - 1:] or [len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, ends)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def with_fingerprint(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``print`` (the fingerprint as a signed long) of every row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [_signed(fingerprint(t.as_py(), shingle)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["_id", "print"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"))
            .mapInArrow(scan, f"_id {kind}, print long").withColumnRenamed("_id", id_col))


def _roots(links: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that the links (pairs of nodes) reach."""
    root = np.arange(size)
    while len(links):
        low = np.minimum(root[links[:, 0]], root[links[:, 1]])
        np.minimum.at(root, root[links[:, 0]], low)
        np.minimum.at(root, root[links[:, 1]], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        links = links[root[links[:, 0]] != root[links[:, 1]]]
    return root


def _connect(group: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (a print and the smallest one it reaches) within runs of equal ``group``."""
    root, pending, count = np.arange(len(prints)), [], 0
    left = np.arange(len(prints) - 1)
    step = 1
    while len(left := left[left + step < len(prints)]):
        left = left[group[left] == group[left + step]]
        close = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= distance]
        if len(close):
            pending.append(np.stack([close, close + step], 1))
            count += len(close)
        if count > 1 << 20:
            root = _roots(np.concatenate([*pending, np.stack([np.arange(len(root)), root], 1)]), len(root))
            pending, count = [], 0
        step += 1
    if pending:
        root = _roots(np.concatenate([*pending, np.stack([np.arange(len(root)), root], 1)]), len(root))
    linked = np.flatnonzero(root != np.arange(len(root)))
    yield prints[linked], prints[root[linked]]


def _link(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Compare within runs of equal keys; rows arrive sorted by key, and a run may span batches."""
    def links(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        change = np.concatenate([[0], np.cumsum(np.any(keys[1:] != keys[:-1], axis=1))])
        for a, b in _connect(change, prints, distance):
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    held = None
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)], 1)
        prints = batch.column(3).to_numpy().view(np.uint64)
        if held:
            keys, prints = np.concatenate([held[0], keys]), np.concatenate([held[1], prints])
        same = np.all(keys == keys[-1], axis=1)
        cut = len(keys) - int(np.argmin(same[::-1])) if not same.all() else 0
        if cut:
            yield from links(keys[:cut], prints[:cut])
        held = keys[cut:], prints[cut:]
    if held:
        yield from links(*held)


def link_prints(prints: DataFrame, distance: int = 3, blocks: int = 5) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``print`` at most ``distance`` bits apart.

    Candidates agree in ``blocks - distance`` of the blocks. More blocks make more keys for each print but fewer
    false candidates: 5 suit millions of different prints, 6 or 7 billions. A key with more than ``SIDE`` prints is
    cut into parts, and every two parts meet in a task of their own.
    """
    if not 0 <= distance < blocks <= 16:
        raise ValueError("blocks must exceed distance")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
             for chosen in combinations(range(blocks), blocks - distance)]
    keyed = prints.select("print", F.posexplode(F.array(*[
        F.col("print").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("choice", "key"))
    shared = (keyed.groupBy("choice", "key").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
              .select("choice", "key", F.ceil(F.col("_n") / SIDE).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    # A pair of parts (i, j), i <= j, gets the number i * parts + j.
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.least(other, part) * F.col("parts") + F.greatest(other, part))
    candidates = (keyed.join(stored(shared, "simhash-keys"), ["choice", "key"])
                  .select("choice", "key", F.explode(meets).alias("meet"), "print")
                  .repartition("choice", "key", "meet").sortWithinPartitions("choice", "key", "meet")
                  .select(F.col("choice").cast("long"), "key", F.col("meet").cast("long"), "print"))
    return candidates.mapInArrow(lambda batches: _link(batches, distance), "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Connect links (a, b) of longs: each node once with ``root``, the smallest node it reaches.

    Alternates two steps until nothing changes: every node's larger neighbours, then its smaller ones, are hung on
    the smallest neighbour. The number of rounds grows with the logarithm of the longest chain.
    """
    current = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "links")
    before = None
    while True:
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "links")
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.filter("a != b").distinct(), "links")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "links")
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
            .alias("x")).select("x.*").filter("a != b").distinct()
        current = stored(small, "links")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node")
        before = state


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, blocks: int = 5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The group of each row: id, fingerprint (16 hex digits), component_id (smallest id reachable over close pairs).

    Texts link if their fingerprints differ in at most ``distance`` bits. Texts without words share fingerprint 0 and
    link like any other. A repeated id gives one row for each of its rows; rows without an id get the group's
    smallest id, or null if there is none.
    """
    prints = stored(with_fingerprint(docs, shingle, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min(id_col).alias("_least")), "distinct-fingerprints")
    roots = stored(components(link_prints(distinct, distance, blocks)), "fingerprint-roots")
    placed = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "_least", F.coalesce("root", "print").alias("_root"))
    groups = stored(placed.groupBy("_root").agg(F.min("_least").alias("component_id")), "fingerprint-groups")
    named = stored(placed.join(groups, "_root").select("print", "component_id"), "fingerprint-names")
    return prints.join(named, "print").select(
        id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row of each group, the one with the smallest id, with all its columns.

    Rows that share an id or have none are told apart by their texts; a row without an id stays only if its group has none.
    """
    place = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"))
    placed = docs.withColumn("_place", place)
    groups = near_duplicates(placed.select("_place", text_col), shingle, distance, id_col="_place", text_col=text_col)
    first = groups.filter("_place = component_id").select("_place").distinct()
    return placed.join(first, "_place", "left_semi").dropDuplicates(["_place"]).select(*docs.columns)
