"""Texts that share most of their word shingles, found with a blocked product of the text-by-shingle matrix.

The matrix has a row for each text and a column for each shingle. Hashing cuts its columns into blocks, so many that two
rows that are similar enough must agree in a whole one: the sizes of both bound how many shingles can differ. Rows that
agree in a block are multiplied, a range of columns at a time, which adds up how many shingles each pair has in common; a
pair goes as soon as what is left of either row cannot reach the overlap that the sizes ask for.

Texts with equal sets are one row. The rows of a group are only linked until the group hangs together, and a large group
is cut into parts, of which every two meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from sheetwise.llm.common import BLANK_BYTES, slices, stored, word_codes
from sheetwise.llm.simhash import components

#: Most rows, and most shingles, of one part of a group.
PART_ROWS = 1024
PART_SHINGLES = 1 << 21
#: Columns multiplied at a time.
COLUMNS = 4096
MIX = tuple(np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _mixed(hashes: np.ndarray, factor: np.uint64) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * factor
    return hashes ^ (hashes >> np.uint64(29))


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """For each UTF-8 text, the sorted hashes of its distinct word shingles; a shorter text is one shingle."""
    words, codes, lengths = word_codes(texts, BLANK_BYTES)
    names = np.array([xxhash.xxh64_intdigest(w) for w in words.to_pylist()], np.uint64)[codes]

    def join(names: np.ndarray, count: int) -> np.ndarray:
        out = np.full(len(names) - count + 1, count, np.uint64)
        for at in range(count):
            out = _mixed(out, MIX[0]) + names[at:at + len(out)] * MIX[1]
        return _mixed(out, MIX[2])

    runs = join(names, shingle) if len(names) >= shingle else names
    start = 0
    for length in lengths.tolist():
        own = runs[start:start + length - shingle + 1] if length >= shingle else join(names[start:start + length], length)
        yield np.unique(own) if length else np.zeros(0, np.uint64)
        start += length


def _levels(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest sizes of the levels, up to one above ``largest``, and how many shingles may differ within each."""
    sizes = [1]
    while sizes[-1] <= 100 * largest // percent:
        sizes.append(3 * sizes[-1] // 2 + 1)
    sizes = np.array([*sizes, 3 * sizes[-1] // 2 + 1])
    return sizes[:-1], 2 * (sizes[1:] - 1) * (100 - percent) // (100 + percent)


def block_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's blocks of shingles; similar sets that differ share at least one.

    The number of blocks follows the set's size, in levels; a set that may have a larger partner on the next level is
    cut as there too. There are two blocks more than shingles that may differ, so two of them agree. An empty block is
    left out unless the set has several, since empty blocks would bring unrelated sets together.
    """
    starts, differ = _levels(percent, len(hashes))
    own = int(np.searchsorted(starts, len(hashes), "right")) - 1
    out = [np.zeros(0, np.uint64)]
    for level in (own, own + 1)[:1 + (percent * starts[own + 1] <= 100 * len(hashes))] if len(hashes) else ():
        if differ[level]:
            count = int(differ[level]) + 2
            block = (_mixed(hashes, MIX[1]) >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
            sums = np.zeros(count, np.uint64)
            np.add.at(sums, block.astype(np.int64), _mixed(hashes, MIX[2]))
            keys = _mixed(sums + np.arange(count, dtype=np.uint64) * MIX[0] + np.uint64(level), MIX[1])
            out.append(keys[sums != 0] if np.count_nonzero(sums == 0) < 2 else keys)
    return np.concatenate(out)


def _list_sets(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        sets = list(shingle_sets(batch.column(1), shingle))
        names = [xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(names, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([block_keys(s, percent).view(np.int64) for s in sets], pa.list_(pa.int64()))],
            names=["_place", "set", "size", "keys"])


def overlaps(rows: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets are similar: share at least ``percent`` of a hundred of the shingles that either has."""
    sizes = np.array([len(r) for r in rows])
    least = -(-percent * (sizes[:, None] + sizes) // (100 + percent))
    columns, codes, spread = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    # Rare shingles first: they tell most pairs apart early. Those of one row alone have no part in any product.
    order = np.argsort(spread, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order)) - np.count_nonzero(spread == 1)
    row, place = np.repeat(np.arange(len(rows)), sizes), place[codes]
    row, place = row[place >= 0], place[place >= 0]
    left = np.bincount(row, minlength=len(rows))
    common, alive = np.zeros(least.shape, np.int32), np.arange(len(rows))
    for start in range(0, len(columns), COLUMNS):
        hopeful = (common[np.ix_(alive, alive)] + np.minimum(left[alive, None], left[alive])
                   >= least[np.ix_(alive, alive)])
        np.fill_diagonal(hopeful, False)
        alive = alive[hopeful.any(1)]
        here = (place >= start) & (place < start + COLUMNS)
        if not len(alive) or not left.any():
            break
        matrix = np.zeros((len(rows), COLUMNS), np.float32)
        matrix[row[here], place[here] - start] = 1
        left = left - np.bincount(row[here], minlength=len(rows))
        matrix = matrix[alive]
        common[np.ix_(alive, alive)] += (matrix @ matrix.T).astype(np.int32)
    return common >= least


def _connect(similar: np.ndarray) -> np.ndarray:
    """For each row, the first row that it reaches over similar ones."""
    np.fill_diagonal(similar, True)
    root = np.arange(len(similar))
    while True:
        least = np.where(similar, root, len(root)).min(1)
        if np.array_equal(least, root):
            return root
        root = least


def link_sets(rows: DataFrame, sets: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets.

    ``rows`` has set and keys, ``sets`` one row for each set with its _place and size, ``texts`` _place and _text. All
    of them grow with the collection, so they are joined by sorting, never by sending one to every task.
    """
    keyed = rows.select("set", F.explode("keys").alias("key"))
    shared = (keyed.groupBy("key").agg(F.min("set").alias("first"), F.max("set").alias("_last"))
              .filter("first != _last").select("key", "first"))
    groups = stored(keyed.join(shared.hint("merge"), "key").select("first", "set").distinct(), "similar-groups")
    parts = (groups.join(sets.hint("merge"), "set").groupBy("first")
             .agg(F.greatest(F.ceil(F.count(F.lit(1)) / PART_ROWS), F.ceil(F.sum("size") / PART_SHINGLES))
                  .cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    # Two parts (i, j), i <= j, meet under the number i * parts + j.
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.least(other, part) * F.col("parts") + F.greatest(other, part))
    members = groups.join(parts, "first").select("first", F.explode(meets).alias("meet"), "set")
    wanted = groups.select("set").distinct().join(sets, "set").select("set", "_place")
    found = texts.join(wanted.hint("merge"), "_place").dropDuplicates(["set"]).select("set", "_text")

    def multiply(group: pa.Table) -> pa.Table:
        names = group.column("set").to_numpy()
        root = _connect(overlaps(list(shingle_sets(group.column("_text"), shingle)), percent))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": names[linked], "b": names[root[linked]]})

    return members.join(found.hint("merge"), "set").groupBy("first", "meet").applyInArrow(multiply, "a long, b long")


def similar_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The group of each row: id, n_shingles, component_id (smallest id reachable over similar texts).

    Texts are similar if they share at least ``percent`` of a hundred of the distinct word shingles that either has.
    Words are split at ASCII white space, A-Z are lower-cased. Null texts and texts without words are similar to none.
    Rows that repeat an id stay rows of their own. Rows without an id get the smallest id of their group, or null if
    there is none. Sets and shingles are told apart by 64-bit hashes.
    """
    place = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"),
                     F.xxhash64(text_col).alias("copy")).alias("_place")
    texts = docs.select(place, F.col(text_col).cast("binary").alias("_text"))
    kind = texts.schema["_place"].dataType.simpleString()
    rows = stored(texts.mapInArrow(lambda batches: _list_sets(batches, shingle, percent),
                                   f"_place {kind}, set long, size long, keys array<long>"), "shingle-sets")
    sets = stored(rows.filter("size > 0").groupBy("set").agg(F.min("_place").alias("_place"), F.first("size").alias("size")),
                  "distinct-sets")
    roots = stored(components(link_sets(rows, sets, texts, shingle, percent)), "similar-roots")
    placed = stored(sets.join(roots, sets["set"] == roots["node"], "left")
                    .select("set", F.col("_place").alias("_least"), F.coalesce("root", "set").alias("_root")), "similar-places")
    groups = placed.groupBy("_root").agg(F.min("_least").alias("_least"))
    named = stored(placed.drop("_least").join(groups, "_root").select("set", "_least"), "similar-names")
    own = F.when(F.col("size") > 0, F.col("_least")).otherwise(F.col("_place"))
    return rows.join(named, "set", "left").select(
        F.col("_place.id").alias(id_col), F.col("size").alias("n_shingles"),
        own["id"].alias("component_id"))
