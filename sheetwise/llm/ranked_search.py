"""Ranked word search over an inverted index, by Block-Max MaxScore.

The index is cut into shards of a few thousand texts. A shard keeps, for each word, the texts that hold it in blocks of
``BLOCK``, stored as gaps, and beside each block the most often the word occurs there and the shortest text. Both bound
the score that the block can give, whatever is added to the collection later.

A query reads its words' lists in falling order of their bounds. Once the lists that are left cannot lift a new text
among the best, only texts already found are looked up in them, and a block is decoded only if its own bound could
still lift one of these texts. The best texts of all shards are then merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from sheetwise.llm.common import WORD_BYTES, slices, stored, word_array, word_codes

BLOCK = 128

#: A word that occurs ``tf`` times gives weight * tf / (tf + SATURATION * length), where length is half the text's
#: share of the mean and half 1. Numbers are whole: weights in thousandths, lengths in hundredths.
SATURATION = 2
UNIT = 1_000_000_000


def _binary(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for each of the runs of ``data`` that begin at ``starts``."""
    offsets = (np.append(starts, len(data)) * data.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _index_shard(texts: pa.RecordBatch, shard: int) -> Iterator[pa.RecordBatch]:
    """A row for the shard itself (no word, the texts' ids and lengths), then one for each word."""
    texts = texts.take(pc.sort_indices(texts.column(0)))
    words, codes, lengths = word_codes(texts.column(1), WORD_BYTES)
    names = ["shard", "word", "texts", "total", "gaps", "counts", "most", "least", "ids"]

    def column(values: list, kind: pa.DataType) -> pa.Array:
        return pa.array(values, kind)

    empty = column([b""], pa.large_binary())
    yield pa.RecordBatch.from_arrays(
        [column([shard], pa.int64()), empty, column([np.count_nonzero(lengths)], pa.int64()),
         column([len(codes)], pa.int64()), empty, _binary(lengths.astype(np.uint32), np.zeros(1, np.int64)), empty, empty,
         pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts.column(0))], names=names)
    if not len(codes):
        return
    keys, counts = np.unique(codes.astype(np.int64) * len(texts) + np.repeat(np.arange(len(texts)), lengths),
                             return_counts=True)
    word, place = np.divmod(keys, len(texts))
    first = np.flatnonzero(np.diff(word, prepend=-1))
    size = np.diff(np.append(first, len(word)))
    begins = (np.arange(len(word)) - np.repeat(first, size)) % BLOCK == 0
    blocks = np.flatnonzero(begins)
    gaps = np.where(begins, place, np.diff(place, prepend=0)).astype(np.uint16)
    of_word = np.searchsorted(blocks, first)
    yield pa.RecordBatch.from_arrays(
        [column(np.full(len(first), shard), pa.int64()), words.take(pa.array(word[first])), column(size, pa.int64()),
         column(np.add.reduceat(counts, first), pa.int64()), _binary(gaps, first), _binary(counts.astype(np.uint32), first),
         _binary(np.maximum.reduceat(counts, blocks).astype(np.uint32), of_word),
         _binary(np.minimum.reduceat(lengths[place], blocks).astype(np.uint32), of_word),
         pa.nulls(len(first), pa.list_(texts.column(0).type))], names=names)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all texts, to be written and searched: rows (shard, word, ...), a few thousand texts to a shard.

    Words are digits, letters a-z (A-Z are lower-cased) and characters beyond ASCII. No row moves: each task indexes
    the texts that it reads. Null and empty texts have no words. Repeated rows, and rows without an id, are indexed each.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, texts in enumerate(slices(batches, 1)):
            yield from _index_shard(texts, first + number)

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text")).mapInArrow(
        scan, "shard long, word binary, texts long, total long, gaps binary, counts binary, most binary, least binary, "
              f"ids array<{kind}>"))


class _Postings:
    """The list of one word in one shard, and the scores that it gives."""

    def __init__(self, row: dict, relative: np.ndarray, relate):
        self.gaps, self.counts = np.frombuffer(row["gaps"], np.uint16), np.frombuffer(row["counts"], np.uint32)
        self.weight, self.relative = row["weight"], relative
        self.starts = self.gaps[::BLOCK]
        self.bounds = self._score(np.frombuffer(row["most"], np.uint32), relate(np.frombuffer(row["least"], np.uint32)))
        self.bound = int(self.bounds.max())
        self.whole = None

    def _score(self, counts: np.ndarray, relative: np.ndarray) -> np.ndarray:
        counts = counts.astype(np.int64)
        return self.weight * (UNIT * counts // (1000 * counts + 10 * SATURATION * relative))

    def decode(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the texts in some blocks, in order."""
        at = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
        inside = at < len(self.gaps)
        gaps = np.where(inside, self.gaps[np.where(inside, at, 0)], 0).astype(np.int64)
        places = np.cumsum(gaps.reshape(-1, BLOCK), axis=1).ravel()[inside]
        return places, self._score(self.counts[at[inside]], self.relative[places])

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            self.whole = self.decode(np.arange(len(self.starts)))
        return self.whole


def _best(lists: list[_Postings], texts: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``top`` best of a shard's texts, equal scores in order of place."""
    lists = sorted(lists, key=lambda x: -x.bound)
    left = np.append(np.cumsum([x.bound for x in lists][::-1])[::-1], 0)
    scores, bar, essential = np.zeros(texts, np.int64), 0, 0
    while essential < len(lists) and left[essential] >= bar:
        places, gains = lists[essential].all()
        scores[places] += gains
        essential += 1
        if texts > top:
            bar = np.partition(scores, -top)[-top]
    found = np.flatnonzero(scores)
    for number in range(essential, len(lists)):
        postings = lists[number]
        block = np.searchsorted(postings.starts, found, "right") - 1
        reach = np.where(block < 0, 0, postings.bounds[block])
        hopeful = scores[found] + reach + left[number + 1] >= bar
        found, block = found[hopeful], block[hopeful]
        places, gains = postings.decode(np.unique(block[block >= 0]))
        if len(places):
            at = np.minimum(np.searchsorted(places, found), len(places) - 1)
            scores[found] += np.where(places[at] == found, gains[at], 0)
    order = found[np.lexsort((found, -scores[found]))][:top]
    return order, scores[order]


def search(index: DataFrame, queries: DataFrame, top: int = 50, id_col: str = "doc_id", query_col: str = "item_id",
           text_col: str = "text", queries_at_once: int = 256) -> DataFrame:
    """The ``top`` best texts for each query: query id, rank (from 1), text id, score.

    Each of a query's words counts once. Texts that share a query id are one query. Texts without any of the words are
    not ranked; equal scores are ranked by id. ``index`` comes from ``build_index``; it is read twice.
    """
    whole = index.filter(F.length("word") == 0).agg(F.sum("texts"), F.sum("total")).first()
    texts, words = whole[0] or 0, max(whole[1] or 0, 1)
    number = queries.select(query_col).distinct().count()
    block = F.pmod(F.xxhash64(query_col), F.lit(-(-number // queries_at_once) or 1)).alias("block")
    asked = queries.select(F.col(query_col).alias("query"), block, F.explode(word_array(F.col(text_col))).alias("word"))
    asked = (asked.groupBy("block", F.col("word").cast("binary").alias("word"))
             .agg(F.collect_set(F.struct("query")).alias("queries")))
    spread = index.join(asked.select("word").distinct(), "word").groupBy("word").agg(F.sum("texts").alias("_df"))
    weight = F.floor(1000 * F.log((2 * F.lit(texts) + 2) / (2 * F.col("_df") + 1))).cast("long")
    none = asked.select("block").distinct().select("block", F.lit(b"").alias("word"), F.lit(None).alias("queries"),
                                                   F.lit(0).cast("long").alias("weight"))
    wanted = stored(asked.join(spread, "word").select("block", "word", "queries", weight.alias("weight"))
                    .filter("weight > 0").unionByName(none), "search-words")

    def relate(lengths: np.ndarray) -> np.ndarray:
        return 50 + 50 * lengths.astype(np.int64) * texts // words

    def find(group: pa.Table) -> pa.Table:
        rows = group.select(["word", "gaps", "counts", "most", "least", "weight", "queries"]).to_pylist()
        head = next(i for i, row in enumerate(rows) if not row["word"])
        ids = group.column("ids")[head].values
        relative = relate(np.frombuffer(rows[head]["counts"], np.uint32))
        lists = defaultdict(list)
        for i, row in enumerate(rows):
            if i != head:
                postings = _Postings(row, relative, relate)
                for query in row["queries"]:
                    lists[query["query"]].append(postings)
        places, scores, names = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        for query, own in lists.items():
            place, score = _best(own, len(ids), top)
            places.append(place)
            scores.append(score)
            names += [query] * len(place)
        return pa.table({"query": pa.array(names, query_kind), "id": ids.take(pa.array(np.concatenate(places))),
                         "score": np.concatenate(scores)})

    query_kind = queries.select(query_col).limit(0).toArrow().schema.field(0).type
    kinds = queries.schema[query_col].dataType.simpleString(), index.schema["ids"].dataType.elementType.simpleString()
    best = (index.join(wanted, "word").groupBy("shard", "block")
            .applyInArrow(find, f"query {kinds[0]}, id {kinds[1]}, score long"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= top).select(
        F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")
