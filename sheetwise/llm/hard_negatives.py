"""Hard negatives for training embeddings: rows of another label that score close to an anchor's positives.

Anchors are clustered by direction. For a whole cluster, the angle between a row and the cluster's middle, less the
cluster's widest angle, bounds the row's inner product with every member. A list of rows is sorted by that bound once,
and each member walks it until its last place is taken by a score that no later row can reach.

The rows are dealt into shards and the clusters into blocks, both of bounded size. Each block walks the list of each
shard in a step of its own, and the best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from sheetwise.llm.common import stored

#: Numbers in a shard's vectors, and anchors in a block.
SHARD_NUMBERS = 1 << 18
BLOCK_ANCHORS = 512
CLUSTERS = 16
#: Anchors from which the clusters are found.
SAMPLE = 4096


def _vectors(rows: pa.StructArray) -> np.ndarray:
    return rows.field("vector").flatten().to_numpy().reshape(len(rows), -1)


def _bounds(rows: np.ndarray, members: np.ndarray) -> np.ndarray:
    """For each row, the most that its inner product with any member can be, over the member's length."""
    lengths = np.linalg.norm(members, axis=1)
    units = members / np.maximum(lengths, 1e-300)[:, None]
    middle = units.sum(0)
    middle /= max(np.linalg.norm(middle), 1e-300)
    # A member without direction scores 0 with every row, which no bound below may exclude.
    widest = np.arccos(np.clip(units @ middle, -1, 1)).max() if lengths.all() else np.pi
    size = np.linalg.norm(rows, axis=1)
    angles = np.arccos(np.clip(rows @ middle / np.maximum(size, 1e-300), -1, 1))
    return size * np.cos(np.maximum(angles - widest, 0)) + 1e-6 * (size + 1)


def _walk(rows: pa.StructArray, anchors: pa.StructArray, most: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeker, row and score of the ``most`` best rows within its limits, for each of the anchors' seekers in a row."""
    def column(of: pa.StructArray, name: str) -> np.ndarray:
        return of.field(name).to_numpy(zero_copy_only=False)

    seekers = anchors.field("seekers").flatten()
    member = np.repeat(np.arange(len(anchors)), pc.list_value_length(anchors.field("seekers")).to_numpy())
    members, vectors = _vectors(anchors), _vectors(rows)
    bounds = _bounds(vectors, members)
    listed = np.argsort(-bounds, kind="stable")
    bounds, vectors = np.append(bounds[listed], -np.inf), vectors[listed]
    numbers, labels = column(rows, "number")[listed], column(rows, "label")[listed]
    own, label = column(anchors, "number")[member], column(anchors, "label")[member]
    low, high = column(seekers, "low"), column(seekers, "high")
    length = np.linalg.norm(members, axis=1)[member]
    bar, active, at, step = low.astype(float), np.arange(len(own)), 0, 64
    found = np.zeros((3, 0), np.int64)
    while len(active) and at < len(numbers):
        here = slice(at, at + step)
        walking, place = np.unique(member[active], return_inverse=True)
        scores = (members[walking] @ vectors[here].T)[place]
        good = (scores >= bar[active, None]) & (scores <= high[active, None]) & (numbers[here] != own[active, None])
        good &= (labels[here] == label[active, None]) == same
        seeker, row = np.nonzero(good)
        found = np.concatenate([found, [active[seeker], row + at, scores[seeker, row].astype(np.int64)]], axis=1)
        found = found[:, np.lexsort((numbers[found[1]], -found[2], found[0]))]
        begin = np.searchsorted(found[0], found[0])
        found = found[:, np.arange(found.shape[1]) - begin < most]
        seeker, count = np.unique(found[0], return_counts=True)
        full = count == most
        bar[seeker[full]] = found[2, np.cumsum(count)[full] - 1]
        at, step = at + step, min(2 * step, 4096)
        # Equal scores may still win by their number, so a walk ends only below the bar.
        active = active[length[active] * bounds[min(at, len(numbers))] >= bar[active]]
    return found[0], listed[found[1]], found[2]


def _best_rows(shards: DataFrame, number: int, seekers: DataFrame, most: int, same: bool) -> DataFrame:
    """about, number, id, score and rank of each seeker's best rows in ``number`` shards. ``about`` tells seekers apart.

    An anchor's vector travels once for all its seekers. Both sides are shuffled at every size: the planner doesn't see how
    large packed vectors are in memory, nor that the blocks are repeated for each shard, and would broadcast them.
    """
    kinds = seekers.schema["about"].dataType.simpleString(), shards.schema["rows"].dataType.elementType["id"].dataType.simpleString()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                rows, own = batch.column(0)[at].values, batch.column(1)[at].values
                seeker, row, scores = _walk(rows, own, most, same)
                rows, about = rows.take(pa.array(row)), own.field("seekers").flatten().field("about")
                yield pa.RecordBatch.from_arrays([about.take(pa.array(seeker)), rows.field("number"),
                                                  rows.field("id"), pa.array(scores)], names=["about", "number", "id", "score"])

    blocks = (seekers.groupBy("block", "number")
              .agg(F.first("label").alias("label"), F.first("vector").alias("vector"),
                   F.collect_list(F.struct("about", "low", "high")).alias("seekers"))
              .groupBy("block").agg(F.collect_list(F.struct("number", "label", "vector", "seekers")).alias("anchors"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(number - 1)))))
    # A set number of partitions: adaptive execution would join small ones, but walking them takes long.
    dealt = shards.repartition(int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard")
    best = (dealt.hint("merge").join(blocks, "shard").select("rows", "anchors")
            .mapInArrow(walk, f"about {kinds[0]}, number long, id {kinds[1]}, score long"))
    rank = F.row_number().over(Window.partitionBy("about").orderBy(F.desc("score"), "number"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= most)


def usable_rows(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """number (in the order of the ids), id, label, vector (whole numbers, all of one length)."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"),
                       F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")).cast("double")).alias("vector"))
    longest = F.lit(rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), longest - F.size("vector")))
    return stored(rows.withColumn("vector", filled).distinct().sort("id", "label", "vector")
                  .withColumn("number", F.monotonically_increasing_id()), "vectors")


def _middles(units: np.ndarray, clusters: int) -> np.ndarray:
    """Directions that the vectors gather around, by k-means."""
    different = np.unique(units, axis=0)
    middles = different[::-(-len(different) // clusters)]
    for _ in range(8):
        nearest = (units @ middles.T).argmax(1)
        sums = np.zeros_like(middles)
        np.add.at(sums, nearest, units)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        middles = np.where(length > 0, sums / np.maximum(length, 1e-300), middles)
    return middles


def _blocks(anchors: DataFrame, clusters: int) -> DataFrame:
    """Number each anchor's block: a part of a cluster of anchors that point the same way.

    The clusters come from ``SAMPLE`` anchors; every anchor then goes to the nearest. They bear on the speed only.
    """
    def units(vectors: pa.Array) -> np.ndarray:
        values = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-300)

    sample = anchors.select("vector").orderBy(F.xxhash64("number")).limit(SAMPLE).toArrow()
    if not len(sample):
        return anchors.withColumn("block", F.struct(F.lit(0).alias("cluster"), F.lit(0).alias("part")))
    middles = _middles(units(sample.column(0).combine_chunks()), clusters)
    nearest = F.arrow_udf(lambda vectors: pa.array((units(vectors) @ middles.T).argmax(1)), "long")
    placed = stored(anchors.withColumn("cluster", nearest("vector")), "anchors")
    parts = placed.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ANCHORS).alias("_parts"))
    return placed.join(parts, "cluster").withColumn(
        "block", F.struct("cluster", F.pmod(F.xxhash64("number"), "_parts").alias("part"))).drop("cluster", "_parts")


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
         most_percent: int = 90, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
         scale: int = 256, clusters: int = CLUSTERS) -> DataFrame:
    """Hard negatives of the rows for which ``is_anchor`` (a condition on the column ``id``) holds.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. An anchor's positives
    are the best other rows of its label. For each positive, the best rows of other labels follow whose score is between
    ``least_percent`` and ``most_percent`` of a hundred of the positive's. Scores are inner products of the components
    times ``scale``, rounded down; equal ones go by the smaller id. They are exact up to 2**53.

    Rows without id or label, and vectors that are null or hold a null or infinite component, take no part. Rows that are
    equal in id, label and vector count once; others that share an id stay apart. A short vector is filled up with zeros.
    """
    rows = usable_rows(vectors, id_col, vector_col, label_col, scale)
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    number = max(1, -(-count * max(width or 0, 1) // SHARD_NUMBERS))
    shards = stored(rows.groupBy(F.pmod(F.xxhash64("number"), F.lit(number)).cast("int").alias("shard"))
                    .agg(F.collect_list(F.struct("number", "id", "label", "vector")).alias("rows")), "vector-shards")
    anchors = _blocks(rows.filter(is_anchor), clusters)
    limits = [F.lit(-2.0 ** 62).alias("low"), F.lit(2.0 ** 62).alias("high")]
    about = F.struct("number", "id").alias("about")
    near = _best_rows(shards, number, anchors.select(about, "number", "label", "vector", "block", *limits), positives, True)
    pairs = near.select(F.col("about.number").alias("number"), F.struct(
        F.col("about.id").alias("anchor_id"), F.col("about.number").alias("anchor"), F.col("number").alias("positive"),
        F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).alias("about"))
    score = F.col("about.positive_score")
    seekers = stored(pairs.join(anchors, "number").select(
        "about", "number", "label", "vector", "block", F.ceil(least_percent * score / 100).cast("double").alias("low"),
        F.floor(most_percent * score / 100).cast("double").alias("high")).filter("low <= high"), "anchor-positives")
    return _best_rows(shards, number, seekers, negatives, False).select(
        "about.anchor_id", "about.positive_id", "rank", F.col("id").alias("negative_id"), "about.positive_score",
        F.col("score").alias("negative_score"))
