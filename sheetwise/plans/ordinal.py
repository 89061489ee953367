"""Numbering rows in a global order without gathering a group into one task.

``row_number()`` over a window whose groups are few (or absent) sends each whole group to a single task. Here
the frame is range-sorted across all partitions instead; each partition counts its rows per group, a tiny
prefix sum over those counts gives each partition's starting offset, and the row's position inside its
partition completes the ordinal. The sorted frame is checkpointed to the shared checkpoint folder so the
row ids used by both halves of the computation are stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sheetwise.session import checkpoint_dir


def with_ordinal(df: DataFrame, order: list[Column], groups: list[str] | None = None,
                 name: str = "ordinal") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows within ``groups`` by ``order`` (a total order)."""
    groups = groups or []
    spark = df.sparkSession
    checkpoint_dir(spark)
    keyed = (df.sort(*[F.col(g) for g in groups], *order)
             .withColumn("_row_id", F.monotonically_increasing_id())
             .withColumn("_part", F.spark_partition_id())
             .checkpoint(eager=True))
    counts = keyed.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first"))
    w = Window.partitionBy(*groups).orderBy("_part") if groups else Window.orderBy("_part")
    offsets = counts.withColumn("_before", F.coalesce(
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = keyed.join(F.broadcast(offsets.select("_part", *groups, "_before", "_first")), ["_part", *groups])
    return (out.withColumn(name, (F.col("_before") + F.col("_row_id") - F.col("_first") + 1).cast("int"))
            .drop("_row_id", "_part", "_before", "_first"))
