"""Incremental intake: recognise image files as they arrive, once each, across restarts.

The stream is a Structured Streaming file source (``binaryFile`` over an intake folder, or any file-backed
table with ``path`` and ``content`` columns). Files are taken in modification-time order and the source's
checkpoint records which files were handed out, so a restarted job continues where it stopped. Each
micro-batch is recognised with the same rules as the batch job and written to its own
``batch_id=<n>`` folder with overwrite, so a batch replayed after a crash replaces its earlier output
instead of duplicating it. Readers take the newest row per ``source_path``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from sheetwise.session import path_exists
from sheetwise.sources import images


# The fixed schema of Spark's binaryFile source; a streaming source must be given it.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def image_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the image files arriving in ``folder`` (``path``, ``modification_time``, ``content``)."""
    glob = "*.{" + ",".join("".join(f"[{c.lower()}{c.upper()}]" for c in ext) for ext in images.IMAGE_EXTENSIONS) + "}"
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).withColumnRenamed("modificationTime", "modification_time")


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of table ``name``: ``<folder>/<name>.parquet``, one file or a folder of part files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def start_intake(stream: DataFrame, out_path: str, checkpoint: str,
                 recognizer_factory: Callable[[], images.Recognizer] = images.text_recognizer_factory,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start recognising ``stream`` into ``out_path``; returns the running query.

    ``available_now`` processes everything present and stops (a restartable batch); otherwise the query
    runs on a ``processing_time`` trigger.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        recognized = images.recognize_text(batch.select("path", "content"), recognizer_factory)
        recognized.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def intake_table(spark: SparkSession, out_path: str) -> DataFrame:
    """The recognised documents written by the intake: the newest row per ``source_path``."""
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], images.RECOGNIZED_SCHEMA)  # no batch has come in yet
    rows = spark.read.parquet(out_path)
    cols = ["source_file", "text", "ocr_confidence", "error"]
    newest = F.max_by(F.struct(*cols), F.col("batch_id")).alias("r")
    return rows.groupBy("source_path").agg(newest).select("source_path", *[F.col("r." + c).alias(c) for c in cols])


def collect_calls(stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Add the recogniser calls that have arrived in ``stream`` to those in ``out_path``, and return them all.

    A call is one attempt on an image. Deliveries of a call count once, however late they come, so the state holds the two
    numbers of every call. The sink commits each batch as a whole: a run after a failure neither loses nor repeats calls.
    """
    calls = stream.select("image_id", "attempt", "recognized_at", "error").dropDuplicates(["image_id", "attempt"])
    (calls.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .format("parquet").start(out_path).awaitTermination())
    return stream.sparkSession.read.schema(calls.schema).parquet(out_path)


def run_intake(spark: SparkSession, stream: DataFrame, out_path: str, checkpoint: str,
               recognizer_factory: Callable[[], images.Recognizer] = images.text_recognizer_factory) -> DataFrame:
    """Process every file available now (continuing from ``checkpoint``) and return the intake table."""
    start_intake(stream, out_path, checkpoint, recognizer_factory).awaitTermination()
    return intake_table(spark, out_path)
