"""Image intake: listing image files and running a text recogniser over them.

A recogniser is any Python callable taking the file's bytes and returning ``(text, confidence)``. It runs
inside ``mapInPandas`` on Arrow batches, one recogniser instance per task, so the number of concurrent
recognitions is the number of partitions. Every image is wrapped in its own ``try``: a failure gives empty
text, confidence 0 and an error message, never a failed job. Recognition is costly, so callers store the
result once (``recognize_once``) and every later branch reads the stored table.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from sheetwise.session import materialize

# Recognisers are shipped to Python workers by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File extensions of images, compared ignoring case.
IMAGE_EXTENSIONS = ["jpg", "jpeg", "png", "gif", "bmp", "tiff", "webp"]

Recognizer = Callable[[bytes], tuple[str, float]]

RECOGNIZED_SCHEMA = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("ocr_confidence", T.DoubleType()),
    T.StructField("error", T.StringType()),
])


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_dir(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def extension(path: Column) -> Column:
    """Lower-cased text after the last dot of the base name ('' without a dot)."""
    return F.lower(F.regexp_extract(base_name(path), r"\.([^./]*)$", 1))


def is_image_path(path: Column) -> Column:
    """An image file: an image extension in any case, and a base name not starting with '.' or '_'."""
    name = base_name(path)
    return (extension(path).isin(IMAGE_EXTENSIONS) & ~name.startswith(".") & ~name.startswith("_"))


def scan_images(files: DataFrame, folder: str) -> DataFrame:
    """Image files directly inside ``folder`` (not in sub-folders), ordered by path.

    ``files`` has ``path``, ``modification_time`` and ``length`` columns, such as a ``binaryFile`` scan or an
    inventory table. Empty files are kept; an empty folder gives no rows.
    """
    folder = folder.rstrip("/")
    return (files.filter((parent_dir(F.col("path")) == folder) & extension(F.col("path")).isin(IMAGE_EXTENSIONS))
            .select("path", base_name(F.col("path")).alias("file_name"), "modification_time", "length")
            .orderBy("path"))


def read_image_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Scan a folder with Spark's ``binaryFile`` source: ``path``, ``modification_time``, ``length``,
    ``content``. The extension filter is pushed into the listing with a case-folded glob."""
    glob = "*.{" + ",".join("".join(f"[{c.lower()}{c.upper()}]" for c in ext) for ext in IMAGE_EXTENSIONS) + "}"
    df = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
          .option("recursiveFileLookup", str(recursive).lower()).load(folder))
    return df.withColumnRenamed("modificationTime", "modification_time")


def decode_text_recognizer(content: bytes) -> tuple[str, float]:
    """A recogniser for files that already carry their transcription as UTF-8 text.

    Confidence is 1.0 when the text has a non-whitespace character, else 0.0. Bytes that are not UTF-8
    raise, which the caller records as the image's error.
    """
    text = content.decode("utf-8")
    return text, (1.0 if text.strip() else 0.0)


def text_recognizer_factory() -> Recognizer:
    """Factory of ``decode_text_recognizer``; factories let a recogniser load models once per task."""
    return decode_text_recognizer


def _recognize_partitions(recognizer_factory: Callable[[], Recognizer]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        recognizer = recognizer_factory()
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                name = path.rsplit("/", 1)[-1]
                try:
                    if content is None or len(content) == 0:
                        raise ValueError("empty file")
                    text, conf = recognizer(bytes(content))
                    rows.append((path, name, text, float(conf), None))
                except Exception as exc:  # one bad image must never fail the job
                    rows.append((path, name, "", 0.0, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=[f.name for f in RECOGNIZED_SCHEMA.fields])
    return run


def recognize_text(images: DataFrame, recognizer_factory: Callable[[], Recognizer] = text_recognizer_factory,
                   partitions: int | None = None) -> DataFrame:
    """Text, confidence and error for every image file of ``images`` (``path``, ``content``).

    Non-image files are skipped. ``partitions`` caps the number of concurrent recognisers. The result is
    lazy: store it with ``recognize_once`` so no image is recognised twice.
    """
    files = images.filter(is_image_path(F.col("path"))).select("path", "content")
    if partitions:
        files = files.repartition(partitions)
    return files.mapInPandas(_recognize_partitions(recognizer_factory), RECOGNIZED_SCHEMA)


def recognize_once(images: DataFrame, recognizer_factory: Callable[[], Recognizer] = text_recognizer_factory,
                   partitions: int | None = None) -> DataFrame:
    """``recognize_text`` computed once and written to the shared checkpoint folder for reuse."""
    return materialize(recognize_text(images, recognizer_factory, partitions))


def as_documents(recognized: DataFrame) -> DataFrame:
    """Recognised files in the document shape the parsing branches read (``image_id`` is the full path)."""
    return recognized.select(F.col("source_path").alias("image_id"), "source_file", "text", "ocr_confidence", "error")


def scan_images_sql(folder: str) -> str:
    """Reference SQL (DuckDB dialect) of ``scan_images`` over a table named sheet_images."""
    exts = ", ".join(f"'{e}'" for e in IMAGE_EXTENSIONS)
    return f"""
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, modification_time, length
FROM sheet_images
WHERE regexp_extract(path, '^(.*)/[^/]*$', 1) = '{folder.rstrip('/')}'
  AND lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\\.([^./]*)$', 1)) IN ({exts})
ORDER BY path
"""
