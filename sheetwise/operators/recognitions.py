"""Jobs over recognition attempts: merging retries, capturing failures, word-level confidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sheetwise.sources import images

RECOGNITION_COLUMNS = ["image_id", "source_file", "text", "ocr_confidence", "error", "recognized_at"]


def latest_recognitions(attempts: DataFrame) -> DataFrame:
    """One current row per image: the attempt with the latest ``recognized_at``, ties to the higher attempt.

    Failed attempts are candidates too, so a later failure replaces an earlier success. Identical repeated
    deliveries collapse. A retried image never holds more than a handful of rows, so they are dealt out by image first.
    The number of partitions is set because parsing texts takes long for their size, and adaptive execution, which goes by
    size, would leave it to a few tasks. Re-running the job on its own output, or on input with repeated rows, gives the
    same rows.
    """
    partitions = int(attempts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [c for c in RECOGNITION_COLUMNS if c != "image_id"]
    order = F.struct(F.col("recognized_at"), F.coalesce(F.col("attempt"), F.lit(0)).alias("attempt"))
    if "attempt" not in attempts.columns:
        order = F.struct(F.col("recognized_at"), F.lit(0).alias("attempt"))
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("best")
    return (attempts.repartition(partitions, "image_id").groupBy("image_id").agg(best)
            .select("image_id", *[F.col("best." + c).alias(c) for c in cols]))


def upsert_recognitions(current: DataFrame, new_attempts: DataFrame) -> DataFrame:
    """Merge new attempts into a stored current table: newer attempts replace older rows, nothing else moves."""
    keep = current.select(*RECOGNITION_COLUMNS).withColumn("attempt", F.lit(None).cast("int"))
    incoming = new_attempts.select(*RECOGNITION_COLUMNS, F.col("attempt").cast("int"))
    return latest_recognitions(keep.unionByName(incoming))


def recognition_backlog(image_files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Image files without a recognition (``never_tried``) or whose latest one has an error (``failed``)."""
    tried = attempts.groupBy("image_id").agg(
        F.count_distinct("attempt").alias("attempts"),
        F.max_by("error", F.struct("recognized_at", "attempt")).alias("error"))
    files = image_files.filter(images.is_image_path(F.col("path"))).select("image_id", "path", "depot").distinct()
    return (files.join(tried, "image_id", "left").filter("attempts IS NULL OR error IS NOT NULL")
            .select("image_id", "path", "depot", F.when(F.col("attempts").isNull(), "never_tried").otherwise("failed").alias("status"),
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "error"))


# Reference SQL (DuckDB dialect) of recognition_backlog over tables named sheet_images and ocr_results.
RECOGNITION_BACKLOG_SQL = """
WITH last AS (SELECT DISTINCT ON (image_id) image_id, error FROM ocr_results ORDER BY image_id, recognized_at DESC, attempt DESC),
n AS (SELECT image_id, count(DISTINCT attempt) AS attempts FROM ocr_results GROUP BY ALL)
SELECT DISTINCT i.image_id, path, depot, CASE WHEN n.image_id IS NULL THEN 'never_tried' ELSE 'failed' END AS status,
       coalesce(attempts, 0) AS attempts, error
FROM sheet_images i LEFT JOIN n ON n.image_id = i.image_id LEFT JOIN last ON last.image_id = i.image_id
WHERE regexp_matches(path, '(^|/)[^/._][^/]*\\.(jpg|jpeg|png|gif|bmp|tiff|webp)$', 'i')
  AND (n.image_id IS NULL OR error IS NOT NULL)
"""


def recognition_usage(calls: DataFrame) -> DataFrame:
    """Recogniser calls and retries per UTC day and outcome: ``ok``, or what an error says before its first colon."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("recognized_at") / 86_400_000_000).cast("int"))
    outcome = F.when(F.col("error").isNull(), "ok").otherwise(F.substring_index("error", ":", 1))
    return calls.groupBy(day.alias("day"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("attempt") > 1).alias("retries"))


def recognised_documents(docs: DataFrame) -> DataFrame:
    """Current recognitions that carry text."""
    return docs.filter(F.col("text").isNotNull())


def capture_errors(docs: DataFrame) -> DataFrame:
    """Failed recognitions as document results: no entries, null confidence and an ``OCR Error:`` note."""
    return (docs.filter(F.col("error").isNotNull())
            .select("image_id", "source_file",
                    F.concat(F.lit("OCR Error: "), F.col("error")).alias("processing_notes"),
                    F.lit(None).cast("double").alias("ocr_confidence"),
                    F.lit(0).alias("entries")))


NO_DATA_DRIVER = "No data extracted"
NO_DATA_REASON = "No parseable data found"


def placeholder_entries(results: DataFrame) -> DataFrame:
    """One placeholder entry per document without entries, so failed files stay visible in exports."""
    reason = F.when(F.coalesce(F.col("processing_notes"), F.lit("")) == "", F.lit(NO_DATA_REASON)) \
        .otherwise(F.col("processing_notes"))
    return results.select("image_id", F.lit(NO_DATA_DRIVER).alias("driver_name"),
                          F.lit(None).cast("date").alias("log_date"),
                          F.lit("failed").alias("extraction_status"), reason.alias("error_reason"))


def token_confidence(annotations: DataFrame) -> DataFrame:
    """Mean confidence of an image's word annotations, skipping the first (whole-text) element; 0 if none."""
    words = F.slice(F.col("annotations"), 2, F.greatest(F.size("annotations") - 1, F.lit(0)))
    scored = F.filter(F.transform(words, lambda w: w["confidence"]), lambda c: c.isNotNull())
    total = F.aggregate(scored, F.lit(0.0), lambda acc, c: acc + c)
    n = F.size(scored)
    return annotations.select(
        "image_id", "source_file",
        F.size(words).cast("bigint").alias("tokens"),
        F.when(n > 0, total / n).otherwise(F.lit(0.0)).alias("token_confidence"))


# Reference SQL (DuckDB dialect) of the jobs above over tables named ocr_results and ocr_annotations, used by
# the test suite to check the DataFrame jobs on real tables.
LATEST_RECOGNITIONS_SQL = """
SELECT image_id, source_file, text, ocr_confidence, error, recognized_at
FROM (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY recognized_at DESC, attempt DESC) AS rn
      FROM ocr_results)
WHERE rn = 1
"""

CAPTURE_ERRORS_SQL = f"""
SELECT image_id, source_file, 'OCR Error: ' || error AS processing_notes,
       CAST(NULL AS DOUBLE) AS ocr_confidence, 0 AS entries
FROM ({LATEST_RECOGNITIONS_SQL}) AS latest
WHERE error IS NOT NULL
"""

TOKEN_CONFIDENCE_SQL = """
SELECT image_id, source_file, CAST(greatest(len(annotations) - 1, 0) AS BIGINT) AS tokens,
       coalesce(list_avg(list_filter(list_transform(annotations[2:], lambda a: a.confidence),
                                     lambda c: c IS NOT NULL)), 0.0) AS token_confidence
FROM ocr_annotations
"""
