"""Writing exports as tables that belong together, and reading them back.

A report is several Parquet datasets that are replaced together. Each run writes a new version in a folder of its own
and then adds the version to the report's list, which is what readers go by: they see either all old datasets or all new
ones, also when a run breaks off, and nothing is deleted while somebody may be reading it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from sheetwise.operators import archive, exports, lexicon_jobs, recognitions
from sheetwise.session import materialize, path_exists

VERSIONS = "version string, written_at timestamp"


def write_together(out_dir: str, parts: dict[str, DataFrame], by: dict[str, list[str]] | None = None,
                   csv: bool = False) -> None:
    """Write ``parts`` as the newest version of the report in ``out_dir``; ``by`` names partition columns of a part."""
    version = uuid.uuid4().hex
    for name, rows in parts.items():
        keys = (by or {}).get(name, [])
        rows = rows.hint("rebalance", *keys) if keys else rows
        out = rows.write.partitionBy(*keys)
        out = out.format("csv").options(**exports.CSV_OPTIONS) if csv else out.format("parquet")
        out.save(f"{out_dir}/{version}/{name}")
    spark = next(iter(parts.values())).sparkSession
    spark.createDataFrame([(version, dt.datetime.now())], VERSIONS).write.mode("append").parquet(f"{out_dir}/versions")


def newest_version(spark: SparkSession, out_dir: str) -> str:
    """The folder of the report's newest version."""
    versions = spark.read.schema(VERSIONS).parquet(f"{out_dir}/versions")
    return f"{out_dir}/{versions.agg(F.max_by('version', 'written_at')).first()[0]}"


def read_part(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A dataset of the report's newest version."""
    return spark.read.schema(schema).parquet(f"{newest_version(spark, out_dir)}/{name}")


def _written(out_dir: str, parts: dict[str, DataFrame], by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    write_together(out_dir, parts, by)
    return {name: read_part(rows.sparkSession, out_dir, name, rows.schema) for name, rows in parts.items()}


def _stacked(parts: dict[str, DataFrame]) -> DataFrame:
    """The rows of all parts with their name in ``dataset``; columns that a part lacks are null."""
    named = [rows.select(F.lit(name).alias("dataset"), "*") for name, rows in parts.items()]
    out = named[0]
    for rows in named[1:]:
        out = out.unionByName(rows, allowMissingColumns=True)
    return out


def store_recognitions(attempts: DataFrame, out_dir: str) -> DataFrame:
    """Bring the stored table of current recognitions up to date with new attempts, and return it.

    An attempt replaces a stored row only if it is at least as late. The same attempts again change nothing.
    """
    merged = recognitions.latest_recognitions(attempts)
    if path_exists(attempts.sparkSession, f"{out_dir}/versions"):
        stored = read_part(attempts.sparkSession, out_dir, "recognitions", merged.schema)
        merged = recognitions.upsert_recognitions(stored, attempts)
    return _written(out_dir, {"recognitions": merged})["recognitions"]


def store_lexicon(values: DataFrame, submissions: DataFrame, out_dir: str) -> DataFrame:
    """Write the lexicon with the proposed names that it lacks, and return it."""
    return _written(out_dir, {"lexicon_values": lexicon_jobs.extend_lexicon(values, submissions)})["lexicon_values"]


def store_validated(entries: DataFrame, out_dir: str) -> DataFrame:
    """Write valid entries and rejected ones, these with their violations, as two tables; returns the verdict on each."""
    checked = materialize(exports.with_violations(entries))
    parts = _written(out_dir, {"valid": checked.filter("valid").drop("valid", "violations"),
                               "rejected": checked.filter("not valid").drop("valid")})
    verdict = parts["valid"].withColumn("violations", F.array().cast("array<string>")).unionByName(parts["rejected"])
    return verdict.select("export_name", "source_file", "entry_no", (F.size("violations") == 0).alias("valid"), "violations")


def store_archive(visits: DataFrame, out_dir: str) -> DataFrame:
    """Write the archive with one copy of each sheet, which is returned, and the removed visits with their ``kept_image``."""
    marked = materialize(archive.mark_repeated_sheets(visits))
    parts = {"visits": marked.filter("kept_image IS NULL").drop("kept_image"), "removed": marked.filter("kept_image IS NOT NULL")}
    return _written(out_dir, parts)["visits"]


def merge_exports(archived: DataFrame, files: DataFrame, out_dir: str) -> DataFrame:
    """Bring the archive up to date with all visits exports, write it and return it.

    The newest export that has visits of an image replaces all other visits of it. Exported visits without an image are
    written beside the archive (``without_image``).
    """
    columns = exports.FLAT_VISIT_COLUMNS
    exported = materialize(exports.read_visits_json(files, "modification_time", "file_id")
                           .withColumn("place", F.struct("modification_time", "path", "file_id")))
    newest = exported.dropna(subset=["source_image"]).groupBy("source_image").agg(F.max("place").alias("newest"))
    fresh = exported.join(newest, "source_image").filter(F.col("place") == F.col("newest")).select("path", *columns)
    old = archived.join(newest, "source_image", "left_anti").select(F.lit(None).cast("string").alias("path"), *columns)
    lost = exported.filter("source_image IS NULL").select("path", *columns)
    return _written(out_dir, {"visits": fresh.unionByName(old), "without_image": lost})["visits"]


def store_durations(visits: DataFrame, out_dir: str) -> DataFrame:
    """Write all visits with their minutes, and return the totals per driver and day."""
    return archive.visit_durations(_written(out_dir, {"visits": archive.timed_visits(visits)})["visits"])


def convert_all_exports(files: DataFrame, out_dir: str) -> DataFrame:
    """Write all results exports as one table of flat entries, which is returned, with the rejected files beside it.

    From that table each export also gets a CSV folder named by its stem, and another for its summary (``csv`` in
    ``out_dir``). Rows are rebalanced by export, so a large one is written by several tasks.
    """
    entries = _written(out_dir, {"entries": exports.convert_result_exports(files), "rejects": exports.export_rejects(files)})["entries"]
    write_together(f"{out_dir}/csv", {"entries": entries, "summary": exports.entry_summary_of(entries)},
                   {"entries": ["export_name"], "summary": ["export_name"]}, csv=True)
    return entries


def write_entry_report(files: DataFrame, out_dir: str) -> DataFrame:
    """Write all results exports as flat entries with the eight-metric summary beside them; returns both as read back."""
    parts = _written(out_dir, {"entries": exports.convert_result_exports(files), "summary": exports.entry_summary(files)})
    return _stacked(parts).select("dataset", "export_name", "metric", "value", *exports.FLAT_ENTRY_COLUMNS, "labor_name")


def write_visit_report(files: DataFrame, out_dir: str) -> DataFrame:
    """Write the newest visits export as visit detail with its report beside it; returns both as read back."""
    newest = exports.latest_export(files).filter(F.col("kind") == "visits").select("path")
    visits = exports.read_visits_json(files.join(newest, "path", "left_semi")).select(*exports.FLAT_VISIT_COLUMNS)
    parts = _written(out_dir, {"visits": visits, "summary": exports.build_visit_report(files)})
    return _stacked(parts).select("dataset", "section", "rank", "metric", "value", *exports.FLAT_VISIT_COLUMNS)


def choose_exports(files: DataFrame, name: str | None = None, latest: bool = False, pattern: str | None = None) -> DataFrame:
    """The export files with a base name, the newest results export, or all whose names hold ``pattern``."""
    if (name is not None) + latest + (pattern is not None) != 1:
        raise ValueError("choose exports by exactly one of name, latest and pattern")
    file_name = exports.base_name(F.col("path"))
    if latest:
        newest = exports.latest_export(files).filter(F.col("kind") == "results").select("path")
        return files.join(newest, "path", "left_semi")
    if name is not None:
        return files.filter(file_name == name)
    return files.filter(file_name.endswith(".json") & (F.instr(file_name, F.lit(pattern)) > 0))


def convert_exports(files: DataFrame, out_dir: str) -> DataFrame:
    """Write each results export as a table of its own, named by the export's path, with the rejects beside them.

    Returns what is read back: a row for each entry, and one with a ``reason`` for each file that could not be taken.
    """
    entries = exports.flat_entries(files, with_path=True)
    rejects = exports.export_rejects(files).select("path", exports.export_name(F.col("path")).alias("export_name"), "reason")
    parts = _written(out_dir, {"entries": entries, "rejects": rejects}, {"entries": ["path"]})
    return parts["entries"].unionByName(parts["rejects"], allowMissingColumns=True).select(
        "path", "export_name", "reason", *exports.FLAT_ENTRY_COLUMNS, "labor_name")


def write_entries_csv(entries: DataFrame, path: str) -> DataFrame:
    """Write flat entries as CSV files with the usual columns first, and return them as read back.

    Null and empty text are both an empty cell and come back as null; all other values come back unchanged.
    """
    first = [*exports.FLAT_ENTRY_COLUMNS]
    rows = entries.select(*first, *[c for c in reversed(entries.columns) if c not in first])
    # A carriage return alone would not be quoted, and a quoted cell may span lines.
    rows.write.options(**exports.CSV_OPTIONS).csv(path)
    return entries.sparkSession.read.options(**exports.CSV_OPTIONS, multiLine="true").schema(rows.schema).csv(path)
