"""Curating lexicons: spelling variants, normalised submissions and merging proposed names."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sheetwise.functions import text as tx
from sheetwise.plans.ordinal import with_ordinal
from sheetwise.plans.sizing import broadcast_if_small


def name_variants(values: DataFrame) -> DataFrame:
    """Short forms used on sheets for each known person: full, first and last, initial and last, first and
    initial. One-word names have only the full form; duplicates are kept."""
    words = F.split(tx.strip_whitespace(F.col("value")), r"(?U)\s+")
    first, last = F.get(words, 0), F.element_at(words, -1)
    variants = F.when(F.size(words) >= 2, F.array(
        F.col("value"),
        F.concat_ws(" ", first, last),
        F.concat(F.substring(first, 1, 1), F.lit(". "), last),
        F.concat(first, F.lit(" "), F.substring(last, 1, 1), F.lit(".")),
    )).otherwise(F.array(F.col("value")))
    return (values.filter(F.col("kind") == "person").select("value", "priority").distinct()
            .select("value", F.posexplode(variants).alias("pos", "variant"))
            .select("value", (F.col("pos") + 1).cast("int").alias("variant_no"), "variant"))


def normalize_names(submissions: DataFrame) -> DataFrame:
    """Proposed names in single-spaced title case."""
    return submissions.select("submission_id", tx.title_case(F.col("name")).alias("name_norm"))


def extend_lexicon(values: DataFrame, submissions: DataFrame, min_length: int = 2) -> DataFrame:
    """Append proposed names that are new to their kind after the kind's existing entries.

    Names are trimmed; shorter than ``min_length`` characters they are dropped. A name already known for its
    kind (exact comparison) is dropped, and a repeated proposal keeps its first submission (earliest
    ``submitted_at``, then lowest ``submission_id``). Survivors are numbered in that order after the kind's
    highest priority. Running the merge again on its own output with the same submissions adds nothing.
    """
    existing = values.select("kind", "value", F.col("priority").cast("int").alias("priority")).distinct()
    proposed = (submissions
                .select("kind", tx.strip_whitespace(F.col("name")).alias("value"), "submitted_at", "submission_id")
                .filter(F.length("value") >= min_length)
                .groupBy("kind", "value")
                .agg(F.min(F.struct("submitted_at", "submission_id")).alias("first")))
    fresh = proposed.join(existing.select("kind", "value"), ["kind", "value"], "left_anti")
    numbered = with_ordinal(fresh, [F.col("first.submitted_at"), F.col("first.submission_id")], ["kind"], "n")
    tops = existing.groupBy("kind").agg(F.max("priority").alias("top"))
    added = (numbered.join(broadcast_if_small(tops), "kind", "left")
             .select("kind", "value", (F.coalesce(F.col("top"), F.lit(0)) + F.col("n")).cast("int").alias("priority")))
    return existing.unionByName(added)


# Reference SQL (DuckDB dialect) of name_variants over a table named lexicon_values.
NAME_VARIANTS_SQL = """
WITH p AS (SELECT DISTINCT value, regexp_split_to_array(trim(value), '\\s+') AS w
           FROM lexicon_values WHERE kind = 'person'),
v AS (SELECT value, 1 AS variant_no, value AS variant FROM p
      UNION ALL SELECT value, 2, w[1] || ' ' || w[-1] FROM p WHERE len(w) >= 2
      UNION ALL SELECT value, 3, substr(w[1], 1, 1) || '. ' || w[-1] FROM p WHERE len(w) >= 2
      UNION ALL SELECT value, 4, w[1] || ' ' || substr(w[-1], 1, 1) || '.' FROM p WHERE len(w) >= 2)
SELECT value, variant_no, variant FROM v
"""

# Unicode whitespace (the White_Space property) spelled out for engines whose \s is ASCII-only.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Reference SQL (DuckDB dialect) of normalize_names over a table named name_submissions.
NORMALIZE_NAMES_SQL = f"""
SELECT submission_id,
       array_to_string(list_transform(
           string_split(lower(regexp_replace(regexp_replace(name, '{_WS}+', ' ', 'g'), '^ | $', '', 'g')), ' '),
           lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS name_norm
FROM name_submissions
"""

# Reference SQL (DuckDB dialect) of extend_lexicon over tables named lexicon_values and name_submissions.
EXTEND_LEXICON_SQL = f"""
WITH existing AS (SELECT DISTINCT kind, value, CAST(priority AS INTEGER) AS priority FROM lexicon_values),
proposed AS (
  SELECT kind, regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g') AS value, submitted_at, submission_id
  FROM name_submissions),
firsts AS (
  SELECT kind, value, min((submitted_at, submission_id)) AS first
  FROM proposed WHERE length(value) >= 2 GROUP BY kind, value),
fresh AS (
  SELECT f.* FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.kind = f.kind AND e.value = f.value)),
tops AS (SELECT kind, max(priority) AS top FROM existing GROUP BY kind)
SELECT kind, value, priority FROM existing
UNION ALL
SELECT f.kind, f.value,
       CAST(coalesce(t.top, 0) + row_number() OVER (PARTITION BY f.kind ORDER BY f.first) AS INTEGER)
FROM fresh f LEFT JOIN tops t ON f.kind = t.kind
"""
