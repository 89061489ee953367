"""Secrets in stored texts, found through a ledger of scanned contents.

Every version of a file is addressed by the SHA-256 of its content. The ledger remembers which rules have seen which
content and what they found, so a run reads only the pairs of content and rule version that are new, however many
paths or versions hold the same text, and joins the findings back to every path.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from sheetwise.llm.common import stored
from sheetwise.session import path_exists


class Rule(NamedTuple):
    """``value`` is the group whose length must reach ``least``; raise ``version`` whenever the rule changes."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1
    version: int = 1


#: Sorted as findings at the same place are listed. A run of a repeated class is matched whole, so a least length
#: within the pattern and one checked afterwards give the same spans.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES

FINDING = "struct<start:int,rank:int,end:int,kind:string,rule:string>"


def blob_id(text: Column) -> Column:
    """The address of a content; null is the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _rule_id(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def _spans(text: Column, matches: Column, rule: Rule, rank: int) -> Column:
    """Places of ``matches`` in ``text``, in code points: the pieces between them give the distances."""
    state = f"struct<at:int,found:array<{FINDING}>>"

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["match"])
        one = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                               F.lit(rule.kind).alias("kind"), F.lit(_rule_id(rule)).alias("rule")))
        holds = F.char_length(F.regexp_extract(part["match"], rule.pattern, rule.value)) >= rule.least
        return F.struct(end.alias("at"), F.when(holds, F.concat(acc["found"], one)).otherwise(acc["found"])
                        .alias("found")).cast(state)

    gaps = F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches))
    parts = F.zip_with(gaps, matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{FINDING}>").alias("found")).cast(state)
    return F.when(F.size(matches) > 0, F.aggregate(parts, start, step, lambda acc: acc["found"]))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                text_col: str = "text") -> DataFrame:
    """New ledger rows: blob_id, rules (the rule versions that ran), findings (start, rank, end, kind, rule).

    Each content is read once, whatever number of rows hold it, and only by rules whose version the ``ledger`` (rows
    of earlier calls) does not show for it. Contents that all rules have seen give no row. Null text is empty.
    """
    ids = F.array(*[F.lit(_rule_id(r)) for r in rules])
    texts = versions.select(blob_id(F.col(text_col)).alias("blob_id"),
                            F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    if ledger is None:
        texts = texts.withColumn("_due", ids)
    else:
        seen = ledger.groupBy("blob_id").agg(F.flatten(F.collect_set("rules")).alias("_seen"))
        texts = (texts.join(seen, "blob_id", "left")
                 .withColumn("_due", F.array_except(ids, F.coalesce("_seen", F.array().cast("array<string>"))))
                 .filter(F.size("_due") > 0).drop("_seen"))
    blobs = texts.groupBy("blob_id").agg(F.first("_text").alias("_text"), F.first("_due").alias("_due"))
    matched = blobs.select("*", *[
        F.when(F.array_contains("_due", _rule_id(r)), F.regexp_extract_all("_text", F.lit(r.pattern), F.lit(0)))
        .alias(f"_m{i}") for i, r in enumerate(rules)])
    spans = [F.coalesce(_spans(F.col("_text"), F.col(f"_m{i}"), r, i), F.array().cast(f"array<{FINDING}>"))
             for i, r in enumerate(rules)]
    return matched.select("blob_id", F.col("_due").alias("rules"), F.array_sort(F.concat(*spans)).alias("findings"))


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES,
                     base: tuple[Rule, ...] = BASE_RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join the ledger's findings back to every row of ``versions`` and sum them up.

    Columns: id, n_<kind> for each base rule, base_sha256 (hash of the base spans), spans (all spans). Spans read
    ``kind:start:end`` in code points, end exclusive, ordered by start, then by rule, and comma-joined.
    """
    current = [_rule_id(r) for r in rules]
    per_blob = ledger.groupBy("blob_id").agg(F.array_sort(F.array_distinct(F.filter(
        F.flatten(F.collect_list("findings")), lambda f: f["rule"].isin(current)))).alias("_all"))

    def of(kinds: list[str]) -> Column:
        return F.filter("_all", lambda f: f["kind"].isin(kinds))

    def text(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(
            ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")

    summed = per_blob.select(
        "blob_id", *[F.size(of([r.kind])).cast("long").alias(f"n_{r.kind}") for r in base],
        F.sha2(text(of([r.kind for r in base])), 256).alias("base_sha256"), text("_all").alias("spans"))
    paths = versions.select(F.col(id_col), blob_id(F.col(text_col)).alias("blob_id"))
    return paths.join(stored(summed, "secret-findings"), "blob_id").drop("blob_id")


def scan_secrets(versions: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Scan a table that no ledger covers yet; one row per input row, as ``findings_by_path`` describes."""
    return findings_by_path(versions, scan_unseen(versions, None, rules, text_col), rules, BASE_RULES, id_col, text_col)


def scan_with_ledger(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Scan what the ledger stored at ``ledger_path`` has not seen, add it there, and sum up the findings of every row.

    The first call starts the ledger. A later one, over the same or more rows, reads only new contents, or all of them for
    rules that are new; earlier findings come from the ledger. One row per input row, as ``findings_by_path`` describes.
    """
    spark = versions.sparkSession
    ledger = spark.read.parquet(ledger_path) if path_exists(spark, ledger_path) else None
    scan_unseen(versions, ledger, rules, text_col).write.mode("append").parquet(ledger_path)
    return findings_by_path(versions, spark.read.parquet(ledger_path), rules, BASE_RULES, id_col, text_col)
