"""Declared field specs: how to read one typed value out of a document.

A ``FieldSpec`` lists ordered patterns (each with one capturing group), the value type, an accepted range and
whether the field is required. ``compile_spec`` turns a spec into Spark columns: the first match of every
pattern is read, and the first one that casts and lies in range wins. Log-sheet measures (distance, fuel) and
invoice fields are instances; a new document type is a new list of specs, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

from sheetwise.functions import text as tx

# A plain decimal number; a minus sign (or another digit or dot) right before it prevents a match.
NUMBER = r"(?<![-0-9.])([0-9]+(?:\.[0-9]+)?)"


@dataclass(frozen=True)
class FieldRule:
    pattern: str
    unit: str | None = None


@dataclass(frozen=True)
class FieldSpec:
    name: str
    rules: tuple[FieldRule, ...]
    dtype: str = "string"
    low: float | None = None
    high: float | None = None
    required: bool = False
    remove: str | None = None  # regex of characters dropped before the cast, e.g. thousands separators
    lexicon: str | None = None  # kind of the lexicon values that the text stands for (see ``resolve_fields``)
    # Confidence for a found value: ``score_high`` up to ``score_limit``, ``score_low`` above it, 0 if none.
    score_limit: float | None = None
    score_high: float = 0.8
    score_low: float = 0.6
    unit_field: bool = False


def rule_value(text: Column, spec: FieldSpec, rule: FieldRule) -> Column:
    """What one rule reads: struct of ``value`` (its first match, cast) and ``unit``, null if it is missing or out of range."""
    raw = F.regexp_extract(text, rule.pattern, 1)
    if spec.remove:
        raw = F.regexp_replace(raw, spec.remove, "")
    if spec.lexicon:
        raw = tx.collapse_whitespace(raw)

    def checked(value: Column) -> Column:
        ok = value != "" if spec.dtype == "string" else value.isNotNull()
        if spec.low is not None:
            ok = ok & (value >= F.lit(spec.low))
        if spec.high is not None:
            ok = ok & (value <= F.lit(spec.high))
        return F.when(ok, F.struct(value.alias("value"), F.lit(rule.unit).cast("string").alias("unit")))

    return tx.once(raw if spec.dtype == "string" else raw.try_cast(spec.dtype), checked)


def field_match(text: Column, spec: FieldSpec) -> Column:
    """The first in-range value over the spec's rules, in rule order, with the unit of the rule that supplied it."""
    return F.coalesce(*[rule_value(text, spec, r) for r in spec.rules])


def field_value(text: Column, spec: FieldSpec) -> Column:
    return field_match(text, spec)["value"]


def field_confidence(value: Column, spec: FieldSpec) -> Column:
    if spec.score_limit is None:
        return F.when(value.isNotNull(), F.lit(spec.score_high)).otherwise(F.lit(0.0))
    return (F.when(value.isNull(), F.lit(0.0))
            .when(value <= F.lit(spec.score_limit), F.lit(spec.score_high))
            .otherwise(F.lit(spec.score_low)))


def apply_specs(df: DataFrame, text_col: str, specs: list[FieldSpec], prefix: str = "") -> DataFrame:
    """Add one column per spec (plus ``<name>_unit`` where the spec reports units) and drop rows missing a
    required field. Each value is computed once and reused by its unit and confidence columns."""
    text = F.col(text_col)
    out = df
    for spec in specs:
        out = out.withColumn("_match", field_match(text, spec)).withColumn(prefix + spec.name, F.col("_match.value"))
        if spec.unit_field:
            out = out.withColumn(prefix + spec.name + "_unit", F.col("_match.unit"))
        out = out.drop("_match")
    required = [F.col(prefix + s.name).isNotNull() for s in specs if s.required]
    for cond in required:
        out = out.filter(cond)
    return out


def lexicon_names(values: DataFrame, aliases: DataFrame, kind: str) -> DataFrame:
    """What each written name of a kind stands for, ignoring case: _written, _value, _known (whether that is a value).

    A value stands for itself; a known mistake stands for its correction, unless that is empty. The lowest priority wins.
    """
    known = values.filter(F.col("kind") == kind).select("value", "priority")
    fixes = aliases.filter((F.col("kind") == kind) & (F.col("value") != ""))
    fixes = fixes.join(known.select("value").distinct().withColumn("known", F.lit(True)), "value", "left")
    names = known.select(F.lower("value").alias("_written"), F.struct(F.lit(0).alias("by"), "priority", "value").alias("rank"),
                         F.lit(True).alias("known"))
    names = names.unionAll(fixes.select(F.lower("alias"), F.struct(F.lit(1), "priority", "value"),
                                        F.coalesce("known", F.lit(False))))
    best = F.min_by(F.struct("rank.value", "known"), "rank").alias("best")
    return names.groupBy("_written").agg(best).select("_written", F.col("best.value").alias("_value"),
                                                      F.col("best.known").alias("_known"))


def resolve_fields(df: DataFrame, specs: list[FieldSpec], values: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace the fields that name a lexicon by what they stand for there, and add ``<name>_in_lexicon`` for each.

    Texts that the lexicon does not know stay as they are.
    """
    for spec in specs:
        if spec.lexicon:
            names = lexicon_names(values, aliases, spec.lexicon)
            joined = df.join(names, F.lower(F.col(spec.name)) == F.col("_written"), "left")
            df = (joined.withColumn(spec.name, F.coalesce("_value", spec.name))
                  .withColumn(spec.name + "_in_lexicon", F.coalesce("_known", F.lit(False)))
                  .drop("_written", "_value", "_known"))
    return df


# Distance driven: the label and unit shapes written on sheets, in the order they are tried.
DISTANCE = FieldSpec(
    name="distance",
    rules=(
        FieldRule(r"(?iU)" + NUMBER + r"\s*miles?\b", "miles"),
        FieldRule(r"(?iU)\bmiles?(?:\s+driven)?:\s*" + NUMBER, "miles"),
        FieldRule(r"(?iU)\bdistance:\s*" + NUMBER, "miles"),
        FieldRule(r"(?iU)\bkm:\s*" + NUMBER, "km"),
        FieldRule(r"(?iU)" + NUMBER + r"\s*km\b", "km"),
    ),
    dtype="double", low=0.0, high=1000.0, score_limit=500.0, unit_field=True,
)

# Fuel used: gallons unless written in litres.
FUEL = FieldSpec(
    name="fuel",
    rules=(
        FieldRule(r"(?iU)" + NUMBER + r"\s*gal(?:lons?|s)?\b", "gallons"),
        FieldRule(r"(?iU)\bfuel(?:\s+used)?:\s*" + NUMBER, "gallons"),
        FieldRule(r"(?iU)\bgas:\s*" + NUMBER, "gallons"),
        FieldRule(r"(?iU)\blit(?:re|er)s:\s*" + NUMBER, "litres"),
        FieldRule(r"(?iU)" + NUMBER + r"\s*l\b", "litres"),
    ),
    dtype="double", low=0.0, high=100.0, score_limit=50.0, unit_field=True,
)

def _remark_after(label: str) -> FieldRule:
    """10 to 200 letters, digits, spaces, commas, dots and dashes on the line of a label, singular or plural."""
    return FieldRule(rf"(?iu){label}s?+:? *+([\p{{L}}\p{{N}} ,.-]{{10,200}})")


NOTES = FieldSpec(name="notes", rules=tuple(_remark_after(label) for label in ("note", "comment", "remark")))

# Invoices: the number is required; the amount is the first figure after an amount label.
INVOICE_NUMBER = FieldSpec(
    name="invoice_number",
    rules=(FieldRule(r"(?i)Invoice Number:?[ \t]*([A-Za-z0-9-]+)"),),
    required=True,
)
INVOICE_AMOUNT = FieldSpec(
    name="amount",
    rules=(FieldRule(r"(?i)(?:Amount Due|Amount|Total):?[ \t]*\$?[ \t]*(-?[0-9][0-9,]*(?:\.[0-9]+)?)"),),
    dtype="double", low=0.0, remove=",",
)
INVOICE_SPECS = [INVOICE_NUMBER, INVOICE_AMOUNT]
INVOICE_CUSTOMER = FieldSpec(name="customer", rules=(FieldRule(r"(?i)Bill To:?[ \t]*([^\n]*)"),), required=True,
                             lexicon="location")
