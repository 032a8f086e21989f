"""Spans of pattern matches in texts, found with built-in functions only.

Positions count code points; ends are exclusive. Matches of one rule run from left to right and do not overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,value:string>"


@dataclass(frozen=True)
class Rule:
    """A kind of span: its pattern, the group that ``keep`` judges, and ``keep``, which drops matches that fail."""

    kind: str
    pattern: str
    group: int = 0
    keep: Callable[[Column], Column] | None = None


def matches(text: Column, rule: Rule, rank: int, when: Column | None = None) -> tuple[Column, Callable[[Column], Column]]:
    """The matches of a rule as an array of (whole match, judged group), and a function that turns them into spans."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    found = F.arrays_zip(whole.alias("match"), F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value")) if rule.group else F.transform(whole, lambda m: F.struct(m.alias("match"), m.alias("value")))
    found = F.when(when, found) if when is not None else found

    def spans(found: Column) -> Column:
        # The text between matches gives their positions.
        parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("found"))
        begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

        def step(done: Column, part: Column) -> Column:
            start = done["at"] + F.length(part["before"])
            end = start + F.length(part["found"]["match"])
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"), part["found"]["value"].alias("value"))
            more = F.concat(done["spans"], F.array(span))
            # A text may hold very many matches that fail; they leave the array as it is.
            kept = F.when(rule.keep(part["found"]["value"]), more).otherwise(done["spans"]) if rule.keep else more
            return F.struct(end.alias("at"), kept.alias("spans"))

        kept = F.aggregate(F.filter(parts, lambda x: x["found"].isNotNull()), begin, step)["spans"]
        return F.when(F.size(found) > 0, kept).otherwise(F.array().cast(f"array<{SPAN}>"))

    return found, spans


def with_spans(texts, rules: Sequence[Rule], text_col: str, when: dict[str, Column] | None = None):
    """Adds a ``spans`` array, in order of start and then of the rules, to a DataFrame.

    ``when`` may name rules that only apply where a condition holds.
    """
    to_spans = {}
    text = F.col(text_col)
    columns = {}
    for rank, rule in enumerate(rules):
        columns[f"found_{rule.kind}"], to_spans[rule.kind] = matches(text, rule, rank, (when or {}).get(rule.kind))
    texts = texts.withColumns(columns)
    every = F.concat(*(f(F.col(f"found_{kind}")) for kind, f in to_spans.items()))
    return texts.withColumn("spans", F.array_sort(every)).drop(*columns)


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_text(spans: Column, kinds: Sequence[str] | None = None) -> Column:
    """The spans, of some kinds or all, as kind:start:end joined by commas."""
    spans = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else spans
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mark: Callable[[Column], Column] = lambda kind: F.concat(F.lit("<"), F.upper(kind), F.lit(">"))) -> Column:
    """The text with each span replaced by a mark, its kind in angle brackets; a span inside an earlier one goes with it."""
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        new = F.struct(span["end"].alias("at"), F.concat(done["out"], before, mark(span["kind"])).alias("out"))
        return F.when(span["start"] < done["at"], F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out"))).otherwise(new)

    rest = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text)
