"""Secrets in texts, found through a trigram index.

A trigram query is derived from each rule's pattern: alternatives of trigrams that every match must contain. The
index lists, per block of documents, which documents hold each such trigram; intersecting and joining these lists
gives the candidates of a rule, and only those are searched with its pattern. Rules whose pattern requires no trigram
(a run of hexadecimal digits) search every text. Everything runs as built-in functions.
"""

from __future__ import annotations

import re._parser as patterns
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelhouse.llm.spans import Rule, masked, with_spans
from keelhouse.llm.texts import saved, small_side

LONG_VALUE = lambda value: F.length(value) >= 12

BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, LONG_VALUE),
    Rule("access", r"AKIA[A-Z0-9]+", 0, lambda value: F.length(value) >= 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Published shapes of provider tokens and key files.
PROVIDER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("git_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abp]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + PROVIDER_RULES
# A set of alternatives beyond this size no longer narrows a search.
MOST_ALTERNATIVES = 32


def required_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings; every match contains one string of each set."""
    needed: list[set[str]] = []

    def close(current: set[str]) -> set[str]:
        if min(map(len, current)) >= 3:
            needed.append(current)
        return {""}

    def exact(node) -> set[str] | None:
        """The few strings that a node can match, or None."""
        op, arg = str(node[0]), node[1]
        if op == "LITERAL":
            return {chr(arg).lower()}
        if op == "IN" and all(str(kind) == "LITERAL" for kind, _ in arg):
            return {chr(c).lower() for _, c in arg}
        if op == "SUBPATTERN":
            return joined(arg[-1])
        if op == "BRANCH":
            branches = [joined(b) for b in arg[1]]
            return None if None in branches else set().union(*branches)
        if op == "MAX_REPEAT" and arg[1] == 1:
            inner = joined(arg[2])
            return inner if inner is None or arg[0] else inner | {""}
        return None

    def joined(nodes) -> set[str] | None:
        strings = {""}
        for found in map(exact, nodes):
            if found is None or len(found) * len(strings) > MOST_ALTERNATIVES:
                return None
            strings = {a + b for a in strings for b in found}
        return strings

    current = {""}
    for node in patterns.parse(pattern):
        found = exact(node)
        if found is None or len(found) * len(current) > MOST_ALTERNATIVES or "" in found and min(map(len, current)) >= 3:
            current = close(current)
        else:
            current = {a + b for a in current for b in found}
    close(current)
    return needed


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """For each set of required strings, the trigrams of each alternative: all of the trigrams of one must occur."""
    return [[sorted({s[i : i + 3] for i in range(len(s) - 2)}) for s in sorted(strings)] for strings in required_strings(pattern)]


def trigram_postings(docs: DataFrame, trigrams: Sequence[str], id_col: str, text_col: str, block_rows: int) -> DataFrame:
    """Per block of documents the ids that hold each trigram, in either case, as a map."""
    blocks = max(1, -(-docs.count() // block_rows))
    lower = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.lower(text_col).alias("lower"))
    held = F.array_compact(F.array(*(F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams)))
    rows = lower.select("id", F.explode(held).alias("trigram"))
    lists = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "trigram").agg(F.collect_set("id").alias("ids"))
    return lists.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "ids"))).alias("postings"))


def candidates(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per document id the kinds of the rules whose trigram query it meets."""
    ids_of = lambda trigram: F.coalesce(F.element_at("postings", trigram), F.filter(F.element_at(F.map_values("postings"), 1), lambda _: F.lit(False)))

    def ids(rule: Rule) -> Column:
        sets = [reduce(F.array_union, [reduce(F.array_intersect, map(ids_of, trigrams)) for trigrams in alternatives]) for alternatives in trigram_query(rule.pattern)]
        return F.transform(reduce(F.array_intersect, sets), lambda i: F.struct(i.alias("id"), F.lit(rule.kind).alias("kind")))

    return postings.select(F.explode(F.concat(*map(ids, rules))).alias("hit")).groupBy("hit.id").agg(F.collect_set("hit.kind").alias("kinds"))


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text", block_rows: int = 8192) -> DataFrame:
    """Per row of ``docs``: its id, its text, the ``spans`` of secrets in it, and the whole row as a struct ``row``.

    A null or empty text has no spans. Rows with equal ids are searched each; a row with a null id is searched with
    every rule. ``block_rows`` bounds the length of a posting list and never changes a result.
    """
    indexed = [r for r in rules if trigram_query(r.pattern)]
    trigrams = sorted({t for r in indexed for alternatives in trigram_query(r.pattern) for one in alternatives for t in one})
    # Few documents are candidates. They are stored first, so that their short list is sent to the texts, not the texts moved.
    found = small_side(saved(candidates(trigram_postings(docs, trigrams, id_col, text_col, block_rows), indexed), "secret-candidates"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.struct(*docs.columns).alias("row")).join(found, "id", "left")
    meets = {r.kind: F.col("id").isNull() | F.array_contains("kinds", r.kind) for r in indexed}
    return with_spans(texts, rules, "text", meets).select(F.col("id").alias(id_col), F.col("text").alias(text_col), "spans", "row")


def without_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length_col: str | None = "n_chars") -> DataFrame:
    """``docs`` with each secret replaced by its kind in angle brackets; ``length_col``, if present, follows the text.

    Rows without a secret stay exactly as they are, a null text included.
    """
    found = scan_secrets(docs, id_col=id_col, text_col=text_col).withColumn("clean", masked(F.col(text_col), F.col("spans")))
    changed = F.size("spans") > 0
    new = {text_col: F.col("clean"), length_col: F.length("clean").cast(docs.schema[length_col].dataType) if length_col in docs.columns else None}
    return found.select(*(
        (F.when(changed, new[c]).otherwise(F.col("row")[c]) if new.get(c) is not None else F.col("row")[c]).alias(c) for c in docs.columns
    ))
