"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by pattern. Words in the same texts can reveal them too: the corpus tells how strongly.
A word's disclosure of an entity is the pointwise information between the two, in bits, and the share of the word's
texts that hold that entity. Words that reach both thresholds are treated as personal data wherever
they occur. Everything runs as built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelhouse.llm.spans import SPAN, Rule, masked, with_spans
from keelhouse.llm.texts import BROADCAST_ROWS, saved, small_side


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double."""
    reverse = F.split(F.reverse(digits(value)), "")
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(
        F.transform(reverse, lambda c, i: F.when(i % 2 == 1, doubled(F.coalesce(c.try_cast("int"), F.lit(0)))).otherwise(F.coalesce(c.try_cast("int"), F.lit(0)))),
        F.lit(0), lambda a, b: a + b,
    )
    return total % 10 == 0


def small_parts(value: Column) -> Column:
    """Whether each part between dots is at most 255, leading zeros aside."""
    return F.forall(F.split(value, r"\."), lambda p: F.coalesce(F.regexp_replace(p, "^0+(?=.)", "").try_cast("int"), F.lit(256)) <= 255)


# Possessive repetitions match the same text as greedy ones here, without using the stack or trying shorter runs. A match
# can only start where a run of its first characters starts or the last match ended, so long runs are read once.
BASE_RULES = (
    Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0, small_parts),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", 0, lambda v: F.length(digits(v)).between(14, 19) & passes_luhn(v)),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0, lambda v: F.length(digits(v)).between(10, 15)),
)
# Combining marks belong to the words of many scripts.
TERM = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class Disclosure:
    """When a word gives an entity away, and in how many texts both must occur."""

    bits: float = 4.0
    share: float = 0.5
    contexts: int = 3


def revealing_terms(found: DataFrame, limits: Disclosure) -> DataFrame:
    """Words (lower case) that disclose an entity, with their bits.

    ``found`` has text and spans. Equal texts count once, so copies are no evidence, and words inside an entity are no
    words of the text. Pairs are counted only for entities that occur in enough texts to be disclosed.
    """
    words = F.array_remove(F.array_distinct(F.split(F.lower(masked(F.col("text"), F.col("spans"), lambda kind: F.lit(" "))), TERM)), "")
    found = found.withColumn("copy", F.xxhash64("text"))
    repeated = small_side(saved(found.groupBy("copy").agg(F.count("*").alias("n")).filter("n > 1"), "repeated-texts"))
    # Each of n copies counts as 1/n, so sums round to the number of distinct texts and no text or word is moved.
    found = found.join(repeated, "copy", "left").select("spans", words.alias("words"), (1 / F.coalesce("n", F.lit(1))).alias("part"))
    texts = F.round(F.sum("part")).cast("long")
    entities = F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["kind"], s["value"])))
    holders = found.filter(F.size("spans") > 0).select("words", "part", F.explode(entities).alias("entity"))
    seen = small_side(saved(holders.groupBy("entity").agg(texts.alias("seen")).filter(F.col("seen") >= limits.contexts), "repeated-entities"))
    near = holders.join(seen.select("entity"), "entity", "left_semi").select("entity", "part", F.explode("words").alias("term"))
    together = saved(near.groupBy("term", "entity").agg(texts.alias("together")).filter(F.col("together") >= limits.contexts), "terms-with-entities")
    wanted = saved(together.select("term").distinct(), "terms-to-count")
    terms = found.select("part", F.explode("words").alias("term"))
    if wanted.count() <= BROADCAST_ROWS:
        terms = terms.join(F.broadcast(wanted), "term", "left_semi")
    documents = terms.groupBy("term").agg(texts.alias("documents"))
    all_texts = found.agg(texts.alias("texts"))
    share = F.col("together") / F.col("documents")
    scored = together.join(documents, "term").join(seen, "entity").join(F.broadcast(all_texts))
    scored = scored.withColumn("share", share).withColumn("bits", F.log2(share * F.col("texts") / F.col("seen")))
    return scored.filter((F.col("share") >= limits.share) & (F.col("bits") >= limits.bits)).groupBy("term").agg(F.max("bits").alias("bits"))


def find_private_data(docs: DataFrame, limits: Disclosure = Disclosure(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, its text, and ``spans`` of personal data and of words that disclose it (kind term).

    A null or empty text has no spans. Repeated rows and rows without an id are searched like any other.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # A cheap test first: most texts hold no such character, and a long pattern need not start there.
    when = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    found = with_spans(texts, BASE_RULES, "text", when)
    terms = small_side(saved(revealing_terms(found, limits), "revealing-terms"))
    return with_terms(found, terms).select(F.col("id").alias(id_col), F.col("text").alias(text_col), "spans")


def with_terms(found: DataFrame, terms: DataFrame) -> DataFrame:
    """Adds the spans of the given terms to the texts that hold one. Terms return to texts by a hash of the text."""
    found = found.withColumn("copy", F.xxhash64("text"))
    words = found.select("copy", F.explode(F.array_distinct(F.split(F.lower("text"), TERM))).alias("term"))
    held = words.join(terms, "term").groupBy("copy").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{M}\p{N}])"))
    joined = found.join(small_side(saved(held, "texts-with-terms")), "copy", "left")
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    parts = F.arrays_zip(F.split("text", pattern, -1).alias("before"), matches.alias("match"))
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(len(BASE_RULES)).alias("rank"), end.alias("end"), F.lit("term").alias("kind"), part["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    more = F.aggregate(F.filter(parts, lambda x: x["match"].isNotNull()), begin, step)["spans"]
    return joined.withColumn("spans", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", more)))).drop("terms", "copy")


def sanitised(found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts with personal data generalised to its kind and revealing words to <TERM>."""
    return found.select(id_col, masked(F.col(text_col), F.col("spans")).alias(text_col))
