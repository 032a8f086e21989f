"""Reply order of messages from what they quote.

A message's quoted lines start with one mark per level. Runs of lines of one level are passages. Each passage, its
paragraphs and its lines are hashed and joined to the same parts of what earlier messages of the conversation say
themselves, so partial quotes and answers between quoted lines are linked too. Following these links gives each message
its place in the reply order. Everything runs as built-in functions, and a conversation is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelhouse.llm.texts import saved

MARKS = r"^(?:\x20?>)+"


def quote_lines(text: Column) -> Column:
    """The lines of a text as structs of quote level and content."""
    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 0)
        return F.struct(F.length(F.replace(marks, F.lit(" "), F.lit(""))).alias("level"), F.substring(line, F.length(marks) + 1, F.length(line)).alias("content"))

    return F.transform(F.split(text, "\n"), parsed)


def passage(lines: Column, level: int) -> Column:
    """The content of the lines of one level."""
    return F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["content"]), "\n")


def run_starts(lines: Column) -> Column:
    """Positions at which the quote level changes."""
    return F.filter(F.transform(lines, lambda x, i: F.when((i == 0) | (x["level"] != F.get(lines, i - 1)["level"]), i)), lambda i: i.isNotNull())


def parts(lines: Column, starts: Column) -> Column:
    """Level, key and length of every run of lines, of its paragraphs and lines, and of all lines of level 0 and 1.

    The key is a hash of the words in lower case, so that wrapping and spacing do not matter. Parts without words are left out.
    """
    def units(start: Column, k: Column) -> Column:
        run = F.slice(lines, start + 1, F.coalesce(F.get(starts, k + 1), F.size(lines)) - start)
        text = F.array_join(F.transform(run, lambda x: x["content"]), "\n")
        every = F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.transform(run, lambda x: x["content"]))
        return F.transform(every, lambda t: F.struct(F.get(lines, start)["level"].alias("level"), t.alias("text")))

    whole = F.array(*(F.struct(F.lit(n).alias("level"), passage(lines, n).alias("text")) for n in (0, 1)))
    plain = F.transform(F.concat(whole, F.flatten(F.transform(starts, units))), lambda u: F.struct(u["level"].alias("level"), F.trim(F.regexp_replace(F.lower(u["text"]), r"\s+", " ")).alias("words")))
    worded = F.filter(F.array_distinct(plain), lambda u: F.length(u["words"]) > 0)
    return F.transform(worded, lambda u: F.struct(u["level"].alias("level"), F.xxhash64(u["words"]).alias("key"), F.length(u["words"]).alias("size")))


def latest_writers(found: DataFrame) -> DataFrame:
    """Per quoted part the latest earlier message that wrote it.

    Messages are ordered within short stretches of a conversation, then the stretches, so that a part that occurs in
    very many messages is neither paired with each of them nor ordered in one task.
    """
    numbered = isinstance(found.schema["place"].dataType, (T.NumericType, T.TimestampType))
    found = found.withColumn("stretch", F.coalesce(F.floor(F.col("place").cast("double") / 64), F.lit(0)) if numbered else F.lit(0))
    group = ["conversation", "key"]
    # One row per message and part: its own row is left out by looking one row back.
    rows = found.groupBy(*group, "stretch", "place").agg(F.max(F.when(F.col("level") == 0, F.col("place"))).alias("wrote"), F.min(F.when(F.col("level") > 0, F.col("level"))).alias("level"), F.max("size").alias("size"))
    before = Window.partitionBy(*group, "stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    near = rows.withColumn("near", F.last("wrote", ignorenulls=True).over(before))
    earlier = Window.partitionBy(*group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    far = rows.groupBy(*group, "stretch").agg(F.max("wrote").alias("last")).withColumn("far", F.last("last", ignorenulls=True).over(earlier)).filter("far IS NOT NULL")
    quoted = near.filter("level IS NOT NULL").join(far.drop("last"), [*group, "stretch"], "left")
    return quoted.select("conversation", "place", "level", "size", F.coalesce("near", "far").alias("parent")).filter("parent IS NOT NULL")


def link_quotes(messages: DataFrame, conversation_col: str = "conv_id", order_col: str = "turn", text_col: str = "text") -> DataFrame:
    """Each row of ``messages`` with its text free of quotes, and parent, root and depth in the reply order.

    parent is the order value of the message answered: the earlier message of the conversation from which the longest
    part was quoted at the first level, the latest one if several wrote it. Deeper levels count where no message quoted
    at a lower one is known. Messages that quote nothing known start a thread of their own (parent null,
    depth 0). Sorting by conversation, root, depth and order gives the reply order. A null text stays null; repeated
    rows get the same place.
    """
    others = [c for c in messages.columns if c not in (conversation_col, order_col, text_col)]
    parsed = messages.select(
        F.col(conversation_col).alias("conversation"), F.col(order_col).alias("place"), F.struct(F.lit(True), *others).alias("rest"), quote_lines(F.col(text_col)).alias("lines"),
    )
    own = parsed.select("conversation", "place", "rest", passage(F.col("lines"), 0).alias("own"))
    cut = parsed.select("conversation", "place", "lines", run_starts(F.col("lines")).alias("starts"))
    found = cut.select("conversation", "place", F.inline(parts(F.col("lines"), F.col("starts"))))
    best = F.max(F.struct(-F.col("level"), "size", "parent"))["parent"]
    links = latest_writers(found).groupBy("conversation", "place").agg(best.alias("parent"))
    placed = reply_places(saved(links, "quote-links"))
    out = own.join(placed, ["conversation", "place"], "left")
    return out.select(
        F.col("conversation").alias(conversation_col), F.col("place").alias(order_col), "parent", F.coalesce("root", "place").alias("root"),
        F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), *(F.col("rest")[c].alias(c) for c in others), F.trim(F.col("own")).alias(text_col),
    )


def reply_places(links: DataFrame) -> DataFrame:
    """Per reply its parent, thread root and depth. Each round doubles the distance covered, so long threads take few."""
    reached = links.withColumn("root", F.col("parent")).withColumn("depth", F.lit(1).cast("long"))
    while True:
        further = reached.select("conversation", F.col("place").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        joined = reached.join(further, ["conversation", "root"], "left")
        reached = saved(joined.select(
            "conversation", "place", "parent", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved"),
        ), "reply-places")
        if reached.filter("moved").isEmpty():
            return reached.drop("moved")
        reached = reached.drop("moved")
