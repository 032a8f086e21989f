"""The trie of shared beginnings of conversations, to see what a prefix cache or shared prompts would save.

Identical conversations are first collapsed into one weighted sequence with the list of those that end there, so their
turns are handled once. A sequence that is a proper prefix of another is dropped by an anti-join; the rest are the leaves.
A node is then the sum over the sequences that pass through it. A beginning is known by the exclusive or of the hashes of
its turns with their places (128 bits), which adds up in parts, so even a very long conversation is shared out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keelhouse.llm.texts import saved

NODE = ["depth", "a", "b"]
# Turns of a conversation that are ordered together, and neighbouring ids that are listed together.
TURNS = 1000
IDS = 256


def running(rows: DataFrame, by: str, part: Column, order: list[Column], sums: dict[str, str], xors: tuple[str, ...] = ()) -> DataFrame:
    """Running sums (result: column) and exclusive ors (in place) along each ``by``.

    Rows are ordered within a part only; what lies before a part is added from one row per part. ``part`` must not
    fall along the order.
    """
    rows = rows.withColumn("_part", part)
    totals = {**{name: F.sum(of) for name, of in sums.items()}, **{name: F.bit_xor(name) for name in xors}}
    inside = W.partitionBy(by, "_part").orderBy(*order).rowsBetween(W.unboundedPreceding, W.currentRow)
    earlier = W.partitionBy(by).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    parts = rows.groupBy(by, "_part").agg(*(total.alias(name) for name, total in totals.items()))
    before = parts.select(by, "_part", *(F.coalesce((F.bit_xor(n) if n in xors else F.sum(n)).over(earlier), F.lit(0)).alias(f"_{n}") for n in totals))
    both = rows.withColumns({name: total.over(inside) for name, total in totals.items()}).join(before, [by, "_part"])
    summed = {n: F.col(n).bitwiseXOR(F.col(f"_{n}")) if n in xors else F.col(n) + F.col(f"_{n}") for n in totals}
    return both.withColumns(summed).drop("_part", *(f"_{n}" for n in totals))


def numbered_turns(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``id, depth, role, text`` per turn: depth counts from 1 in the order of ``order_col`` (integers, null first).

    Turns with the same order value follow each other by role and text; a repeated row is a turn of its own. A null role
    or text is empty. Turns without a conversation are left out.
    """
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(order_col).cast("long").alias("place"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.lit(1).alias("one"))
    part = F.coalesce(F.floor(F.col("place") / TURNS), F.lit(-(2**62)))
    order = [F.col("place").asc_nulls_first(), F.col("role"), F.col("text")]
    return running(rows, "id", part, order, {"depth": "one"}).select("id", "depth", "role", "text")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node: each distinct beginning of the conversations in ``turns`` (as ``numbered_turns`` gives them).

    ``ids`` (column ``id``, integers) may name further conversations, which have no turns. Columns: ``conv_id``, the
    smallest conversation through the node; ``depth``, 0 for the root; ``parent_conv_id``, that of its parent; ``n_convs``;
    ``n_children``; ``n_leaves`` below or at the node; ``saved_tokens``, the code points of last texts that conversations
    after the first need not repeat, summed over all nodes below and the node; ``ends_sha256`` of the ids that end here,
    ascending with commas. No conversations give no nodes.
    """
    place = [F.col("depth"), F.col("role"), F.col("text")]
    hashed = turns.select("id", "depth", F.xxhash64(*place).alias("a"), F.xxhash64(*reversed(place)).alias("b"), F.char_length("text").cast("long").alias("length"))
    own = hashed.withColumns({"own_a": F.col("a"), "own_b": F.col("b")})
    steps = running(own, "id", F.floor(F.col("depth") / TURNS), [F.col("depth")], {}, ("a", "b"))
    parent = [F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"parent_{c}") for c in "ab"]
    steps = saved(steps.select("id", *NODE, *parent, "length"), "conversation-steps")

    whole = whole_conversations(steps, ids)
    sequences = saved(whole.groupBy(*NODE).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")), "conversation-sequences")
    prefixes = saved(sequence_prefixes(steps, sequences), "conversation-prefixes")
    leaves = sequences.join(prefixes.where("depth < turns").select(*NODE).distinct(), NODE, "left_anti").select("id", F.lit(1).alias("leaf"))

    nodes = saved(prefixes.groupBy(*NODE).agg(
        F.min("id").alias("conv_id"), F.sum("weight").alias("n_convs"),
        *(F.max(c).alias(c) for c in ("parent_a", "parent_b", "length"))), "conversation-nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    out = (nodes.join(parents, ["depth", "parent_a", "parent_b"], "left").join(children, NODE, "left")
           .join(sums_below(prefixes, nodes, leaves), NODE).join(end_digests(whole), NODE, "left"))
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def whole_conversations(steps: DataFrame, ids: DataFrame | None) -> DataFrame:
    """The node at which each conversation ends; the root for those without turns."""
    last = steps.groupBy("id").agg(F.max(F.struct(*NODE)).alias("end")).select("id", "end.*")
    if ids is None:
        return last
    without = ids.where(F.col("id").isNotNull()).select("id").distinct().join(last, "id", "left_anti")
    return last.unionByName(without.select("id", *(F.lit(0).cast(t).alias(c) for c, t in last.dtypes if c != "id")))


def sequence_prefixes(steps: DataFrame, sequences: DataFrame) -> DataFrame:
    """The nodes along each sequence from the root on, read from its first conversation."""
    of = sequences.select("id", "weight", F.col("depth").alias("turns"))
    roots = of.select(
        "id", "weight", "turns", *(F.lit(0).cast(t).alias(c) for c, t in steps.select(*NODE).dtypes),
        *(F.lit(None).cast("long").alias(c) for c in ("parent_a", "parent_b")), F.lit(0).cast("long").alias("length"))
    return steps.join(of, "id").select(*roots.columns).unionByName(roots)


def sums_below(prefixes: DataFrame, nodes: DataFrame, leaves: DataFrame) -> DataFrame:
    """Leaves and savings at and below each node.

    A node's saving is charged to one sequence, that of its smallest conversation. Summed from the end along every
    sequence and then over the sequences through a node, each saving below it counts once.
    """
    charged = nodes.select(F.col("conv_id").alias("id"), "depth", ((F.col("n_convs") - 1) * F.col("length")).alias("saving"))
    rows = prefixes.select("id", *NODE).join(charged, ["id", "depth"], "left").join(leaves, "id", "left").fillna(0, ["saving", "leaf"])
    summed = running(rows, "id", -F.floor(F.col("depth") / TURNS), [F.col("depth").desc()], {"saved_tokens": "saving"})
    return summed.groupBy(*NODE).agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))


def end_lists(whole: DataFrame) -> DataFrame:
    """The conversations that end at each node, ascending, in parts of neighbouring ids."""
    return whole.groupBy(*NODE, F.floor(F.col("id") / IDS).alias("part")).agg(F.sort_array(F.collect_list("id")).alias("ids"))


def end_digests(whole: DataFrame) -> DataFrame:
    """SHA-256 of each end list with commas; the parts of a list pass through the digest one after the other."""
    lists = end_lists(whole).select(*NODE, "part", F.concat_ws(",", F.col("ids").cast("array<string>")).alias("text"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *here, text in zip(*(batch[c] for c in (*NODE, "text"))):
                if here == node:
                    digest.update(b"," + text.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = here, hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])

    schema = ", ".join(f"{c} {t}" for c, t in whole.select(*NODE).dtypes) + ", ends_sha256 string"
    return lists.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInPandas(digests, schema)
