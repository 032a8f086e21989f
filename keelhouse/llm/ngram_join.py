"""Exact similarity join of texts by the Jaccard similarity of their word n-gram sets, and the classes it links.

The join is a blocked product of the sparse document by n-gram matrix with itself:

1. Texts with the same n-gram set are one row of the matrix from the start.
2. All sets list their n-grams in one order, those that many texts share last. Two linked sets differ in so few n-grams
   that the first ones of each, as many as its size tells, must meet. Only these columns of a row are multiplied.
3. A column with many rows is dealt into blocks. The product counts the n-grams that two rows share; pairs whose count
   is below the bound their sizes give are discarded.
4. A sketch of each set, a tenth of its size, bounds the overlap of the pairs that are left. Only the sets of pairs that
   may still link are read whole, for their exact overlap.

A group of near copies is compared with a few of its members first, not pair by pair. What remains are pairs of
different classes that share one of the n-grams. Of two near copies of one text, only what each changed in it is compared;
all other pairs are compared by their n-grams, so no link between classes is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelhouse.llm.texts import id_type, map_texts, mixed, saved, small_side, window_hashes, word_hashes

# An n-gram that so many texts share goes to the end of the order. The order decides the cost of the join, never its
# result, so only the most frequent of them are looked up.
COMMON = 5
MOST_COMMON = 500_000
# Of the n-grams that a task meets once, one in so many is counted, for that many: enough to find those that many tasks meet.
ONCE_IN = 32
# N-grams that a task counts at a time, and rows of a column that one block of the product takes.
COUNTED_AT_ONCE = 1_000_000
BLOCK_ROWS = 200
# Rows of a column up to which all of its pairs cost less than a look at the whole sets. It never changes a result.
SHORT_COLUMN = 16
# N-grams taken beyond those that must meet once. Linked sets then meet so many times more, and chance repeats rarely do.
EXTRA_GRAMS = 4
PIVOT_ROUNDS = 1
# Bits of the table that tells which n-grams several sets hold: so many for each of them, up to a fixed size (16 MB).
BITS_PER_COLUMN = 16
MOST_BITS = 1 << 27


@dataclass(frozen=True)
class Similarity:
    """Sets link when 100 * overlap >= percent * union; n-grams have ``words`` words."""

    words: int = 5
    percent: int = 80

    def unseen(self, size):
        """How many n-grams of a set (its size a number or column) are left out of the product."""
        if isinstance(size, int):
            return max(0, (size * self.percent + 99) // 100 - 1 - EXTRA_GRAMS)
        return F.greatest(F.lit(0), F.ceil(size * self.percent / 100) - 1 - EXTRA_GRAMS)

    def fewest_met(self, size: Column) -> Column:
        """How many of its multiplied n-grams a set shares with any set it links with, at least."""
        return F.greatest(F.lit(1), F.least(F.lit(1 + EXTRA_GRAMS), F.floor(size * self.percent * self.percent / 10_000)))

    def sizes_fit(self, a: Column, b: Column) -> Column:
        return 100 * F.least(a, b) >= self.percent * F.greatest(a, b)

    def enough(self, overlap: Column, a: Column, b: Column) -> Column:
        """Whether sets of sizes ``a`` and ``b`` with this overlap link."""
        return 100 * overlap >= self.percent * (a + b - overlap)


def text_grams(text: bytes | None, words: int) -> np.ndarray:
    """The sorted set of a text's n-gram hashes."""
    grams = np.sort(window_hashes(word_hashes(text), words))
    return grams[np.append(True, grams[1:] != grams[:-1])] if len(grams) else grams


def sketch(grams: np.ndarray) -> bytes:
    """One bit for each of 4 to 8 places per n-gram: whether any n-gram of the set falls there."""
    places = 1 << max(6, (4 * len(grams) - 1).bit_length())
    taken = np.zeros(places, bool)
    taken[grams & np.uint64(places - 1)] = True
    return np.packbits(taken, bitorder="little").tobytes()


def most_overlap(a: bytes, b: bytes, size_a: int, size_b: int) -> int:
    """The most n-grams that sets with these sketches and sizes can share: each place that one of them leaves free costs the other one."""
    width = min(len(a), len(b))
    # The places of a longer sketch are those of a shorter one, several times over.
    a, b = (np.bitwise_or.reduce(np.frombuffer(x, np.uint8).reshape(-1, width)) for x in (a, b))
    return min(size_a - int(np.bitwise_count(a & ~b).sum()), size_b - int(np.bitwise_count(b & ~a).sum()))


def common_grams(docs: DataFrame, similarity: Similarity, id_col: str, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that many texts share, sorted, and the magnitude (log2) of each one's count.

    Of what only one text of a task holds, a sample is counted, another one in each task. So little is shuffled, and
    counts hardly depend on how the texts are dealt to tasks.
    """

    def repeated(sets: list[np.ndarray]) -> Iterator[tuple]:
        grams = np.sort(np.concatenate(sets))
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        n = np.diff(np.append(first, len(grams)))
        sampled = mixed(grams[first] ^ grams[len(grams) // 2]) % np.uint64(ONCE_IN) == 0
        counted = (n > 1) | sampled
        yield from zip(grams[first[counted]].view(np.int64).tolist(), np.where(n > 1, n, ONCE_IN)[counted].tolist())

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for _, text in texts:
            held.append(text_grams(text, similarity.words))
            size += len(held[-1])
            if size > COUNTED_AT_ONCE:
                yield from repeated(held)
                held, size = [], 0
        if size:
            yield from repeated(held)

    schema = T.StructType([T.StructField("gram", T.LongType()), T.StructField("n", T.LongType())])
    counts = map_texts(docs, id_col, text_col, schema, rows).groupBy("gram").agg(F.sum("n").alias("n"))
    most = counts.filter((F.col("n") >= COMMON) & (F.col("n") != ONCE_IN)).orderBy(F.desc("n"), "gram").limit(MOST_COMMON).toArrow()
    grams, n = most["gram"].to_numpy().view(np.uint64), most["n"].to_numpy()
    order = np.argsort(grams)
    return grams[order], np.log2(n[order]).astype(np.int8)


def profiles_of(docs: DataFrame, similarity: Similarity, id_col: str, text_col: str) -> DataFrame:
    """Per text: set size, a 128-bit key of the set, the n-grams that the product takes, and the set's sketch."""
    shared = docs.sparkSession.sparkContext.broadcast(common_grams(docs, similarity, id_col, text_col))

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        common, magnitude = shared.value
        for key, text in texts:
            grams = text_grams(text, similarity.words)
            name, size, first = xxhash.xxh3_128_digest(grams.tobytes()), len(grams), grams
            if size and len(common):
                at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
                first = grams[np.argsort(np.where(common[at] == grams, magnitude[at], 0), kind="stable")]
            yield key, size, name, first[: size - similarity.unseen(size)].view(np.int64) if size else first.view(np.int64), sketch(grams)

    schema = T.StructType([
        T.StructField("id", id_type(docs, id_col)), T.StructField("n_grams", T.LongType()), T.StructField("set_key", T.BinaryType()),
        T.StructField("first_grams", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType()),
    ])
    return map_texts(docs, id_col, text_col, schema, rows)


def gram_sets(docs: DataFrame, similarity: Similarity, id_col: str, text_col: str) -> DataFrame:
    """Per text its n-gram hashes."""

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in texts:
            yield key, text_grams(text, similarity.words).view(np.int64)

    schema = T.StructType([T.StructField("id", id_type(docs, id_col)), T.StructField("grams", T.ArrayType(T.LongType()))])
    return map_texts(docs, id_col, text_col, schema, rows)


def single_rows(texts: DataFrame, id_col: str) -> DataFrame:
    """``texts`` without repeated rows. Only rows whose id occurs more than once are compared, and so moved."""
    repeated = saved(texts.groupBy(id_col).agg(F.count("*").alias("n")).filter("n > 1").select(id_col), "repeated-ids")
    if repeated.isEmpty():
        return texts
    repeated = small_side(repeated)
    return texts.join(repeated, id_col, "left_anti").union(texts.join(repeated, id_col, "left_semi").distinct())


def shared_columns(rows: DataFrame, owner: str) -> DataFrame:
    """The columns (gram) in which different owners have entries. They are summed up before they are shuffled."""
    # Each set enters a column once, so while sets own themselves a count tells as much as the owners do.
    several = F.count("*") > 1 if owner == "id" else F.min(owner) != F.max(owner)
    return saved(rows.groupBy("gram").agg(several.alias("several")).filter("several").select("gram"), "shared-columns")


def likely_entries(sets: DataFrame, columns: DataFrame, similarity: Similarity) -> DataFrame:
    """The matrix entries (id, n_grams, gram) of ``sets`` in ``columns``, and a few others.

    Most columns belong to one set. A table of bits, whose size is bounded, tells nearly all of them, so their entries are
    not moved to be looked up. So are those of sets with too few others for a link.
    """
    bits = min(MOST_BITS, 1 << max(6, (BITS_PER_COLUMN * columns.count()).bit_length()))
    words = columns.groupBy(F.expr(f"shiftright(gram & {bits - 1}L, 6)").alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(gram & 63 AS INT)))").alias("bits")).toArrow()
    held = np.zeros(bits // 64, np.uint64)
    held[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    shared = sets.sparkSession.sparkContext.broadcast(held)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        for batch in batches:
            grams = batch["first_grams"].flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["first_grams"]).to_numpy())
            place = grams.view(np.uint64) & np.uint64(bits - 1)
            hit = held[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1
            enough = np.bincount(row[hit], minlength=batch.num_rows) >= batch["fewest"].to_numpy()
            hit &= enough[row]
            at = pa.array(row[hit])
            yield pa.RecordBatch.from_arrays([batch["id"].take(at), batch["n_grams"].take(at), pa.array(grams[hit])], ["id", "n_grams", "gram"])

    schema = T.StructType([sets.schema["id"], T.StructField("n_grams", T.LongType()), T.StructField("gram", T.LongType())])
    return sets.select("id", "n_grams", "first_grams", similarity.fewest_met(F.col("n_grams")).alias("fewest")).mapInArrow(entries, schema)


def contested(rows: DataFrame, columns: DataFrame, similarity: Similarity) -> DataFrame:
    """The matrix entries in ``columns``, which different owners share, of the sets that have enough of them for a link.

    A long column may be split among tasks when it is joined. The few entries that are left are stored, not looked up a
    second time.
    """
    shared = saved(rows.join(small_side(columns), "gram"), "column-entries")
    met = shared.groupBy("id", "n_grams").agg(F.count("*").alias("met")).filter(F.col("met") >= similarity.fewest_met(F.col("n_grams")))
    return shared.join(small_side(saved(met.select("id").distinct(), "open-sets")), "id", "left_semi")


def bases(entries: DataFrame, grams: DataFrame) -> DataFrame:
    """Per set (id) of a long column the set it is described by (base), and the n-grams that only one of both has (parts).

    Of the pivots that a set meets, its base is the one that most sets meet, so near copies of one text get the same base.
    A set much unlike its base, and an id that stands for several sets, have none. A base describes itself.
    """
    met = saved(entries.filter(F.col("n") > SHORT_COLUMN).select("id", "pivot").distinct(), "met-pivots")
    followers = small_side(saved(met.groupBy("pivot").agg(F.count("*").alias("followers")).filter(F.col("followers") > SHORT_COLUMN), "bases"))
    several = small_side(saved(grams.groupBy("id").agg(F.count("*").alias("sets")).filter("sets > 1").select("id"), "ids-of-several-sets"))
    chosen = met.join(several, "id", "left_anti").join(several.withColumnRenamed("id", "pivot"), "pivot", "left_anti").join(followers, "pivot")
    chosen = chosen.groupBy("id").agg(F.max(F.struct("followers", "pivot")).alias("most")).select("id", "most.*")
    chosen = small_side(saved(chosen, "set-bases"))
    blocks = F.ceil(F.col("followers") / BLOCK_ROWS).cast("int")
    sets = grams.join(chosen, "id").withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    own = chosen.groupBy("pivot").agg(F.max("followers").alias("followers")).withColumnRenamed("pivot", "id")
    own = grams.join(own, "id").select(F.col("id").alias("pivot"), F.col("grams").alias("base_grams"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    parts = F.concat(F.array_except("grams", "base_grams"), F.array_except("base_grams", "grams"))
    size, base_size = F.size("grams"), F.size("base_grams")
    described = sets.join(own, ["pivot", "block"]).select("id", F.col("pivot").alias("base"), size.alias("size"), base_size.alias("base_size"), parts.alias("parts"))
    return saved(described.filter(3 * F.size("parts") <= F.col("size") + F.col("base_size")), "described-sets")


def pairs_of_one_base(described: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) of sets with the same base that may link, other than through the base.

    Sets differ in all parts (n-grams that only a set or its base has) but those they share. So two sets link if they share
    at least (excess_a + excess_b) / 2 parts, where a set's excess is the number of its parts beyond its share in the
    difference that a link allows. No excess is below that of the base itself. Sets that link with the base are of one class;
    if one of two sets does not, the pair needs a part in common. Chance edits rarely have that, so few sets are left to join.
    """
    allowed, scale = 100 - similarity.percent, 100 + similarity.percent
    least = allowed * F.col("base_size")
    rated = described.withColumn("excess", scale * F.size("parts") - allowed * F.col("size")).withColumn("near", F.col("excess") <= least)
    # Parts needed in common with a set of no less excess (a set near the base: with one that is not), and with any set.
    upward = F.when(F.col("near"), F.ceil((F.col("excess") + least + 1) / (2 * scale))).otherwise(F.ceil(F.col("excess") / scale))
    rated = rated.select("id", "base", "excess", "near", upward.alias("upward"), F.ceil((F.col("excess") - least) / (2 * scale)).alias("any"), F.explode("parts").alias("gram"))
    columns = saved(rated.groupBy("base", "gram").agg(F.count("*").alias("n")).filter("n > 1"), "shared-parts")
    shared = rated.join(small_side(columns), ["base", "gram"]).groupBy("id", "base", "excess", "near", "upward", "any").agg(F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("parts"))
    shared = saved(shared.filter(F.size("parts") >= F.when(F.col("near"), F.col("upward")).otherwise(F.col("any"))), "open-parts")

    def first(needed: str) -> DataFrame:
        # Rare parts come first. Sets that share as many as needed meet in the first ones of each.
        some = F.slice("parts", F.lit(1), F.greatest(F.lit(0), F.size("parts") - F.col(needed) + 1).cast("int"))
        return shared.select("id", "base", "excess", "near", F.explode(some).alias("part")).select("*", "part.*").drop("part")

    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    left = first("upward").select("base", "gram", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), F.col("id").alias("a"), F.struct("excess", "id").alias("rank_a"))
    right = first("any").filter("NOT near").select("base", "gram", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.col("id").alias("b"), F.struct("excess", "id").alias("rank_b"))
    return left.join(right, ["base", "gram", "block"]).filter("rank_a < rank_b").select("a", "b").distinct()


def heavy_sets(ids: DataFrame, grams: DataFrame, similarity: Similarity) -> DataFrame:
    """The sets of ``ids`` with so many n-grams of their own that no two of them can link.

    N-grams that no other of these sets holds count towards the difference of any pair. That is at most
    overlap * (100 - percent) / percent, and the overlap is at most the size of either set, so one of two linked sets has
    at most half as many for its own size. An id that stands for several sets is never heavy.
    """
    sets = grams.join(small_side(saved(ids, "crowded-sets")), "id", "left_semi")
    own = sets.select("id", F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").alias("n"), F.min("id").alias("id")).filter("n = 1")
    sizes = sets.groupBy("id").agg(F.max(F.size("grams")).alias("size"), F.count("*").alias("sets")).filter("sets = 1")
    many = 2 * similarity.percent * F.col("own") > (100 - similarity.percent) * F.col("size")
    return saved(own.groupBy("id").agg(F.count("*").alias("own")).join(sizes, "id").filter(many).select("id"), "heavy-sets")


def product(entries: DataFrame, grams: DataFrame, similarity: Similarity, described: DataFrame | None = None) -> DataFrame:
    """The pairs (a, b) of different classes that share enough of the multiplied n-grams for their sizes.

    Near copies of one text would all meet in its n-grams. They have one base (in ``described``), so the sets of a column's
    most frequent base are only joined with the others there; pairs_of_one_base finds those among them that may link.

    Heavy sets are not joined with each other either. Many texts that each differ from one base in places of their own share
    the base's n-grams without being linked. A set is only tested if it would meet more rows in long columns than it has
    n-grams, so the test never costs more than the pairs it may save.
    """
    if described is None:
        entries = entries.withColumns({"base": F.lit(None).cast("long"), "other": F.lit(True), "others": F.col("n")})
    else:
        entries = saved(entries.join(small_side(saved(described.select("id", "base"), "bases-of-sets")), "id", "left"), "based-entries")
        inside = entries.filter("base IS NOT NULL").groupBy("gram", "base").agg(F.count("*").alias("inside"))
        main = saved(inside.groupBy("gram").agg(F.max(F.struct("inside", "base")).alias("main")), "main-bases")
        entries = entries.join(small_side(main), "gram", "left").withColumns({
            "other": F.coalesce(F.col("base") != F.col("main.base"), F.lit(True)), "others": F.col("n") - F.coalesce("main.inside", F.lit(0)),
        }).filter("others > 0")
    meetings = entries.filter(F.col("n") > SHORT_COLUMN).groupBy("id").agg(F.sum(F.when(F.col("other"), F.col("n")).otherwise(F.col("others"))).alias("rows"), F.max("n_grams").alias("size"))
    heavy = heavy_sets(meetings.filter("rows > size").select("id"), grams, similarity).withColumn("light", F.lit(False))
    entries = entries.join(small_side(heavy), "id", "left").withColumn("light", F.coalesce("light", F.lit(True)))
    blocks = F.ceil(F.col("others") / BLOCK_ROWS).cast("int")
    # Light sets look for light and for heavy ones, heavy sets for light ones only.
    sought = F.explode(F.when(F.col("light"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("light")
    sides = [[F.col(c).alias(f"{new}_{x}") for c, new in (("n_grams", "size"), ("class_id", "class"), ("base", "base"))] for x in "ab"]
    left = entries.filter("other").select("gram", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), sought, F.col("id").alias("a"), *sides[0])
    right = entries.select("gram", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "light", F.col("id").alias("b"), *sides[1], "other")
    # A pair of two others is met from both sides, and counted from one.
    once = (F.col("class_a") < F.col("class_b")) | ~F.col("other") & (F.col("class_a") != F.col("class_b"))
    apart = F.coalesce(F.col("base_a") != F.col("base_b"), F.lit(True))
    met = left.join(right, ["gram", "block", "light"]).filter(once & apart & similarity.sizes_fit(F.col("size_a"), F.col("size_b")))
    counted = met.groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("equal"))
    most = F.col("equal") + F.greatest(similarity.unseen(F.col("size_a")), similarity.unseen(F.col("size_b")))
    return counted.filter(similarity.enough(most, F.col("size_a"), F.col("size_b"))).select("a", "b")


def may_link(pairs: DataFrame, sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) whose sketches do not rule a link out."""
    ids = small_side(saved(pairs.select(F.col("b").alias("id")).distinct(), "paired-sets"))
    first, second = (rows.select(F.col("id").alias(x), F.col("n_grams").alias(f"size_{x}"), F.col("sketch").alias(f"sketch_{x}"))
                     for x, rows in (("a", sketches), ("b", sketches.join(ids, "id", "left_semi"))))
    both = pairs.join(first, "a").join(second, "b").filter(similarity.sizes_fit(F.col("size_a"), F.col("size_b")))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch[f"size_{x}"].to_pylist() for x in "ab"]
            most = map(most_overlap, *(batch[f"sketch_{x}"].to_pylist() for x in "ab"), *sizes)
            yield batch.select(["a", "b"]).filter(pa.array([similarity.enough(*x) for x in zip(most, *sizes)], pa.bool_()))

    return both.select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b").mapInArrow(likely, pairs.select("a", "b").schema).distinct()


def linked(likely: DataFrame, sketches: DataFrame, sets_of: Callable[[DataFrame], DataFrame], similarity: Similarity) -> DataFrame:
    """The pairs whose exact overlap links them. Only the sets that sketches leave in question are read and moved."""
    likely = small_side(saved(may_link(small_side(saved(likely, "likely-pairs")), sketches, similarity), "open-pairs"))
    grams = sets_of(likely.select(F.explode(F.array("a", "b")).alias("id")))
    sets = [grams.select(F.col("id").alias(x), F.col("grams").alias(f"grams_{x}")) for x in "ab"]
    size_a, size_b = F.size("grams_a"), F.size("grams_b")
    both = likely.join(sets[0], "a").join(sets[1], "b").filter(similarity.sizes_fit(size_a, size_b))
    return both.filter(similarity.enough(F.size(F.array_intersect("grams_a", "grams_b")), size_a, size_b)).select("a", "b")


def classes_of(links: DataFrame) -> DataFrame:
    """Connected classes of links (a, b): per linked id its class, the smallest id it reaches.

    Alternates the large-star and small-star steps, which need few rounds on any graph; each round only holds one
    row per link and its edges are saved, so a lost executor costs one round at most.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = saved(small.select("e.*").filter("u != v").distinct(), "links")
        # Done when every linked id has one edge, and it leads to an id that has none itself.
        several = edges.groupBy("u").count().filter("count > 1").select("u")
        if several.union(edges.join(edges.select(F.col("u").alias("v")), "v", "left_semi").select("u")).isEmpty():
            return edges.select(F.col("u").alias("id"), F.col("v").alias("class_id"))


def link_texts(docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, n_grams (its set's size) and class_id, the smallest id reachable by links, itself included.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer words than an n-gram is one
    n-gram; a null, empty or blank text has none and links with nothing. Repeated rows repeat their result. Rows with a
    null id link with nothing. An id with several texts links where any of them does.
    """
    texts = docs.filter(F.col(id_col).isNotNull())
    profiles = saved(profiles_of(docs, similarity, id_col, text_col), "gram-profiles")
    sets = profiles.filter("n_grams > 0 AND id IS NOT NULL")
    copies = saved(sets.groupBy("set_key").agg(F.min("id").alias("id"), F.count("*").alias("n")), "distinct-sets")
    repeated = small_side(saved(copies.filter("n > 1").select("set_key", F.col("id").alias("first")), "repeated-sets"))
    # Copies are left out; rows that repeat an id and its text only raise the counts that bound its pairs.
    different = sets.join(repeated, "set_key", "left").filter("first IS NULL OR first = id")
    columns = shared_columns(different.select("id", F.explode("first_grams").alias("gram")), "id")
    entries = saved(contested(likely_entries(different, columns, similarity), columns, similarity), "shared-entries")
    single = single_rows(texts.select(id_col, text_col), id_col)

    def sets_of(ids: DataFrame) -> DataFrame:
        chosen = small_side(saved(ids.select(F.col("id").alias(id_col)).distinct(), "chosen-sets"))
        return saved(gram_sets(single.join(chosen, id_col, "left_semi"), similarity, id_col, text_col), "gram-sets")

    classes = link_entries(entries, sets.select("id", "n_grams", "sketch"), sets_of, similarity)

    # From sets back to texts: every copy of a set takes the class of the set's first text.
    of_set = copies.join(classes, "id", "left").select("set_key", "id", "n", F.coalesce("class_id", "id").alias("class_id"))
    several = saved(of_set.filter("n > 1 OR class_id != id").select("set_key", "class_id"), "set-classes")
    out = profiles.select("id", "n_grams", "set_key").join(small_side(several), "set_key", "left")
    return out.select(F.col("id").alias(id_col), "n_grams", F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"))


def link_entries(entries: DataFrame, sketches: DataFrame, sets_of: Callable[[DataFrame], DataFrame], similarity: Similarity) -> DataFrame:
    """Classes of the sets whose matrix entries (id, n_grams, gram) are given: per linked id its class.

    ``sketches`` has a row (id, n_grams, sketch) per set; ``sets_of`` reads the whole sets (id, grams) of some ids.

    Each column names as pivot the set with the fewest n-grams of its own: of near copies, the one least edited. First every
    set is compared with the pivot it meets most often, which joins most of a large group at little cost. Then all remaining
    pairs of different classes are compared.
    """
    size = F.max("n_grams")
    own = saved(entries.groupBy("id").agg((size - similarity.unseen(size) - F.count("*")).alias("own")), "own-grams")
    entries, links = entries.join(small_side(own), "id").withColumn("class_id", F.col("id")), None
    for step in range(PIVOT_ROUNDS + 1):
        if step:
            entries = saved(contested(entries, shared_columns(entries, "class_id"), similarity), "open-entries")
        if entries.isEmpty():
            break
        columns = entries.groupBy("gram").agg(F.count("*").alias("n"), F.min(F.struct("own", F.xxhash64("id"), "id"))["id"].alias("pivot"))
        sized = entries.join(small_side(saved(columns, "columns")), "gram")
        if step == PIVOT_ROUNDS:
            # Only sets in long columns are described by others, or tested for n-grams of their own.
            grams = sets_of(sized.filter(F.col("n") > SHORT_COLUMN).select("id"))
            described = bases(sized, grams)
            with_base = described.filter("id != base").select(F.col("id").alias("a"), F.col("base").alias("b"))
            likely = product(sized, grams, similarity, described).union(pairs_of_one_base(described, similarity)).union(with_base)
        else:
            met = sized.filter("pivot != id").groupBy("id", "n_grams", "pivot").agg(F.count("*").alias("met"))
            best = met.filter(F.col("met") >= similarity.fewest_met(F.col("n_grams"))).groupBy("id").agg(F.max_by("pivot", "met").alias("b"))
            likely = best.select(F.col("id").alias("a"), "b")
        new = saved(linked(likely, sketches, sets_of, similarity), "links")
        links = new if links is None else links.union(new)
        classes = classes_of(links)
        found = small_side(classes.withColumnRenamed("class_id", "found"))
        entries = entries.join(found, "id", "left").select("id", "n_grams", "own", "gram", F.coalesce("found", "id").alias("class_id"))
    return classes if links is not None else entries.select("id", "class_id").limit(0)


def one_per_class(docs: DataFrame, classes: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with the first text of each class only; of rows that share its id one stays. Rows without an id stay."""
    ids = classes.filter(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("class_id").alias("class_id"), F.count("*").alias("n"))
    ids = saved(ids.filter((F.col("class_id") != F.col(id_col)) | (F.col("n") > 1)), "copies")
    single = docs.join(small_side(ids.select(id_col)), id_col, "left_anti").select(docs.columns)
    repeated = ids.filter(F.col("class_id") == F.col(id_col)).select(id_col)
    if repeated.isEmpty():
        return single
    return single.union(docs.join(small_side(repeated), id_col, "left_semi").select(docs.columns).dropDuplicates([id_col]))
