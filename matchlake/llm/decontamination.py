"""Search for benchmark items inside documents: SimHash windows, then exact similarity.

Documents are compared with an item in windows as long as the item. Every
window gets a 64-bit SimHash over its word shingles, the benchmark items get
theirs, and the fingerprints are matched through several indexes: they are cut
into ``RADIUS + 1`` blocks, so two fingerprints at most ``RADIUS`` bits apart
agree in at least one block, and an equality join on (item, block, value)
finds all of them. Candidates are then verified exactly, by the weighted
Jaccard similarity of their shingles, each weighted by how often it occurs.

Not every window can match. A window that reaches the threshold lacks at most
a fifth of the item's distinct shingles, so of any larger set of them it holds
at least one. Each item names such a set, its shingles that are first in hash
order, and only windows that a named shingle lines up with the item are
fingerprinted and compared with it. No match is lost by this, and clean documents cost one lookup a
shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import stored, text_key

SHINGLE = 5  # words
SIMILARITY = 0.8
RADIUS = 18  # bits; windows at the threshold differ in 10 on average, with a standard deviation of 3
BITS = 64
# Benchmarks up to this many named shingles are sent to every executor, larger ones are shuffled.
BROADCAST_SHINGLES = 1_000_000

# Words are runs of letters and digits, in lower case; punctuation and layout don't count.
_NOT_WORD = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _NOT_WORD), lambda w: w != "")


def _shingle_at(words: Column, place: Column) -> Column:
    """Fingerprint of the shingle that begins at ``place`` (from 0)."""
    return F.xxhash64(*(F.get(words, place + i) for i in range(SHINGLE)))


def _shingles(words: Column, start: Column, size: Column) -> Column:
    """Fingerprints of all shingles of ``size`` words from ``start``; null if there are too few words."""
    places = F.sequence(start, start + size - SHINGLE)
    return F.when(size >= SHINGLE, F.transform(places, lambda i: _shingle_at(words, i)))


def simhash(shingles: Column) -> Column:
    """Each bit is the majority of that bit over all shingles, repeated ones counting again."""
    half = F.size(shingles) / 2

    def with_bit(found: Column, bit: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda n, s: n + F.getbit(s, bit).cast("int"))
        return F.when(ones > half, found.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(found)

    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), with_bit)


def _blocks(fingerprint: Column) -> Column:
    """(block, value) for each of the ``RADIUS + 1`` blocks of a fingerprint."""
    cuts = [round(i * BITS / (RADIUS + 1)) for i in range(RADIUS + 2)]
    return F.array(
        *(
            F.struct(
                F.lit(i).alias("block"),
                F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).cast("int").alias("value"),
            )
            for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
        )
    )


def weighted_similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle lists, a shingle weighing as often as it occurs.

    The shared weight is counted by matching the lists in sorted order: the
    k-th occurrence of a shingle in one meets the k-th in the other.
    """

    def numbered(shingles: Column) -> Column:
        in_order = F.sort_array(shingles)
        return F.transform(in_order, lambda s, i: F.struct(s.alias("s"), (i - F.array_position(in_order, s)).alias("k")))

    shared = F.size(F.array_intersect(numbered(a), numbered(b)))
    return shared / (F.size(a) + F.size(b) - shared)


def _items(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    words = benchmark.select(F.col(item).alias("item_id"), _words(F.col(text)).alias("words"))
    shingled = words.select(
        "item_id",
        text_key(F.array_join("words", " ")).alias("item"),
        F.size("words").alias("size"),
        _shingles(F.col("words"), F.lit(0), F.size("words")).alias("item_shingles"),
    )
    return shingled.where(F.col("item_shingles").isNotNull()).withColumn("item_print", simhash(F.col("item_shingles")))


def _named_shingles(items: DataFrame) -> DataFrame:
    """(shingle, place, size, item): enough shingles of every item that a matching window holds one of them."""
    distinct = F.sort_array(F.array_distinct("item_shingles"))
    enough = F.floor((1 - SIMILARITY) * F.size(F.col("item_shingles")) + 1e-9).cast("int") + 1
    return (
        items.select("size", "item", "item_shingles", F.slice(distinct, F.lit(1), enough).alias("named"))
        .select("size", "item", "named", F.posexplode("item_shingles").alias("place", "shingle"))
        .where(F.array_contains("named", F.col("shingle")))
        .select("shingle", "place", "size", "item")
        .distinct()
    )


def _aligned(words: DataFrame, named: DataFrame) -> DataFrame:
    """(key, words, at, place, size, item) for every named shingle that stands at word ``at`` of a document."""
    places = F.when(F.size("words") >= SHINGLE, F.sequence(F.lit(0), F.size("words") - SHINGLE))
    # The outer form adds no filter that would split every text a second time.
    placed = words.withColumn("at", F.explode_outer(places)).withColumn("shingle", _shingle_at(F.col("words"), F.col("at")))
    if named.count() <= BROADCAST_SHINGLES:
        return placed.join(F.broadcast(named), "shingle").drop("shingle")
    # Only numbers are shuffled for every word; the words follow for the documents that hold a named shingle.
    hits = placed.select("text", "at", "shingle").join(named, "shingle").drop("shingle").distinct()
    by_text = hits.groupBy("text").agg(F.collect_list(F.struct("at", "place", "size", "item")).alias("hits"))
    return words.join(by_text, "text").select("key", "words", F.inline("hits"))


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """(key, item_id, similarity, word): every benchmark item found in every document.

    ``word`` is where the best window begins, counted in words from 0. Items and
    documents of fewer than five words match nothing; nor do null texts.
    Repeated documents give one row per key and item, a null key included.
    ``key`` may be any column, such as a key of the text.
    """
    items = stored(_items(benchmark, item, item_text), "benchmark_items")
    named = stored(_named_shingles(items), "benchmark_shingles")
    words = docs.select(
        F.col(key).alias("key"), text_key(F.col(text)).alias("text"), _words(F.col(text)).alias("words")
    )
    aligned = _aligned(words, named)
    # A window that would begin before the text or end after it is moved inside.
    held = F.least("size", F.size("words"))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.size("words") - held))
    windows = (
        aligned.select("key", "size", "item", start.alias("word"), F.slice("words", start + 1, held).alias("window"))
        .groupBy("key", "size", "item", "window")  # repetitive texts have many windows of equal words
        .agg(F.min("word").alias("word"))
        .select("key", "item", "word", _shingles(F.col("window"), F.lit(0), F.size("window")).alias("shingles"))
    )
    # The windows are few and costly to compare, so they are dealt evenly over the cores.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    printed = stored(windows.withColumn("print", simhash(F.col("shingles"))), "windows").repartition(4 * cores)
    left = printed.withColumn("b", F.explode(_blocks(F.col("print")))).select("*", "b.block", "b.value").drop("b")
    right = items.withColumn("b", F.explode(_blocks(F.col("item_print")))).select("*", "b.block", "b.value").drop("b")
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    candidates = left.join(right, ["item", "block", "value"]).where(near)
    # A pair that agrees in several blocks is taken at the first.
    first_block = F.array_position(
        F.transform(F.arrays_zip(_blocks(F.col("print")).alias("a"), _blocks(F.col("item_print")).alias("b")), lambda p: p["a"] == p["b"]),
        True,
    )
    return (
        candidates.where(F.col("block") + 1 == first_block)
        .withColumn("similarity", weighted_similarity(F.col("shingles"), F.col("item_shingles")))
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy(F.col("key").alias(key), "item_id")
        .agg(F.max("similarity").alias("similarity"), F.min_by("word", F.struct(-F.col("similarity"), "word")).alias("word"))
    )
