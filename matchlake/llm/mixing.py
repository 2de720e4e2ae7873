"""Mixing sources to target weights, with a limit on how often a source repeats.

Targets come from capped water-filling: the wanted total is shared by weight,
sources whose share exceeds ``max_epochs`` times their size are clamped there,
and what they leave over is shared again by weight among the others until no
source is above its limit. The sizes are summed per source first, so each pass
reads one short row per source.

A source's target is then met with whole documents: each is taken as many full
times as the target holds the source, and those whose seeded hash is below the
source's cut are taken once more. The cut is the last one at which the running
size of the documents, in hash order, stays within what is missing. Where that
leaves a gap that matters, as in small sources, the documents next to the cut are
chosen anew by the sums they can add up to. The cut is found
in two steps that both stay small for a source of any size: sizes are summed
in ``HASH_BINS`` equal ranges of the hash, and only the range that holds the
cut is looked at row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.common import stored, word_count
from matchlake.operators.ids import name_ordered_ids

HASH_BINS = 4096
GAP = 0.0002  # a source this near to its target, as a share of it, has met it
NEXT_TO_CUT = 24  # documents that are chosen anew to close a gap
SUMS = 4096  # steps in which their sums are told apart
_BIN_SHIFT = 63 - 12  # hashes are 63-bit numbers; their top 12 bits are the range

_S, _SIZE, _H = "__llm_source", "__llm_size", "__llm_hash"


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight).

    ``total`` is cut to what the sources can give at ``max_epochs``. Sources
    with a null or non-positive weight, or of size 0, get 0.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.when(F.col("source_size") > 0, F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))).otherwise(0.0)
    sources = sources.withColumn("weight", weight)
    level = 0.0  # words per unit of weight
    while True:
        clamped = (F.col("weight") > 0) & (F.col("weight") * F.lit(level) >= limit)
        free = sources.agg(
            F.sum(F.when(clamped, limit).otherwise(0.0)).alias("given"),
            F.sum(F.when(clamped, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if not free["open"]:
            break
        risen = (total - free["given"]) / free["open"]
        if risen <= level * (1 + 1e-12):
            break
        level = risen
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def _sized(docs: DataFrame, key: str, source: str, text: str, seed: int) -> DataFrame:
    mixed = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    return (
        docs.withColumn(_S, F.col(source))
        .withColumn(_SIZE, word_count(F.col(text)))
        .withColumn(_H, F.shiftrightunsigned(mixed, 1))
    )


def cycled_weights(cycle: Sequence[float]) -> Callable[[DataFrame], DataFrame]:
    """Weigh sources in code-point order, null last, by ``cycle``, starting over at its end."""

    def weigh(sources: DataFrame) -> DataFrame:
        ranks = name_ordered_ids(sources, "source", "rank").withColumnRenamed("source", "r_source")
        weights = F.array(*[F.lit(float(w)) for w in cycle])
        return sources.join(ranks, F.col("source").eqNullSafe(F.col("r_source"))).select(
            *sources.columns, F.get(weights, F.col("rank") % len(cycle)).alias("weight")
        )

    return weigh


def _cuts(narrow: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: full repetitions ``whole``, the hash ``cut`` below which one more is taken, and the ``gap`` left."""
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(share + F.lit(1e-9))
    wanted = targets.select(
        F.col("source").alias("w_source"),
        "source_size",
        "target",
        whole.alias("whole"),
        F.greatest(F.col("target") - whole * F.col("source_size"), F.lit(0.0)).alias("missing"),
    )
    same = F.col(_S).eqNullSafe(F.col("w_source"))
    bin_of = F.shiftright(F.col(_H), _BIN_SHIFT)
    up_to = Window.partitionBy(_S).orderBy("bin")
    bins = (
        narrow.groupBy(_S, bin_of.alias("bin"))
        .agg(F.sum(_SIZE).alias("n"))
        .withColumn("upto", F.sum("n").over(up_to))
        .join(wanted, same)
        .where((F.col("upto") >= F.col("missing")) & (F.col("upto") - F.col("n") < F.col("missing")))
        .select(F.col(_S).alias("b_source"), "bin", (F.col("missing") - F.col("upto") + F.col("n")).alias("rest"))
    )
    running = Window.partitionBy(_S).orderBy(_H)
    in_bin = (
        narrow.join(bins, F.col(_S).eqNullSafe(F.col("b_source")) & (bin_of == F.col("bin")))
        .groupBy(_S, _H)
        .agg(F.sum(_SIZE).alias("n"), F.first("rest").alias("rest"), F.first("bin").alias("bin"))
        .withColumn("upto", F.sum("n").over(running))
        .where(F.col("upto") <= F.col("rest"))
        .groupBy(F.col(_S).alias("c_source"))
        .agg(F.max(_H).alias("last"), F.max("upto").alias("held"))
    )
    b_same = F.col("w_source").eqNullSafe(F.col("b_source"))
    return stored(
        wanted.join(bins, b_same, "left")
        .join(in_bin, F.col("w_source").eqNullSafe(F.col("c_source")), "left")
        .select(
            "w_source",
            "source_size",
            "target",
            "whole",
            F.coalesce(
                F.col("last") + 1, F.shiftleft(F.col("bin").cast("long"), _BIN_SHIFT), F.lit(0)
            ).alias("cut"),
            F.coalesce(F.col("rest") - F.coalesce("held", F.lit(0)), F.lit(0.0)).alias("gap"),
        ),
        "mix_cuts",
    )


def _epochs_by_sums(docs: Column, wanted: Column, max_epochs: int) -> Column:
    """For each of ``docs`` (size, ...), how often to take it so that the sizes add up closest to ``wanted``.

    First come the sums that the first few documents can reach, for every number
    of documents; then, from the best sum of all back to none, how often each
    document leads there. Sums beyond ``SUMS`` are counted in larger steps.
    """
    step = F.greatest(F.ceil(wanted / SUMS), F.lit(1))
    goal = F.round(wanted / step).cast("long")
    sizes = F.transform(docs, lambda d: F.round(d[_SIZE] / step).cast("long"))
    times = F.sequence(F.lit(0), F.lit(max_epochs))

    def with_next(reached: Column, size: Column) -> Column:
        before = F.element_at(reached, -1)
        after = F.flatten(F.transform(times, lambda n: F.transform(before, lambda total: total + n * size)))
        return F.array_append(reached, F.filter(F.array_distinct(after), lambda total: total <= 2 * goal))

    none = F.array(F.array(F.lit(0).cast("long")))
    reached = F.aggregate(sizes, none, with_next)

    def one_back(state: Column, place: Column) -> Column:
        left, size = state["left"], F.get(sizes, place)
        leads = F.filter(times, lambda n: F.array_contains(F.get(state["reached"], place), left - n * size))
        taken = F.get(leads, F.lit(0))
        return F.struct(
            (left - taken * size).alias("left"),
            F.concat(F.array(taken), state["epochs"]).alias("epochs"),
            state["reached"].alias("reached"),
        )

    def from_best(all_reached: Column) -> Column:
        errors = F.transform(F.element_at(all_reached, -1), lambda t: F.struct(F.abs(t - goal).alias("error"), t.alias("sum")))
        start = F.struct(
            F.array_min(errors)["sum"].alias("left"), F.array().cast("array<int>").alias("epochs"), all_reached.alias("reached")
        )
        places = F.reverse(F.sequence(F.lit(0), F.size(sizes) - 1))
        return F.aggregate(places, start, one_back, lambda state: state["epochs"])

    # A one-element array, so that the sums are worked out once and not wherever they are used.
    return F.get(F.transform(F.array(reached), from_best), F.lit(0))


def _close_gaps(narrow: DataFrame, cuts: DataFrame, max_epochs: int) -> DataFrame:
    """Add ``chosen`` to ``cuts``: hashes of documents next to the cut and how often each is taken.

    Only sources with a gap over ``GAP`` of their target have any. Sources with
    no more than ``NEXT_TO_CUT`` documents come as near to their target as they can.
    """
    open_gap = (F.col("gap") >= 1) & (F.col("gap") > F.col("target") * F.lit(GAP))
    nearest = Window.partitionBy(_S).orderBy(F.abs(F.col(_H) - F.col("cut")), _H)
    near = (
        narrow.where(F.col(_SIZE) > 0)
        .join(cuts.where(open_gap), F.col(_S).eqNullSafe(F.col("w_source")))
        .groupBy(_S, _H, "whole", "cut", "gap")
        .agg(F.sum(_SIZE).alias(_SIZE))
        .withColumn("place", F.row_number().over(nearest))
        .where(F.col("place") <= NEXT_TO_CUT)
        .withColumn("now", F.col("whole") + (F.col(_H) < F.col("cut")).cast("long"))
    )
    docs = near.groupBy(F.col(_S).alias("e_source")).agg(
        F.array_sort(F.collect_list(F.struct(_SIZE, _H))).alias("docs"),
        (F.sum(F.col("now") * F.col(_SIZE)) + F.first("gap")).alias("wanted"),
    )
    chosen = docs.select(
        "e_source",
        F.map_from_arrays(F.col(f"docs.{_H}"), _epochs_by_sums(F.col("docs"), F.col("wanted"), max_epochs)).alias("chosen"),
    )
    joined = cuts.join(chosen, F.col("w_source").eqNullSafe(F.col("e_source")), "left")
    return joined.drop("gap", "e_source")


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[DataFrame], DataFrame],
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 17,
) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``source_size``, ``target`` and ``epochs``.

    ``weigh`` adds a ``weight`` to a table with one (source, source_size) row
    per source; the mix aims at ``total_share`` times the words of ``docs``.
    ``epochs`` says how often the mix takes the row, 0 for rows it leaves out;
    it is the same on every run. Rows without a source form a source of their
    own; null and empty texts have size 0; repeated rows are taken alike; an
    empty table gives an empty result. Columns of ``docs`` that bear one of
    the four names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "epochs")
    sized = _sized(docs, key, source, text, seed)
    narrow = stored(sized.select(_S, _SIZE, _H), "mix_sizes")
    sources = stored(
        weigh(narrow.groupBy(F.col(_S).alias("source")).agg(F.sum(_SIZE).alias("source_size"))), "mix_sources"
    )
    total = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cuts = _cuts(narrow, water_fill(sources, total, max_epochs))
    cuts = stored(_close_gaps(narrow, cuts, int(max_epochs)), "mix_choices").select(
        *[F.col(c).alias(f"__llm_{c}") for c in ("w_source", "source_size", "target", "whole", "cut", "chosen")]
    )
    usual = F.col("__llm_whole") + (F.col(_H) < F.col("__llm_cut")).cast("long")
    return (
        sized.join(cuts, F.col(_S).eqNullSafe(F.col("__llm_w_source")), "left").select(
            *docs.columns,
            F.col(_SIZE).alias("size"),
            F.col("__llm_source_size").alias("source_size"),
            F.col("__llm_target").alias("target"),
            F.coalesce(F.try_element_at("__llm_chosen", F.col(_H)).cast("long"), usual).alias("epochs"),
        )
    )
