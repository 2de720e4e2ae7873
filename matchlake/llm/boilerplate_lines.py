"""Removal of lines that many sites share.

Every distinct line gets a HyperLogLog sketch of the sites it stands on. The
sketches are built where the lines are read and merged by the aggregation, so a
line on millions of pages moves as a few short sketches. Lines whose estimate
is clearly above the threshold are boilerplate, those clearly below are not;
only the few in between, within the sketch's error, get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import stored, text_key

LG_K = 10
# Three standard errors of a sketch with 2**LG_K registers.
MARGIN = 3 * 1.04 / 2 ** (LG_K / 2)
# Boilerplate tables up to this many 8-byte rows are sent to every executor.
BROADCAST_LINES = 1_000_000

_KEY, _LINE, _SITE, _FOUND = "__llm_key", "__llm_line", "__llm_site", "__llm_found"


def _line_mark(line: Column) -> Column:
    """Fingerprint of a line without its outer white space; null if nothing is left."""
    bare = F.btrim(line, F.lit(" \t\v\f\r"))
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(docs: DataFrame, min_sites: int, site: str = "source", text: str = "text") -> DataFrame:
    """Fingerprints (``__llm_line``) of lines that stand on at least ``min_sites`` distinct sites.

    Rows without a site don't count towards any line's spread.
    """
    lines = (
        docs.select(F.col(site).cast("string").alias(_SITE), F.explode(F.split(F.col(text), "\n")).alias("line"))
        .select(_SITE, _line_mark(F.col("line")).alias(_LINE))
        .where(F.col(_LINE).isNotNull() & F.col(_SITE).isNotNull())
    )
    spread = lines.groupBy(_LINE).agg(F.hll_sketch_estimate(F.hll_sketch_agg(_SITE, F.lit(LG_K))).alias("sites"))
    candidates = stored(spread.where(F.col("sites") >= min_sites * (1 - MARGIN)), "line_spread")
    clear = F.col("sites") > min_sites * (1 + MARGIN)
    unsure = candidates.where(~clear).select(_LINE)
    exact = (
        lines.join(unsure, _LINE, "left_semi")
        .distinct()
        .groupBy(_LINE)
        .count()
        .where(F.col("count") >= min_sites)
        .select(_LINE)
    )
    return candidates.where(clear).select(_LINE).unionByName(exact)


def remove_widespread_lines(docs: DataFrame, min_sites: int = 10, site: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with widespread lines cut from ``text``, and ``n_lines`` and ``n_removed``.

    Lines are compared without outer white space; blank lines are never
    removed. Null texts stay null with 0 lines; a text of boilerplate only
    becomes empty. Repeated rows are treated alike; an empty table gives an
    empty result. Columns of ``docs`` named ``n_lines`` or ``n_removed`` are
    replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    widespread = stored(widespread_lines(docs, min_sites, site, text), "widespread_lines")
    if widespread.count() <= BROADCAST_LINES:
        widespread = F.broadcast(widespread)
    found = (
        docs.select(text_key(F.col(text)).alias(_KEY), F.explode(F.split(F.col(text), "\n")).alias("line"))
        .select(_KEY, _line_mark(F.col("line")).alias(_LINE))
        .join(widespread, _LINE)
        .distinct()
        .groupBy(F.col(_KEY).alias("__llm_found_key"))
        .agg(F.collect_list(_LINE).alias(_FOUND))
    )
    lines = F.split(F.col(text), "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains(_FOUND, _line_mark(line)), F.lit(False)))
    joined = docs.withColumn(_KEY, text_key(F.col(text))).join(stored(found, "lines_found"), F.col(_KEY) == F.col("__llm_found_key"), "left")
    counted = joined.withColumn("n_lines", F.greatest(F.size(lines), F.lit(0)).cast("long"))
    kept_of = F.when(F.col(_FOUND).isNull(), lines).otherwise(kept)
    return (
        counted.withColumn("__llm_kept", kept_of)
        .withColumn("n_removed", F.col("n_lines") - F.greatest(F.size("__llm_kept"), F.lit(0)))
        .withColumn(text, F.array_join("__llm_kept", "\n"))
        .select(*docs.columns, "n_lines", "n_removed")
    )
