"""Near-duplicate groups by a Jaccard similarity join on word n-grams.

Texts are compared by their sets of five-word shingles; a pair with a Jaccard
similarity of 0.8 or more is a link, and texts connected by links form a group.

Exact copies are one text from the start. Every text gets MinHash values in
bands, with as many bands and rows as the wanted recall asks for; texts that
agree in a whole band are candidates, brought together by a shuffle on the
band's hash. Candidates are verified on their full shingle sets.

Every candidate pair is verified once, so both the groups and each text's
number of links are whole. Small bands make their pairs as rows. A band shared
by many texts is cut into parts, and each two parts are compared inside one
task, which gives one row a text instead of one a pair: how many links the text
has there, and the smallest text these lead to. Near copies share many bands; a
pair counts only in the first large band it shares, and as a row only if it
shares none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import stored, text_key

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999  # share of pairs at the threshold that become candidates
MAX_HASHES = 128
BATCH_WORDS = 500_000
SMALL_BAND = 8  # texts of a band whose pairs are made as rows
PART = 256  # texts of a larger band that are compared with as many others in one task
COLUMNS = 8_192  # shingles compared at a time

_ID, _TEXT = "__llm_id", "__llm_text"


def choose_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """(bands, rows): the longest bands, hence fewest false candidates, that reach ``recall`` at ``similarity``."""
    for rows in range(max_hashes, 0, -1):
        agree = similarity**rows
        bands = 1 if agree >= recall else math.ceil(math.log(1 - recall) / math.log1p(-agree))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError(f"{max_hashes} hashes can't reach a recall of {recall}")


def _word_marks(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    for word in set(words).difference(known):
        known[word] = xxhash.xxh64_intdigest(word)
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _mixed(marks: np.ndarray) -> np.ndarray:
    marks = (marks ^ (marks >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return marks ^ (marks >> np.uint64(29))


def shingles_of(text: str | None, known: dict[bytes, int]) -> np.ndarray:
    """Fingerprints of the distinct shingles of a text, sorted.

    A text of one to four words has one shingle, all its words; one without
    words has none. ``known`` keeps the fingerprints of words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.empty(0, np.uint64)
    marks = _word_marks(words, known)
    n = max(1, len(marks) - SHINGLE + 1)
    found = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE, len(marks))):
        found = _mixed(found + marks[i : i + n])
    if len(known) > BATCH_WORDS:
        known.clear()
    return np.unique(found)


class MinHasher:
    """Band hashes of texts; two texts share one with the probability their similarity sets."""

    def __init__(self, bands: int, rows: int, seed: int = 1) -> None:
        draw = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self._factors = draw.integers(0, 2**32, bands * rows, np.uint32) | np.uint32(1)
        self._shifts = draw.integers(0, 2**32, bands * rows, np.uint32)

    def band_hashes(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row of ``bands`` hashes for each non-empty set."""
        starts = np.cumsum([0, *map(len, sets[:-1])])
        marks = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        bands = np.zeros((len(sets), self.bands), np.uint64)
        for i, (factor, shift) in enumerate(zip(self._factors, self._shifts, strict=True)):
            values = marks * factor + shift
            values ^= values >> np.uint32(15)
            values *= np.uint32(0x2C1B3C6D)
            least = np.minimum.reduceat(values, starts).astype(np.uint64)
            band = i // self.rows
            bands[:, band] = _mixed(bands[:, band] + least + np.uint64(i + 1))
        return bands.view(np.int64)


def _band_rows(docs: DataFrame, hasher: MinHasher) -> DataFrame:
    """(id, band hash) for every text."""

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, int] = {}
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500].drop_duplicates(_ID)
                sets = [shingles_of(t, known) for t in part[_TEXT]]
                full = [i for i, s in enumerate(sets) if len(s)]
                if full:
                    bands = hasher.band_hashes([sets[i] for i in full])
                    ids = part[_ID].to_numpy()[full]
                    yield pd.DataFrame({"id": np.repeat(ids, hasher.bands), "band": bands.ravel()})

    return docs.mapInPandas(hashed, "id binary, band long")


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """(id, shingles) of distinct texts."""

    def shingled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, int] = {}
        for frame in frames:
            sets = [shingles_of(t, known).view(np.int64) for t in frame[_TEXT]]
            yield pd.DataFrame({"id": frame[_ID], "shingles": sets})

    return texts.mapInPandas(shingled, "id binary, shingles array<long>")


def _links_of_small_bands(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(id, near, n_links) of both texts of each similar pair that shares a small band and no large one."""
    other = members.select("band", F.col("id").alias("b"))
    pairs = members.select("band", F.col("id").alias("a")).join(other, "band").where("a < b").select("a", "b").distinct()
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"), F.col("large").alias("large_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"), F.col("large").alias("large_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(first, "a")
        .join(second, "b")
        .where(~F.arrays_overlap("large_a", "large_b"))
        .where(shared >= F.lit(similarity) * (F.size("of_a") + F.size("of_b") - shared))
        .select(F.explode(F.array("a", "b")).alias("id"), F.col("a").alias("near"), F.lit(1).cast("long").alias("n_links"))
    )


def shared_counts(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``first`` shares with each of ``second``."""
    sets = [*first, *second]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    in_first = owner < len(first)
    met = (np.bincount(column[in_first], minlength=len(values)) > 0) & (np.bincount(column[~in_first], minlength=len(values)) > 0)
    owner, column = owner[met[column]], (np.cumsum(met) - 1)[column[met[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(first), len(second)), np.int64)
    for start in range(0, int(met.sum()), COLUMNS):
        here = slice(*np.searchsorted(column, (start, start + COLUMNS)))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[here], column[here] - start] = 1
        counts += (holds[: len(first)] @ holds[len(first) :].T).astype(np.int64)
    return counts


def _smallest_linked(links: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links, the first row that links lead to."""
    found = np.full(len(links), -1)
    for start in range(len(links)):
        if found[start] < 0:
            found[start], ahead = start, [start]
            while ahead:
                new = np.flatnonzero(links[ahead.pop()] & (found < 0))
                found[new] = start
                ahead.extend(new)
    return found


def _links_of_large_bands(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(id, near, n_links) of the texts with links in each two parts of a large band.

    ``n_links`` counts the pairs that share no earlier large band; ``near`` is
    the smallest text they lead to.
    """
    parts = F.ceil(F.col("n") / PART)
    cut = members.select("band", "id", parts.alias("parts"), F.pmod(F.xxhash64("id", "band"), parts).alias("part"))
    met = cut.select("band", "id", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    cells = met.select("band", "id", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("id")
        band, low, high = (cell[c].iat[0] for c in ("band", "low", "high"))
        part, shingles = cell["part"].to_numpy(), cell["shingles"].to_numpy()
        earlier = [np.asarray(bands)[np.asarray(bands) < band] for bands in cell["large"]]
        first, second = np.flatnonzero(part == low), np.flatnonzero(part == high)
        shared = shared_counts([shingles[i] for i in first], [shingles[i] for i in second])
        sizes = np.array([len(s) for s in shingles])
        similar = shared >= similarity * (sizes[first][:, None] + sizes[second] - shared)
        similar &= shared_counts([earlier[i] for i in first], [earlier[i] for i in second]) == 0
        links = np.zeros((len(cell), len(cell)), bool)
        links[np.ix_(first, second)] = similar
        links |= links.T
        np.fill_diagonal(links, False)
        ids, counts = cell["id"].to_numpy(), links.sum(axis=1)
        return pd.DataFrame({"id": ids, "near": ids[_smallest_linked(links)], "n_links": counts})[counts > 0]

    return cells.join(sets, "id").groupBy("band", "low", "high").applyInPandas(compare, "id binary, near binary, n_links long")


def _groups(links: DataFrame) -> DataFrame:
    """(id, group): the smallest id that links lead to, for every linked id."""
    both = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "link_ends")
    groups = stored(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("group")), "groups")
    while True:
        near = both.join(groups, F.col("b") == F.col("id")).select(F.col("a").alias("id"), "group")
        far = groups.alias("x").join(groups.alias("y"), F.col("x.group") == F.col("y.id"))
        lower = (
            groups.select("id", "group", F.col("group").alias("old"))
            .unionByName(near.withColumn("old", F.lit(None).cast("binary")))
            .unionByName(far.select("x.id", "y.group", F.lit(None).cast("binary").alias("old")))
            .groupBy("id")
            .agg(F.min("group").alias("group"), F.max("old").alias("old"))
        )
        lower = stored(lower, "groups")
        groups = lower.select("id", "group")
        if lower.where("group != old").isEmpty():
            return groups


def _linked_texts(texts: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(__llm_of, __llm_group, __llm_links) of every text with links: its key, its group and their number."""
    hasher = MinHasher(*choose_bands(similarity, recall, MAX_HASHES))
    members = stored(_band_rows(texts, hasher).distinct(), "bands")
    sizes = members.groupBy("band").agg(F.count("id").alias("n")).where("n > 1")
    shared = stored(members.join(sizes, "band"), "shared_bands")
    small, large = shared.where(F.col("n") <= SMALL_BAND), shared.where(F.col("n") > SMALL_BAND)

    # Copies are reduced to one text where they are read, so no task gets all copies of one.
    large_bands = F.collect_list(F.when(F.col("n") > SMALL_BAND, F.col("band"))).alias("large")
    candidates = shared.groupBy("id").agg(large_bands)
    distinct = texts.groupBy(_ID).agg(F.first(_TEXT).alias(_TEXT))
    shingled = _shingle_sets(distinct.join(candidates.select(F.col("id").alias(_ID)), _ID, "left_semi"))
    sets = stored(shingled.join(candidates, "id"), "shingle_sets")
    links = stored(
        _links_of_small_bands(small, sets, similarity).unionByName(_links_of_large_bands(large, sets, similarity)), "links"
    )
    groups = _groups(links.where("id != near").select(F.col("near").alias("a"), F.col("id").alias("b")).distinct())
    ends = links.groupBy("id").agg(F.sum("n_links").alias("count"))
    return stored(
        groups.join(ends, "id").select(F.col("id").alias("__llm_of"), F.col("group").alias("__llm_group"), F.col("count").alias("__llm_links")),
        "text_groups",
    )


def near_duplicate_groups(
    docs: DataFrame, text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """Every row of ``docs`` with ``class_id`` and ``n_links``.

    Rows of one group, and only those, share a ``class_id``: exact copies and
    texts connected by links. ``n_links`` counts the different texts that are
    similar to the row's, with the wanted recall; copies don't count. A null text is an
    empty one; texts without words equal only their exact copies. An empty
    table gives an empty result. Columns of ``docs`` that bear one of the two
    names are replaced.

    ``class_id`` is the 16-byte key of one of the group's texts, as hexadecimal
    digits, so different texts don't share one by chance in a corpus of any size.
    """
    docs = docs.drop("class_id", "n_links")
    content = F.coalesce(F.col(text), F.lit(""))
    known = _linked_texts(docs.select(text_key(content).alias(_ID), content.alias(_TEXT)), similarity, recall)
    return (
        docs.withColumn(_ID, text_key(content))
        .join(known, F.col(_ID) == F.col("__llm_of"), "left")
        .select(
            *docs.columns,
            F.hex(F.coalesce("__llm_group", _ID)).alias("class_id"),
            F.coalesce("__llm_links", F.lit(0)).cast("long").alias("n_links"),
        )
    )


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest key, null last.

    Whole rows are shuffled once, to keep one of each text. Which texts go is
    found by their keys alone. Both choices are aggregates that start where the
    rows are read, so a group of any size costs each task one row.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    known = _linked_texts(docs.select(text_key(content).alias(_ID), content.alias(_TEXT)))
    order = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    rows = docs.select(text_key(content).alias(_ID), order.alias("order"), F.struct(*docs.columns).alias("row"))

    firsts = rows.groupBy(_ID).agg(F.min("order").alias("order")).join(known, F.col(_ID) == F.col("__llm_of"))
    firsts = stored(firsts.select("__llm_of", "__llm_group", "order"), "first_keys")
    kept = firsts.groupBy("__llm_group").agg(F.min_by("__llm_of", "order").alias("__llm_kept"))
    others = stored(firsts.join(kept, "__llm_group").where("__llm_of != __llm_kept").select("__llm_of"), "texts_left_out")
    one_of_each_text = rows.groupBy(_ID).agg(F.min_by("row", "order").alias("row"))
    return one_of_each_text.join(others, F.col(_ID) == F.col("__llm_of"), "left_anti").select("row.*")
