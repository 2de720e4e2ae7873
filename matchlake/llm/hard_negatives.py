"""Hard negatives: for an anchor and one of its positives, other-label rows that score nearly as high.

Rows stay in chunks of bounded size, and a task indexes its chunk by an inverted
multi-index. Both halves of the vectors get a small codebook, and a row's cell is
its pair of codewords. For an anchor, its half-score with a codeword plus what
the codeword's radius allows bounds the half-scores of all rows there, so the sum
of two such bounds holds for a cell. A heap over the two sorted lists of bounds
yields the cells from the most promising one down. The search of a chunk stops
once no cell left can hold anything that belongs to the windows asked for, so
results are exact, however well or badly the codebooks fit.

Anchors meet every chunk in blocks. A task holds one chunk and one block and
passes on a few rows per anchor, from which the first ones of all are taken.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.common import grid_steps, stored, usable_vector

GRID = 256  # steps per unit; scores are whole numbers
CHUNK_ROWS = 32_768
CODEWORDS = 8  # for each half
CODEBOOK_ROWS = 2_048  # of a chunk, to fit its codebooks on; every row is indexed
MOST_ANCHORS = 16_384  # in a block
MOST_TASKS = 10_000


def _codebook(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codewords for the rows' halves, each row's nearest one, and how far its rows lie from each codeword."""
    sample = half[:: -(-len(half) // CODEBOOK_ROWS)]
    words = sample[:: -(-len(sample) // CODEWORDS)]

    def nearest(rows: np.ndarray) -> np.ndarray:
        return ((words**2).sum(axis=1) - 2 * rows @ words.T).argmin(axis=1)

    for _ in range(5):
        code = nearest(sample)
        words = np.array([sample[code == w].mean(axis=0) if (code == w).any() else words[w] for w in range(len(words))])
    code = nearest(half)
    far = np.sqrt(((half - words[code]) ** 2).sum(axis=1))
    return words, code, np.array([far[code == w].max(initial=0) for w in range(len(words))])


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` different ids by falling score, ties by id."""
    order = np.lexsort((ids, -scores))
    _, at = np.unique(ids[order], return_index=True)
    order = order[np.sort(at)[:count]]
    return scores[order], ids[order]


class MultiIndex:
    """The rows of a chunk in order of their cells."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self._half = vectors.shape[1] // 2
        halves = vectors[:, : self._half].astype(float), vectors[:, self._half :].astype(float)
        books = [_codebook(h) for h in halves]
        self._books = [(words, radii) for words, _, radii in books]
        cells = books[0][1] * CODEWORDS + books[1][1]
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self._vectors = ids[order], labels[order], vectors[order]
        self._starts = np.searchsorted(cells[order], np.arange(CODEWORDS**2 + 1)).tolist()

    def prepare(self, anchors: np.ndarray) -> np.ndarray:
        """``anchors`` in the smallest type in which all scores with this chunk are exact; the chunk follows suit."""
        largest = float(np.abs(self._vectors).max(initial=0)) * float(np.abs(anchors).max(initial=0)) * anchors.shape[1]
        kind = np.float32 if largest < 2**24 else float if largest < 2**53 else object
        self._vectors = self._vectors.astype(kind)
        return anchors.astype(kind)

    def visits(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
        """Scores, ids and labels of the rows of ever more cells, and a bound on the scores of all later ones."""
        lists = []
        for (words, radii), part in zip(self._books, (anchor[: self._half], anchor[self._half :]), strict=True):
            part = part.astype(float)
            bounds = words @ part + np.sqrt(part @ part) * radii
            order = np.argsort(-bounds)
            lists.append((bounds[order].tolist(), order.tolist()))
        (left, left_words), (right, right_words) = lists
        heap, cells, wanted = [(-left[0] - right[0], 0, 0)], [], 1
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(right):
                heapq.heappush(heap, (-left[i] - right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (-left[i + 1] - right[0], i + 1, 0))
            cell = left_words[i] * CODEWORDS + right_words[j]
            if self._starts[cell] < self._starts[cell + 1]:
                cells.append(slice(self._starts[cell], self._starts[cell + 1]))
            if cells and (len(cells) == wanted or not heap):
                later = -heap[0][0] if heap else -np.inf
                scores = np.concatenate([self._vectors[c] @ anchor for c in cells])
                ids, labels = (np.concatenate([of[c] for c in cells]) for of in (self.ids, self.labels))
                yield scores.astype(np.int64), ids, labels, later + 1e-9 * abs(later)
                cells, wanted = [], 2 * wanted

    def windows(
        self, anchor: np.ndarray, suits: Callable[[np.ndarray, np.ndarray], np.ndarray], limits: list[tuple[float, float]], count: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each (lowest, highest) score, the first ``count`` rows within that ``suits`` (ids, labels) accepts."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in limits]
        open_ = set(range(len(limits)))
        for scores, ids, labels, later in self.visits(anchor):
            fitting = suits(ids, labels)
            scores, ids = scores[fitting], ids[fitting]
            for w in list(open_):
                (lowest, highest), (best, names) = limits[w], found[w]
                least = max(lowest, best[-1]) if len(best) == count else lowest
                inside = (scores >= least) & (scores <= highest)
                if inside.any():
                    found[w] = best, names = _first(np.append(best, scores[inside]), np.append(names, ids[inside]), count)
                if later < lowest or (len(best) == count and best[-1] > later):
                    open_.remove(w)
            if not open_:
                break
        return found


def _pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunks of a task's rows, each as one row of packed numbers, with how many anchors it holds."""
    held, part = [], TaskContext.get().partitionId() << 32

    def chunk(rows: pd.DataFrame, number: int) -> pd.DataFrame:
        vectors = np.stack(rows["vector"].to_numpy())
        small = np.abs(vectors).max() < 2**31
        packed = (part + number, int(rows["is_anchor"].sum()), vectors.shape[1], rows["id"].to_numpy(np.int64).tobytes())
        packed += (rows["label"].to_numpy(np.int64).tobytes(), vectors.astype("<i4" if small else "<i8").tobytes())
        return pd.DataFrame([packed], columns=["chunk", "anchors", "dimensions", "ids", "labels", "vectors"])

    number = 0
    for frame in frames:
        held.append(frame)
        while sum(map(len, held)) >= CHUNK_ROWS:
            rows = pd.concat(held)
            held = [rows[CHUNK_ROWS:]]
            yield chunk(rows[:CHUNK_ROWS], number)
            number += 1
    if sum(map(len, held)):
        yield chunk(pd.concat(held), number)


def _unpack(row: pd.Series) -> MultiIndex:
    ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
    width = len(row["vectors"]) // (len(ids) * row["dimensions"])
    return MultiIndex(ids, labels, np.frombuffer(row["vectors"], f"<i{width}").reshape(len(ids), -1))


def _search(
    chunks: DataFrame, anchors: DataFrame, search: Callable[[MultiIndex, pd.Series, np.ndarray], list[tuple]], schema: str
) -> DataFrame:
    """What ``search`` finds for every anchor in every chunk, a chunk and a block of anchors at a time."""
    sizes = chunks.select("chunk", "anchors").collect()  # two numbers for tens of thousands of rows
    cores = anchors.sparkSession.sparkContext.defaultParallelism
    total = sum(r["anchors"] for r in sizes)
    blocks = max(1, -(-total // MOST_ANCHORS), min(total // 64, -(-2 * cores // max(1, len(sizes)))))
    names = F.lit([r["chunk"] for r in sizes] or [0])
    left = chunks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).drop("anchors")
    right = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("chunk", F.explode(names))
    tasks, keys = min(MOST_TASKS, blocks * max(1, len(sizes))), ["chunk", "block"]

    def meet(chunk: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(chunk) and len(block):
            index = _unpack(chunk.iloc[0])
            vectors = index.prepare(np.stack(block["vector"].to_numpy()).astype(np.int64))
            for (_, anchor), vector in zip(block.iterrows(), vectors, strict=True):
                found += search(index, anchor, vector)
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    sides = [side.repartition(tasks, *keys).groupBy(*keys) for side in (left, right)]
    return sides[0].cogroup(sides[1]).applyInPandas(meet, schema)


def _first_of_all(found: DataFrame, keys: list[str], partner: str, score: str, count: int) -> DataFrame:
    """The first ``count`` partners per key over all chunks, with their ``rank``."""
    once = found.groupBy(*keys, partner).agg(F.max(score).alias(score))
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), partner)
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    share: tuple[int, int] = (80, 100),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all anchors.

    A score is the inner product of two vectors in whole grid steps; higher ones
    come first, ties by smaller id. An anchor's positives are the first rows of
    its label. The negatives of a positive are the first rows of other labels
    that score between ``share`` hundredths of what the positive does.

    Rows without an id or label, without a vector, or with a null or non-finite
    entry take no part; vectors must have one length. Rows that share an id
    stand for one thing, which scores as its best row does and is no partner of
    its own. Ids and labels are whole numbers. Other columns are ignored, and an
    empty table gives an empty result.
    """
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable_vector(F.col(vector))).select(
        F.col(key).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        grid_steps(F.col(vector), GRID).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    packed = "chunk long, anchors long, dimensions int, ids binary, labels binary, vectors binary"
    chunks = stored(rows.mapInPandas(_pack, packed), "vector_chunks")
    anchors = rows.where("is_anchor").drop("is_anchor")
    low, high = share

    def nearest(index: MultiIndex, anchor: pd.Series, at: np.ndarray) -> list[tuple]:
        same = lambda ids, labels: (labels == anchor["label"]) & (ids != anchor["id"])
        ((scores, ids),) = index.windows(at, same, [(-np.inf, np.inf)], positives)
        return [(anchor["id"], i, s) for i, s in zip(ids, scores, strict=True)]

    near = _search(chunks, anchors, nearest, "anchor_id long, positive_id long, positive_score long")
    wanted = stored(_first_of_all(near, ["anchor_id"], "positive_id", "positive_score", positives), "positives")
    pairs = wanted.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")
    )

    def below(index: MultiIndex, anchor: pd.Series, at: np.ndarray) -> list[tuple]:
        other = lambda ids, labels: (labels != anchor["label"]) & (ids != anchor["id"])
        limits = [(-(-low * int(s) // 100), high * int(s) // 100) for s in anchor["positive_scores"]]
        found = index.windows(at, other, limits, negatives)
        return [
            (anchor["id"], p, i, s)
            for p, (scores, ids) in zip(anchor["positive_ids"], found, strict=True)
            for i, s in zip(ids, scores, strict=True)
        ]

    hard = _search(
        chunks, anchors.join(pairs, "id"), below, "anchor_id long, positive_id long, negative_id long, negative_score long"
    )
    ranked = _first_of_all(hard, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return ranked.join(wanted.drop("rank"), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
