"""Token counts under a unigram vocabulary, scored once per shared prefix.

Texts are cut into pre-tokens: a word with the white space character before
it, or a run of white space. The distinct pre-tokens of a task form a trie.
Every node holds the forward score of the prefix it spells, the best sum of
piece scores over all ways to cut the prefix into vocabulary pieces, and how
many pieces that takes. Nodes are scored depth by depth, each from its own
ancestors, so a prefix that thousands of pre-tokens share is scored once. A
text's count is the sum of its pre-tokens' terminal counts.

The trie is held as the sorted pre-tokens: the distinct prefixes of length d
are its nodes at depth d, and the first pre-token with a prefix stands for it.

The vocabulary is a rank file: one base64 piece and its rank a line, most
frequent first. Rank files carry no probabilities, so a piece's score follows
Zipf's law, minus the logarithm of its rank. Bytes outside the vocabulary are
pieces of their own with a score below every listed one, so every text has a
count.
"""

from __future__ import annotations

import base64
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from matchlake.llm.common import with_longs

# Pre-tokens a task remembers before it starts anew, and those that share one trie.
MAX_KNOWN = 400_000
TRIE_WORDS = 50_000
# Longer pre-tokens get a trie of their own, so that a trie's width stays bounded.
MAX_TRIE_BYTES = 64

# A run of white space leaves its last character to the word that follows.
_PRE_TOKEN = re.compile(
    rb"[\x20\x09-\x0D]+(?=[\x20\x09-\x0D][^\x20\x09-\x0D])|[\x20\x09-\x0D]?[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
)
_BASE = 0x9E3779B97F4A7C15  # odd multiplier of the suffix fingerprints
_MASK = 2**64 - 1


def read_rank_file(path: str) -> dict[bytes, float]:
    """Pieces of a rank file and their scores."""
    with open(path, "rb") as lines:
        ranks = (line.split() for line in lines if line.strip())
        return {base64.b64decode(piece): -math.log(int(rank) + 1) for piece, rank in ranks}


class UnigramCounter:
    """Counts the pieces in the best cut of a word; ties go to the cut with fewer pieces."""

    def __init__(self, scores: dict[bytes, float]) -> None:
        by_length: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for piece, score in scores.items():
            mark, power = 0, 1
            for byte in reversed(piece):
                mark, power = (mark + (byte + 1) * power) & _MASK, power * _BASE & _MASK
            by_length[len(piece)].append((mark, score))
        self._tables = {}
        for length, rows in by_length.items():
            rows.sort()
            self._tables[length] = np.array([r[0] for r in rows], np.uint64), np.array([r[1] for r in rows])
        self._longest = max(by_length, default=1)
        self._unlisted = min(scores.values(), default=0.0) - 10.0

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Token count of every word of ``words``."""
        out = np.zeros(len(words), np.int64)
        order = sorted(range(len(words)), key=words.__getitem__)
        short = [i for i in order if len(words[i]) <= MAX_TRIE_BYTES]
        for at in range(0, len(short), TRIE_WORDS):
            part = short[at : at + TRIE_WORDS]
            out[part] = self._trie_counts([words[i] for i in part])
        for i in order:
            if len(words[i]) > MAX_TRIE_BYTES:
                out[i] = self._long_count(words[i])
        return out

    def _piece_scores(self, length: int, marks: np.ndarray) -> np.ndarray:
        """Score of the piece with each fingerprint, minus infinity where there is none."""
        if length not in self._tables:
            return np.full(len(marks), -np.inf)
        listed, scores = self._tables[length]
        at = np.minimum(np.searchsorted(listed, marks), len(listed) - 1)
        return np.where(listed[at] == marks, scores[at], -np.inf)

    def _trie_counts(self, words: list[bytes]) -> np.ndarray:
        n, sizes = len(words), np.array([len(w) for w in words])
        width = int(sizes.max(initial=0))
        letters = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        differs = letters[1:] != letters[:-1]
        shared = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
        shared = np.concatenate(([0], np.minimum(shared, np.minimum(sizes[1:], sizes[:-1]))))
        # node[d, i]: the word that stands for the prefix of length d of word i.
        node = np.zeros((width + 1, n), np.int32)
        best, pieces = np.zeros((width + 1, n)), np.zeros((width + 1, n), np.int32)
        for depth in range(1, width + 1):
            first = np.flatnonzero((shared < depth) & (sizes >= depth))
            node[depth, first] = first
            np.maximum.accumulate(node[depth], out=node[depth])
            score, count = np.full(len(first), -np.inf), np.zeros(len(first), np.int32)
            marks, power = np.zeros(len(first), np.uint64), 1
            for length in range(1, min(depth, self._longest) + 1):
                marks += (letters[first, depth - length].astype(np.uint64) + np.uint64(1)) * np.uint64(power)
                power = power * _BASE & _MASK
                piece = self._piece_scores(length, marks)
                if length == 1:
                    piece = np.maximum(piece, self._unlisted)
                above = node[depth - length, first]
                total, parts = best[depth - length, above] + piece, pieces[depth - length, above] + 1
                better = (total > score) | ((total == score) & (parts < count))
                score, count = np.where(better, total, score), np.where(better, parts, count)
            best[depth, first], pieces[depth, first] = score, count
        return pieces[sizes, node[sizes, np.arange(n)]]

    def _long_count(self, word: bytes) -> int:
        """The same scores along a single long word, piece lengths looked up for all places at once."""
        letters = np.frombuffer(word, np.uint8).astype(np.uint64) + np.uint64(1)
        ends: dict[int, list[tuple[int, float]]] = defaultdict(list)
        marks, power = np.zeros(len(word), np.uint64), 1
        for length in range(1, min(len(word), self._longest) + 1):
            marks = marks[1:] if length > 1 else marks
            marks = marks + letters[: len(letters) - length + 1] * np.uint64(power)
            power = power * _BASE & _MASK
            if length in self._tables:
                found = self._piece_scores(length, marks)
                for start in np.flatnonzero(found > -np.inf).tolist():
                    ends[start + length].append((length, float(found[start])))
        score, count = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            best, fewest = score[end - 1] + self._unlisted, count[end - 1] + 1
            for length, piece in ends.pop(end, ()):
                total, parts = score[end - length] + piece, count[end - length] + 1
                if total > best or (total == best and parts < fewest):
                    best, fewest = total, parts
            score[end], count[end] = best, fewest
        return count[-1]


def count_tokens(texts: Iterable[str | None], counter: UnigramCounter, known: dict[bytes, int]) -> list[tuple[int, int]]:
    """(pre-tokens, tokens) of each text; null and empty texts have none.

    ``known`` keeps the counts of pre-tokens already scored, up to ``MAX_KNOWN``.
    """
    if len(known) > MAX_KNOWN:
        known.clear()
    split = [_PRE_TOKEN.findall((text or "").encode("utf-8", "surrogatepass")) for text in texts]
    fresh = list(set().union(*split).difference(known)) if split else []
    known.update(zip(fresh, counter.counts(fresh).tolist(), strict=True))
    return [(len(words), sum(map(known.__getitem__, words))) for words in split]


def token_counts(docs: DataFrame, scores: dict[bytes, float], text: str = "text") -> DataFrame:
    """``docs`` with ``n_pre_tokens`` and ``n_tokens`` appended.

    Counts cover whole texts; null and empty texts have 0. Columns of ``docs``
    that bear one of the two names are replaced; the others pass through
    unchanged. Tasks share nothing, so no row moves.
    """
    names = ["n_pre_tokens", "n_tokens"]
    docs = docs.drop(*names)
    where = docs.columns.index(text)
    counter = docs.sparkSession.sparkContext.broadcast(UnigramCounter(scores))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, int] = {}
        for frame in frames:
            texts = [t if isinstance(t, str) else None for t in frame.iloc[:, where]]
            counts = []
            for at in range(0, len(texts), 500):
                counts += count_tokens(texts[at : at + 500], counter.value, known)
            added = pd.DataFrame(counts, columns=names, index=frame.index, dtype="int64")
            yield pd.concat([frame, added], axis=1)

    return docs.mapInPandas(count, with_longs(docs, names))
