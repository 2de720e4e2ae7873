"""Quality rules on repetition inside a text, from a suffix array over its words.

The words of the texts of a batch are numbered and their suffixes sorted by
prefix doubling: suffixes are named by their first 1, 2, 4, ... words, and only
those whose name is still shared take part in the next round. Neighbours in
the sorted order then share the longest common prefixes. A suffix's deepest
common-prefix interval is as long as the longer prefix it shares with either
neighbour, and the words from its start to that length are a maximal repeated
substring. The union of these spans is the repeated part of the text; its share
of all words and the longest repeat decide whether the text is kept.

Suffixes of different texts never share a name, so a batch holds many short
texts or one long one, and memory follows ``BATCH_WORDS`` or the longest text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import with_longs

MIN_REPEAT_WORDS = 8
BATCH_WORDS = 200_000

# A text is kept while repeats cover at most this share of its words ...
MAX_COVERED = 0.3
# ... and none of them is longer than this many words.
MAX_LONGEST = 100

# Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]
_LINE_WORD = re.compile(rb"[^\x20\x09-\x0D]")


def _suffix_names(names: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Names of every suffix by its first 1, 2, 4, ... symbols, and the suffixes in sorted order.

    Equal names at a level mean equal prefixes of that length. The last level
    names every suffix differently. ``names`` ends with a unique symbol.
    """
    n = len(names)
    levels = [names]
    order = np.argsort(names, kind="stable")
    sorted_names = names[order]
    # A name is the position of its group in the sorted order, so names can be refined in place.
    start = np.flatnonzero(np.concatenate(([True], sorted_names[1:] != sorted_names[:-1])))
    size = np.diff(np.append(start, n))
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(start, size)
    levels[0] = rank
    shared = np.flatnonzero(np.repeat(size > 1, size))  # places in the order whose suffix isn't alone yet
    length = 1
    while len(shared):
        members = order[shared]
        after = np.minimum(members + length, n - 1)
        key = rank[members] * np.int64(n + 1) + rank[after]
        by = np.argsort(key, kind="stable")
        members, key = members[by], key[by]
        order[shared] = members
        first = np.concatenate(([True], key[1:] != key[:-1]))
        begin = np.flatnonzero(first)
        size = np.diff(np.append(begin, len(key)))
        rank = rank.copy()
        rank[members] = np.repeat(shared[begin], size)
        levels.append(rank)
        shared = shared[np.repeat(size > 1, size)]
        length *= 2
    return levels, order


def longest_repeats(names: np.ndarray, least: int) -> np.ndarray:
    """For every position, the length of the longest repeat of ``least`` symbols or more that starts there, else 0."""
    n = len(names)
    levels, order = _suffix_names(names)
    at_least = levels[min(len(levels) - 1, max(0, least.bit_length() - 1))]
    near = np.flatnonzero(at_least[order[1:]] == at_least[order[:-1]])
    left, right = order[near], order[near + 1]
    common = np.zeros(len(near), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        same = (a < n) & (b < n)
        same &= levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)]
        common += same.astype(np.int64) << level
    common[common < least] = 0
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def _measured(texts: list[bytes], words: list[list[bytes]]) -> Iterator[tuple[int, ...]]:
    """The measures of each text of a batch."""
    sizes = np.array([len(w) for w in words], np.int64)
    symbols: list[int] = []
    fresh = count()
    for of_text in words:
        ids: dict[bytes, int] = defaultdict(fresh.__next__)  # no word of another text gets the same number
        symbols += [ids[w] for w in of_text]
        symbols.append(next(fresh))
    longest = longest_repeats(np.array(symbols, np.int64), MIN_REPEAT_WORDS)
    starts = np.cumsum(sizes + 1) - sizes - 1
    # A word is covered if the furthest end of a repeat that starts at or before it lies beyond it.
    places = np.arange(len(longest))
    ends = np.maximum.accumulate(np.where(longest > 0, places + longest, 0))
    covered = np.concatenate(([0], np.cumsum(ends > places)))
    for i, text in enumerate(texts):
        a, b = starts[i], starts[i] + sizes[i]
        lines = [line for line in text.split(b"\n") if _LINE_WORD.search(line)]
        chars = sum(map(len, words[i]))
        yield (
            int(sizes[i]),
            chars - _continuations(b"".join(words[i])),
            sum(map(text.count, (s.encode() for s in SYMBOLS))),
            len(lines) - len(set(lines)),
            int(covered[b] - covered[a]),
            int(longest[a:b].max(initial=0)),
        )


def _continuations(data: bytes) -> int:
    """UTF-8 bytes that don't begin a code point."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) == 0x80))


def measure_texts(texts: Iterable[str | None]) -> list[tuple[int, ...]]:
    """Repetition measures of each text, in order; a null text counts as empty."""
    out: list[tuple[int, ...]] = []
    batch, words, held = [], [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        batch.append(data)
        words.append(data.split())  # bytes split at ASCII white space only
        held += len(words[-1])
        if held >= BATCH_WORDS:
            out += _measured(batch, words)
            batch, words, held = [], [], 0
    out += _measured(batch, words)
    return out


def repetition_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures of ``text`` appended.

    Words are runs of anything but ASCII white space. ``n_words``;
    ``word_chars``, code points in words; ``n_symbols``; ``n_dup_lines``, lines
    with a word that equal an earlier line; ``n_repeat_words``, words inside a
    repeat of eight words or more; ``longest_repeat``, words in the longest one
    (0 without any). Null and empty texts measure 0 throughout. Columns of
    ``docs`` that bear a measure's name are replaced; the others pass through
    unchanged, whatever they hold.
    """
    docs = docs.drop(*_MEASURES)
    where = docs.columns.index(text)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = measure_texts(t if isinstance(t, str) else None for t in frame.iloc[:, where])
            measures = pd.DataFrame(found, columns=_MEASURES, index=frame.index, dtype="int64")
            yield pd.concat([frame, measures], axis=1)

    return docs.mapInPandas(measure, with_longs(docs, _MEASURES))


def rarely_repeats(max_covered: float = MAX_COVERED, max_longest: int = MAX_LONGEST) -> Column:
    """Whether a measured text stays within both limits on repetition; empty texts do."""
    return (F.col("n_repeat_words") <= F.lit(max_covered) * F.col("n_words")) & (
        F.col("longest_repeat") <= F.lit(max_longest)
    )


def too_short_or_repeated(min_words: int = 20, max_percent: int = 30) -> Column:
    """The basic rule: fewer than ``min_words`` words, or over ``max_percent`` of them repeated."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_percent * F.col("n_words"))
