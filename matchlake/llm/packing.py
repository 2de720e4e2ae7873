"""Packing documents into as few training sequences of fixed length as possible.

Documents become pieces of token ids, and only those longer than a sequence are
cut. Pieces of one length can stand for each other, so what matters for packing
is how many there are of each length. That short table is packed by itself:
best fit first, then a local search over underfull sequences that exchanges one
piece for another, two for one, or moves a piece, whenever that leaves fuller
and emptier sequences than before, until some of them are empty. Sequences with
the same lengths are handled together, so the search costs the same for a
thousand documents and for a billion. Spark numbers the pieces of each length
and puts each in the place its number has in the plan.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from matchlake.operators.ids import dense_index

CAPACITY = 2048
WORDS_KEPT = 500_000  # of a task's words with their ids
_TEXT = "__llm_text"

Lengths = tuple[int, ...]  # of the pieces in a sequence, rising


_LATIN_END = "\u0250"  # letters before this one have the same case rules in all versions of Unicode
# A word that ends in a Latin letter or a digit and then ASCII punctuation; no token spans the two. The
# dotted capital I is left out, since it ends in a mark once it is written small.
_PUNCTUATED = re.compile(
    r"(.*[A-Za-z0-9\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f])([!-&(-/:-@\[-`{-~]+)", re.DOTALL
)


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write bytes as, by the byte read as a Latin-1 character.

    Visible characters stand for themselves, all others for those from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


class _WordIds(dict):
    """Token ids of words, as little-endian bytes. No token spans white space, so words are encoded one by one.

    Most words are new spellings of known ones: they end in punctuation or have
    capitals. Plain lower-case words go straight to the vocabulary's merges,
    which skips the tokenizer's own splitting; everything else is left to it.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer, self._merges, self._letters = tokenizer, tokenizer.model, _byte_letters()
        special = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(special) or "(?!)")

    def _merged(self, letters: str) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in self._merges.tokenize(letters)])

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        special = self._special.search(text)
        if not special and word.isalpha() and word.islower():  # bytes: a to z alone, written as themselves
            return self._merged(text)
        if not special and (parts := _PUNCTUATED.fullmatch(text)):
            return self[parts[1].encode()] + self[parts[2].encode()]
        if special or not text.isalpha() or max(text) >= _LATIN_END:
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        plain = normalize("NFC", text).lower().encode()
        if plain != word:
            return self[plain]
        return self._merged(plain.decode("latin-1").translate(self._letters))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = ids = self._encode(word)
        return ids


@cache
def _word_ids(tokenizer_file: str) -> _WordIds:
    """The words a Python worker has met so far; later tasks of the worker go on with them."""
    return _WordIds(Tokenizer.from_file(tokenizer_file))


def token_pieces(
    docs: DataFrame, tokenizer_file: str, text: str = "text", capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """The token ids of every row of ``docs``, followed by ``end_id``, in pieces of at most ``capacity``.

    The columns of ``docs`` but ``text`` are followed by ``piece`` (from 0),
    ``start`` (ids before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit numbers); columns of ``docs`` with these names are replaced. Null
    and empty texts have the end id alone. The tokenizer must lower-case texts
    and merge bytes within runs of letters, and drop white space.
    """
    others = docs.drop("piece", "start", "length", "ids")
    others = others.select(*[c for c in others.columns if c.lower() != text.lower()], F.col(text).alias(_TEXT))
    fields = [("piece", IntegerType()), ("start", LongType()), ("length", LongType()), ("ids", BinaryType())]
    end = end_id.to_bytes(4, "little")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _word_ids(tokenizer_file)
        for frame in frames:
            rows, found = [], []
            for row, t in enumerate(frame[_TEXT]):
                ids = b"".join([words[w] for w in t.encode().split()] if isinstance(t, str) else []) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append(row)
                    found.append((piece, start // 4, len(part) // 4, part))
            kept = frame.drop(columns=_TEXT).iloc[rows].reset_index(drop=True)
            yield pd.concat([kept, pd.DataFrame(found, columns=[name for name, _ in fields])], axis=1)

    schema = StructType([*others.schema.fields[:-1], *(StructField(name, kind) for name, kind in fields)])
    return others.mapInPandas(cut, schema)


# Planning over lengths -------------------------------------------------------


def best_fit(counts: dict[int, int], capacity: int) -> Counter[Lengths]:
    """Sequences by the lengths they hold: longest pieces first, each into the fullest sequence with room."""
    plan: Counter[Lengths] = Counter()
    open_: dict[int, list[Lengths]] = {}  # by room left
    rooms: list[int] = []

    def put(lengths: Lengths, room: int, n: int) -> None:
        if lengths not in plan:
            if room not in open_:
                insort(rooms, room)
            open_.setdefault(room, []).append(lengths)
        plan[lengths] += n

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                fit = capacity // length
                if left >= fit:
                    put((length,) * fit, capacity - fit * length, left // fit)
                if left % fit:
                    put((length,) * (left % fit), capacity - left % fit * length, 1)
                break
            room = rooms[at]
            lengths = open_[room][-1]
            n, fit = plan[lengths], room // length
            whole = min(n, left // fit)  # sequences that take as many as fit
            taken = [(fit, whole)] if whole else [(left, 1)]
            for pieces, sequences in taken:
                plan[lengths] -= sequences
                if not plan[lengths]:
                    del plan[lengths]
                    open_[room].pop()
                    if not open_[room]:
                        del open_[room], rooms[at]
                put((length,) * pieces + lengths, room - pieces * length, sequences)
                left -= pieces * sequences
    return plan


def _offers(underfull: list[Lengths], capacity: int) -> tuple[np.ndarray, dict[int, tuple[Lengths, Lengths]]]:
    """For every size that one or two pieces of an underfull sequence add up to, the emptiest such sequence.

    The array holds what is left in that sequence without them; the dict names it and the pieces.
    """
    left = np.full(capacity + 1, np.inf)
    by_size = {}
    for lengths in sorted(underfull, key=sum, reverse=True):  # the emptiest come last and stay
        several = Counter(lengths)
        for i, a in enumerate(several):
            for pieces in [(a,), *([(a, a)] if several[a] > 1 else []), *((a, b) for b in list(several)[i + 1 :])]:
                size = sum(pieces)
                left[size] = sum(lengths) - size
                by_size[size] = (lengths, pieces)
    return left, by_size


def _without(lengths: Lengths, taken: Iterable[int]) -> Lengths:
    left = list(lengths)
    for piece in taken:
        left.remove(piece)
    return tuple(left)


def fill_by_exchanges(plan: Counter[Lengths], capacity: int, patience: int = 20) -> Counter[Lengths]:
    """Improve a plan by exchanges between underfull sequences that raise the sum of squared fills.

    A sequence gets one or two pieces of another and gives back one or none;
    the exchange that fills it most is made, between as many equal sequences as
    there are. The search ends when no exchange helps, when no plan could use
    fewer sequences, or when ``patience`` rounds in a row have emptied none.
    """
    plan = Counter(plan)
    fewest = -(-sum(sum(lengths) * n for lengths, n in plan.items()) // capacity)
    idle = 0
    while plan.total() > fewest and idle < patience:
        before, exchanged = plan.total(), False
        underfull = [lengths for lengths in plan if sum(lengths) < capacity]
        left, by_size = _offers(underfull, capacity)
        for taker in sorted(underfull, key=sum, reverse=True):
            room, best = capacity - sum(taker), None
            for back in [(), *{(b,) for b in taker}]:
                given = sum(back)
                # The squares grow if the taker's rest outweighs the giver's.
                better = np.flatnonzero(left[given + 1 : given + room + 1] < sum(taker) - given)
                if len(better) and (best is None or better[-1] >= best[0]):
                    best = (better[-1], given + 1 + better[-1], back)
            if best is None:
                continue
            (giver, over), back = by_size[best[1]], best[2]
            times = plan[taker] // 2 if giver == taker else min(plan[giver], plan[taker])
            if times:
                exchanged = True
                plan[giver] -= times
                plan[taker] -= times
                plan[tuple(sorted(_without(taker, back) + over))] += times
                if rest := tuple(sorted(_without(giver, over) + back)):
                    plan[rest] += times
        plan = +plan
        if not exchanged:
            break
        idle = 0 if plan.total() < before else idle + 1
    return plan


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> Counter[Lengths]:
    """How many sequences to fill with which lengths, given how many pieces have each length."""
    return fill_by_exchanges(best_fit(counts, capacity), capacity)


# Placing the pieces -----------------------------------------------------------


def _places(plan: Counter[Lengths], counts: dict[int, int]) -> pd.DataFrame:
    """The plan by piece number: runs of equally used pieces, in order of length.

    A run starts with piece number ``first``; its sequences begin at
    ``sequence`` and each takes ``each`` of its pieces, from ``offset`` on.
    """
    runs, sequence = [], 0
    for lengths, n in sorted(plan.items(), reverse=True):
        offset = 0
        for length, each in sorted(Counter(lengths).items(), reverse=True):
            runs.append((length, sequence, each, offset, each * n))
            offset += length * each
        sequence += n
    places = pd.DataFrame(sorted(runs), columns=["length", "sequence", "each", "offset", "pieces"])
    places["first"] = places["pieces"].cumsum() - places["pieces"]
    return places


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each stands in a plan of few sequences.

    Pieces in a sequence follow each other without gaps. All lengths must lie
    between 1 and ``capacity``. Reruns give the same plan; rows that are equal
    in all columns may trade places. Columns with the two names are replaced.
    An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r[0]: r[1] for r in pieces.groupBy(length).agg(F.count(F.lit(1))).collect()}  # one row per length
    places = _places(plan_sequences(counts, capacity), counts)
    first, number = places["first"].to_numpy(), "__llm_number"
    order = [length, *[c for c in pieces.columns if c != length]]
    numbered = dense_index(pieces, [F.col(c).asc_nulls_last() for c in order], number)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            run = np.searchsorted(first, frame[number], side="right") - 1
            at = places.iloc[run]
            within, turn = np.divmod(frame[number].to_numpy() - first[run], at["each"].to_numpy())
            yield frame.drop(columns=number).assign(
                sequence_id=at["sequence"].to_numpy() + within, offset=at["offset"].to_numpy() + turn * at["length"].to_numpy()
            )

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.select(*pieces.columns, number).mapInPandas(place, schema)


def join_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each sequence, from pieces that still carry theirs."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_, part: F.concat(all_, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
