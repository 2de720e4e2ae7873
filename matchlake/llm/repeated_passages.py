"""Removal of passages that stand more than once in a corpus, found by suffixes.

A byte goes if a string of ``length`` bytes covers it that also starts anywhere
else. That asks, for every suffix of every text, whether another one has the
same first ``length`` bytes. Suffixes are settled in two steps, so that most of
them never leave the task that reads them:

1. Names of the cover sample. Positions whose remainder lies in a difference
   cover are the sample, about one in thirteen. Whatever two positions are
   compared, both reach a sample position within the same small number of steps.
   So suffixes that are equal for ``length`` bytes meet sample positions that
   begin with the same shorter string, and a suffix can only have a partner if a
   sample position close behind it has a name that is found twice.
2. Buckets of suffixes. The suffixes left are dealt into buckets by value and
   sorted one bucket at a time. Buckets have a fixed mean size, and their number
   grows with the corpus.

A name is a 64-bit fingerprint of the string, so long ties cost one comparison.
A second, independent fingerprint chooses the bucket. Names only meet within a
bucket, so the more of them a corpus has, the more bits two must share.
The texts stay where they are: a bucket receives eight bytes for each different
name of a block of texts, and sends one bit back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import stored, text_key

LENGTH = 400
COVER_ORDER = 13
BLOCK_BYTES = 2_000_000
BUCKET_NAMES = 2_000_000

_BLOCK = "block binary, keys binary, sizes binary, copied binary, size long, data binary"


@cache
def difference_cover(order: int) -> tuple[int, np.ndarray]:
    """(period, remainders): every difference modulo the period is one between two of the remainders.

    For a prime order q these are the q + 1 powers of a root of a cubic over the
    field of q elements that have no square term; the period is q * q + q + 1.
    """
    period = order * order + order + 1
    for square in range(order):
        for constant in range(1, order):
            power, found = (1, 0, 0), []
            for i in range(period):
                if power[2] == 0:
                    found.append(i)
                a, b, c = power
                power = (-constant * c % order, (a - c) % order, (b - square * c) % order)
            if len({(a - b) % period for a in found for b in found}) == period and len(found) == order + 1:
                return period, np.array(found)
    raise ValueError(f"{order} is not a prime")


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Fingerprints:
    """64-bit fingerprints of all strings in ``data``; another ``base`` gives independent ones."""

    def __init__(self, data: np.ndarray, base: int) -> None:
        values = np.random.default_rng(base).integers(1, 2**64, 256, np.uint64)
        sums = values[data] * _powers(base, len(data))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sums, dtype=np.uint64)])
        self._back = _powers(pow(base, -1, 2**64), len(data))

    def of(self, at: np.ndarray, length: int) -> np.ndarray:
        """Fingerprints of the strings of ``length`` bytes that start at ``at``."""
        found = (self._sums[at + length] - self._sums[at]) * self._back[at]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


class Names:
    """The different names of strings in a block, in the order in which buckets settle them."""

    def __init__(self, names: np.ndarray, places: np.ndarray, buckets: int) -> None:
        different, first, which, self.times = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
        bucket = (places[first] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        order = np.argsort(bucket, kind="stable")
        self.names, self.buckets, self.times = different[order], bucket[order].astype(np.int64), self.times[order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self._which = rank[which]

    def found_twice(self, elsewhere: bytes) -> np.ndarray:
        """Which strings have a name that is repeated here or, by the bits of ``elsewhere``, in other blocks."""
        bits = np.unpackbits(np.frombuffer(elsewhere, np.uint8), count=len(self.names)).astype(bool)
        return (bits | (self.times > 1))[self._which]


class Block:
    """Texts laid end to end, with the names of the strings that start in them."""

    def __init__(self, data: bytes, sizes: bytes, length: int) -> None:
        self.length = length
        self.data = np.frombuffer(data, np.uint8)
        self.sizes = np.frombuffer(sizes, np.int64)
        self.ends = np.cumsum(self.sizes)
        self._names = Fingerprints(self.data, 0x9E3779B97F4A7C15)
        self._places = Fingerprints(self.data, 0xD1342543DE82EF95)

    def _starts(self, length: int) -> np.ndarray:
        """Whether a string of ``length`` bytes that starts here ends within its text."""
        inside = np.ones(len(self.data), bool)
        for size, end in zip(self.sizes, self.ends, strict=True):
            inside[max(end - size, end - length + 1) : end] = False
        return inside

    def _named(self, at: np.ndarray, length: int, buckets: int) -> tuple[np.ndarray, Names]:
        return at, Names(self._names.of(at, length), self._places.of(at, length), buckets)

    def sample(self, buckets: int) -> tuple[np.ndarray, Names]:
        """Positions of the cover sample and their names."""
        period, remainders = difference_cover(COVER_ORDER)
        length = self.length - period + 1
        chosen = np.zeros(period, bool)
        chosen[remainders] = True
        at = np.flatnonzero(np.resize(chosen, len(self.data)) & self._starts(length))
        return self._named(at, length, buckets)

    def suffixes(self, shared: np.ndarray, buckets: int) -> tuple[np.ndarray, Names]:
        """Positions close enough before one of ``shared`` to have a partner, and their names."""
        period, _ = difference_cover(COVER_ORDER)
        near = covered(shared - period + 1, period, len(self.data))
        at = np.flatnonzero(near & self._starts(self.length))
        return self._named(at, self.length, buckets)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``length`` places from one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.maximum(starts, 0), 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0


def _blocks(texts: DataFrame) -> DataFrame:
    """Different texts (key, data, copied), packed into rows of about BLOCK_BYTES."""

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, data, copied, held = [], [], [], 0

        def block() -> pd.DataFrame:
            sizes = np.array([len(d) for d in data], np.int64).tobytes()
            row = (keys[0], b"".join(keys), sizes, bytes(copied), held, b"".join(data))
            return pd.DataFrame([row], columns=["block", "keys", "sizes", "copied", "size", "data"])

        for frame in frames:
            for key, text, several in zip(frame["key"], frame["data"], frame["copied"], strict=True):
                if held and held + len(text) > BLOCK_BYTES:
                    yield block()
                    keys, data, copied, held = [], [], [], 0
                keys.append(bytes(key))
                data.append(bytes(text))
                copied.append(several)
                held += len(text)
        if keys:
            yield block()

    return texts.mapInPandas(packed, _BLOCK)


def _names_in_other_blocks(blocks: DataFrame, names_of: Callable[[tuple], Names]) -> DataFrame:
    """(block, bits): for the different names of each block in order, whether another block has them too."""

    def dealt(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                found = names_of(row)
                filled, starts = np.unique(found.buckets, return_index=True)
                parts = [p.tobytes() for p in np.split(found.names, starts[1:])] if len(filled) else []
                yield pd.DataFrame({"block": row.block, "bucket": filled, "names": parts})

    def settled(bucket: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(p, np.uint64) for p in bucket["names"]]
        names = np.sort(np.concatenate(parts))
        twice = np.unique(names[1:][names[1:] == names[:-1]])
        flags = [np.isin(p, twice, assume_unique=True).astype(np.uint8).tobytes() for p in parts]
        return pd.DataFrame({"block": bucket["block"], "bucket": bucket["bucket"], "flags": flags})

    def joined(parts: pd.DataFrame) -> pd.DataFrame:
        flags = np.frombuffer(b"".join(parts.sort_values("bucket")["flags"]), np.uint8)
        return pd.DataFrame({"block": parts["block"].iloc[:1], "bits": [np.packbits(flags).tobytes()]})

    parts = blocks.mapInPandas(dealt, "block binary, bucket long, names binary")
    flags = parts.groupBy("bucket").applyInPandas(settled, "block binary, bucket long, flags binary")
    return flags.groupBy("block").applyInPandas(joined, "block binary, bits binary")


def _with_bits(blocks: DataFrame, bits: DataFrame, name: str) -> DataFrame:
    """``blocks`` with the bits found for them; a block without names has none."""
    found = stored(bits, name).select(F.col("block").alias("of"), F.col("bits").alias(name))
    joined = blocks.join(found, F.col("block") == F.col("of"), "left").drop("of")
    return joined.withColumn(name, F.coalesce(name, F.lit(b"")))


def repeated_passages(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """The different texts that lose bytes: ``text_key``, removed ``spans`` and the ``kept`` bytes.

    Texts are taken as UTF-8 bytes, and a string never runs from one text into
    the next. ``spans`` are (start, end) in bytes, end exclusive, in order and
    apart. Repeats within a text and overlapping ones count; all are judged on
    the texts as given. A text that stands in several rows loses everything if
    it has ``length`` bytes or more. Null and shorter texts lose nothing and
    aren't listed, so an empty table gives an empty result. ``text_key`` is
    ``matchlake.llm.common.text_key`` of the text.
    """
    period, remainders = difference_cover(COVER_ORDER)
    if length < period + 15:
        raise ValueError(f"length must be at least {period + 15}")
    data = F.encode(F.col(text), "UTF-8")
    rows = docs.where(F.octet_length(text) >= length).select(text_key(F.col(text)).alias("key"), data.alias("data"))
    texts = rows.groupBy("key").agg(F.first("data").alias("data"), (F.count("key") > 1).alias("copied"))
    blocks = stored(_blocks(texts), "text_blocks")
    size = blocks.agg(F.sum("size")).first()[0] or 0

    sample_buckets = size * len(remainders) // period // BUCKET_NAMES + 1
    suffix_buckets = size // BUCKET_NAMES + 1

    def sample_names(row: tuple) -> Names:
        return Block(row.data, row.sizes, length).sample(sample_buckets)[1]

    def suffixes_left(row: tuple) -> tuple[Block, np.ndarray, Names]:
        block = Block(row.data, row.sizes, length)
        at, names = block.sample(sample_buckets)
        return block, *block.suffixes(at[names.found_twice(row.shared)], suffix_buckets)

    blocks = _with_bits(blocks, _names_in_other_blocks(blocks, sample_names), "shared")
    blocks = _with_bits(blocks, _names_in_other_blocks(blocks, lambda row: suffixes_left(row)[2]), "repeated")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                block, at, names = suffixes_left(row)
                gone = covered(at[names.found_twice(row.repeated)], length, len(block.data))
                found = []
                for i, (size, end) in enumerate(zip(block.sizes, block.ends, strict=True)):
                    here = gone[end - size : end] | bool(row.copied[i])
                    if here.any():
                        edges = np.flatnonzero(np.diff(here, prepend=False, append=False)).reshape(-1, 2)
                        spans = [{"start": int(a), "end": int(b)} for a, b in edges]
                        found.append((row.keys[16 * i : 16 * i + 16], spans, block.data[end - size : end][~here].tobytes()))
                if found:
                    yield pd.DataFrame(found, columns=["text_key", "spans", "kept"])

    schema = "text_key binary, spans array<struct<start: long, end: long>>, kept binary"
    return blocks.mapInPandas(cut, schema)
