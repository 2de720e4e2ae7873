"""Composite and hashed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# How a missing part of a composite key is written.
NULL_TEXT = "None"


def composite_key_text(*parts: Column) -> Column:
    """Join key parts with ``_``, writing a missing part as ``None``.

    Whole numbers are expected as integral types so that they print without a
    fractional part.
    """
    return F.concat_ws("_", *[F.coalesce(p.cast("string"), F.lit(NULL_TEXT)) for p in parts])


def hash_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 composite key text."""
    return F.md5(composite_key_text(*parts))


def row_fingerprint(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes that stand for the values of ``columns`` in a row of ``df``.

    Spark's hashes pass over nulls, so the places of nulls, also within arrays,
    are hashed along with the values.
    """
    parts = []
    for name in columns:
        parts += [F.isnull(name), F.col(name)]
        if isinstance(df.schema[name].dataType, ArrayType):
            parts += [F.size(name), F.transform(name, F.isnull)]
    return [F.xxhash64(F.lit(start), *parts) for start in (1, 2)]
