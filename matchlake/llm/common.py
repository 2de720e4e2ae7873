"""Pieces the text operators share: word pattern, text keys, stored intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from matchlake.session import fresh_path

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_key(text: Column) -> Column:
    """A 16-byte key of a text's content; null counts as the empty text.

    Work on a text is keyed by its content, not by a row id, so exact copies
    are handled once and null or repeated ids do no harm.
    """
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def usable_vector(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def grid_steps(vector: Column, per_unit: int) -> Column:
    """Every entry of a vector as a whole number of steps, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * per_unit))


def with_longs(docs: DataFrame, names: list[str]) -> StructType:
    """The schema of ``docs`` followed by long columns ``names``."""
    return StructType([*docs.schema.fields, *(StructField(n, LongType()) for n in names)])


@contextmanager
def _shuffles_released(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_RELEASE_SHUFFLES, "false")
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, before)


_kept_for: list[list[str]] = []  # folders of stored tables, by the step that will drop them


@contextmanager
def tables_dropped(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes within the block when it ends.

    What is to outlast the block must be written to a place of its own in it.
    """
    _kept_for.append([])
    try:
        yield
    finally:
        for folder in _kept_for.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation of
    earlier steps, and the shuffle files of the write are dropped right after it.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "llm", name)
    if _kept_for:
        _kept_for[-1].append(path)
    with _shuffles_released(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
