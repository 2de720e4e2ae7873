"""From raw documents to training shards, one stage after the other.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder) and
returns the rows it keeps; ``run`` applies them to the documents of a folder
and stores the result of each stage before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.common import stored, tables_dropped, text_key
from matchlake.llm.decontamination import find_items
from matchlake.llm.mixing import cycled_weights, mix_sources
from matchlake.llm.near_duplicates import one_of_each_group
from matchlake.llm.queries import SHARD_WEIGHTS, SOURCE_WEIGHTS
from matchlake.llm.repetition import rarely_repeats, repetition_measures, too_short_or_repeated
from matchlake.llm.sharding import shard_rows
from matchlake.session import fresh_path


MEASURES = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"}
MIXING = {"size", "source_size", "target", "epochs"}


def with_names_free(docs: DataFrame, names: set[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step``, which adds columns ``names``, and return the columns of ``docs`` as they were."""
    aside = {c: f"__kept_{c}" for c in docs.columns if c.lower() in names}
    done = step(docs.withColumnsRenamed(aside))
    return done.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def keep_readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are very short or mostly repeat themselves."""
    good = ~too_short_or_repeated() & rarely_repeats()
    return with_names_free(docs, MEASURES, lambda rows: repetition_measures(rows).where(good))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    key = "__llm_key"
    keyed = docs.withColumn(key, text_key(F.col("text")))
    leaks = find_items(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), key=key)
    return keyed.join(stored(leaks.select(key).distinct(), "leaks"), key, "left_anti").select(*docs.columns)


def repeat_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for; left-out ones go."""

    def repeated(rows: DataFrame) -> DataFrame:
        mixed = mix_sources(rows, cycled_weights(SOURCE_WEIGHTS)).where("epochs > 0")
        return mixed.withColumn("__epoch", F.explode(F.sequence(F.lit(1), F.col("epochs"))))

    return with_names_free(docs, MIXING, repeated)


def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard and slot of every row."""
    return shard_rows(docs, SHARD_WEIGHTS)


STAGES = [
    ("quality rules", keep_readable),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", repeat_to_weights),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; only the last one's table is left behind."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = fresh_path(spark, "corpus")
    with tables_dropped(spark):
        for name, stage in STAGES[:-1]:
            docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
        shards = STAGES[-1][1](spark, docs, folder)
        shards.write.parquet(out)
    return spark.read.schema(shards.schema).parquet(out)
