"""The text operators applied to the tables of one folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.boilerplate_lines import remove_widespread_lines
from matchlake.llm.common import stored, text_key
from matchlake.llm.decontamination import find_items
from matchlake.llm.hard_negatives import hard_negatives
from matchlake.llm.mixing import cycled_weights, mix_sources
from matchlake.llm.near_duplicates import near_duplicate_groups
from matchlake.llm.packing import pack_pieces, token_pieces
from matchlake.llm.page_text import extract_main_text
from matchlake.llm.personal_data import KINDS, fit_judge, personal_spans
from matchlake.llm.repeated_passages import repeated_passages
from matchlake.llm.repetition import rarely_repeats, repetition_measures, too_short_or_repeated
from matchlake.llm.sharding import shard_rows
from matchlake.llm.token_counts import read_rank_file, token_counts
from matchlake.llm.whitening import fit_whitening, whiten

SHARD_WEIGHTS = (1.0,) * 8
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    measured = repetition_measures(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    failed = too_short_or_repeated()
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & rarely_repeats()).alias("kept"),
        "longest_repeat",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary in the folder TOKENIZER_DIR names."""
    scores = read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_counts(_table(spark, folder, "documents").select("doc_id", "text"), scores).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, sources at most twice."""
    mixed = mix_sources(_table(spark, folder, "documents"), cycled_weights(SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("epochs")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among eight equal shards, and its shard once a ninth joins."""
    text = F.coalesce("text", F.lit(""))
    digests = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return shard_rows(digests, SHARD_WEIGHTS, ties=F.col("text_crc32")).select(
        *digests.columns, "shard", "slot", "grown_shard"
    )


def spans_of_kind(spans: Column, kind: str) -> Column:
    """How many of the comma-joined ``spans`` are of ``kind``."""
    return F.size(F.filter(F.split(spans, ","), lambda span: span.startswith(f"{kind}:"))).cast("long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal-data spans of every document, and how many of each kind the fixed patterns find."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counts = [spans_of_kind(F.col("fixed_spans"), kind).alias(f"n_{kind}") for kind in KINDS]
    return personal_spans(docs, fit_judge(docs)).select(
        "doc_id", *counts, F.sha2("fixed_spans", 256).alias("base_sha256"), "spans"
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without menus, notices and other surroundings."""
    return extract_main_text(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    cleaned = remove_widespread_lines(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "source", "n_lines", "n_removed", "text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its similarity and place."""
    return find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and its number of similar texts."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).select("doc_id", "class_id", "n_links")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated 400-byte strings, and how many bytes stood in them.

    ``n_bytes`` is the size as given and ``n_kept`` what is left. A cut inside a
    character leaves a replacement character in ``text``; the digest is of the bytes.
    """
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    found = repeated_passages(docs).select(
        F.col("text_key").alias("key"), removed.alias("removed"), F.size("spans").cast("long").alias("runs"), "kept"
    )
    whole = docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
    joined = whole.join(stored(found, "passages_found"), text_key(F.col("text")) == F.col("key"), "left")
    n_removed = F.coalesce("removed", F.lit(0)).cast("long")
    return joined.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.coalesce("runs", F.lit(0)).cast("long").alias("n_spans"),
        F.sha2(F.coalesce("kept", F.encode("text", "UTF-8")), 256).alias("kept_sha256"),
        (F.col("n_bytes") - n_removed).alias("n_kept"),
        F.coalesce(F.make_valid_utf8(F.col("kept").cast("string")), "text").alias("text"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding's first sixteen whitened components, one row each, with what they explain."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fitted = fit_whitening(vectors)
    if fitted is None:
        return spark.createDataFrame([], columns)
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances[:16]])
    return whiten(vectors, fitted).select(
        "vec_id",
        F.posexplode("whitened").alias("place", "whitened"),
        "deviation",
    ).select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; a seventh of the labels are moved on by one first."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, their place in sequences of 2048 tokens, and a checksum of their ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stored(digests, "pieces"))
