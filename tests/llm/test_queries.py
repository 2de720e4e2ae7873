"""Every query over a small lake: its columns, and counts that a plain reading of the tables gives."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from matchlake.llm import queries

COLUMNS = {
    "repetition_quality": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    "documents_without_repeats": "doc_id n_bytes n_removed n_spans kept_sha256 n_kept text",
    "source_mix": "doc_id size source_size target taken",
    "benchmark_leaks": "doc_id item_id similarity",
    "page_main_text": "page_id url text n_chars",
    "document_tokens": "doc_id",
    "document_shards": "doc_id size text_crc32 law shard slot grown_shard",
    "document_personal_data": "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    "documents_without_boilerplate": "doc_id source n_lines n_removed text",
    "near_duplicate_documents": "doc_id class_id n_links",
    "whitened_embeddings": "vec_id component n deviation whitened explained identity_error",
    "embedding_hard_negatives": "anchor_id positive_id rank negative_id positive_score negative_score",
    "packed_documents": "doc_id piece start length ids_crc32 sequence_id offset",
}


@pytest.fixture(scope="module")
def texts(spark, small_lake):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_lake}/documents.parquet").collect()}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_and_rows(spark, small_lake, texts, name):
    found = getattr(queries, name)(spark, small_lake)
    assert found.columns[: len(COLUMNS[name].split())] == COLUMNS[name].split()
    rows = found.collect()
    assert rows
    if found.columns[0] == "doc_id" and name not in ("benchmark_leaks", "packed_documents"):
        assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    if name == "document_personal_data":
        emails = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
        assert {r["doc_id"]: r["n_email"] for r in rows} == {d: len(emails.findall(t)) for d, t in texts.items()}
        for kind in ("ip", "card", "phone"):
            assert sum(r[f"n_{kind}"] for r in rows) > 0
    if name == "document_shards":
        assert all(r["text_crc32"] == zlib.crc32(texts[r["doc_id"]].encode()) for r in rows)
        assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)
    if name == "packed_documents":
        fill = Counter()
        for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
            assert r["offset"] == fill[r["sequence_id"]]
            fill[r["sequence_id"]] += r["length"]
        assert max(fill.values()) <= 2048 and len(fill) <= -(-fill.total() // 2048) + 1
    if name == "whitened_embeddings":
        vectors = spark.read.parquet(f"{small_lake}/embeddings.parquet").collect()
        x = np.floor(64 * np.array([r["embedding"] for r in vectors], float)) + 1_000_000
        different = np.unique(x, axis=0)
        values = np.linalg.eigvalsh(np.cov(different.T, bias=True))[::-1]
        assert len(rows) == 16 * len(vectors) and {r["n"] for r in rows} == {len(different)}
        assert all(abs(r["explained"] - values[r["component"] - 1] / values.sum()) < 1e-9 for r in rows)
        assert max(r["identity_error"] for r in rows) < 1e-9
