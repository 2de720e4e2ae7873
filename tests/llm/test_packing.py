import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlake.llm.packing import best_fit, fill_by_exchanges, join_sequences, pack_pieces, plan_sequences, token_pieces


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fewest(lengths, capacity):
    """The smallest number of sequences, by trying every place for every piece."""
    best = len(lengths)

    def go(i, fills):
        nonlocal best
        if len(fills) >= best:
            return
        if i == len(lengths):
            best = len(fills)
            return
        for j in range(len(fills)):
            if fills[j] + lengths[i] <= capacity and fills[j] not in fills[:j]:
                go(i + 1, [*fills[:j], fills[j] + lengths[i], *fills[j + 1 :]])
        go(i + 1, [*fills, lengths[i]])

    go(0, [])
    return best


@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
@settings(max_examples=150, deadline=None)
def test_plans_hold_every_piece_and_are_near_the_fewest(lengths):
    lengths.sort(reverse=True)
    plan = plan_sequences(Counter(lengths), 20)
    assert Counter(x for p, n in plan.items() for x in p * n) == Counter(lengths)
    assert max(map(sum, plan)) <= 20
    assert _fewest(lengths, 20) <= plan.total() <= _fewest(lengths, 20) + 1


def test_exchanges_empty_sequences_that_best_fit_leaves():
    first = best_fit({4: 29, 3: 58}, 10)  # pairs of fours, which leave a room of 2 each
    better = fill_by_exchanges(first, 10)
    assert (first.total(), better.total()) == (34, 29)
    assert Counter(x for p, n in better.items() for x in p * n) == {4: 29, 3: 58}


def test_plans_do_not_take_longer_for_more_pieces():
    counts = {i: 10**9 + i for i in range(1, 2049)}
    plan = plan_sequences(counts)
    assert plan.total() <= -(-sum(i * n for i, n in counts.items()) // 2048) * 1.0001


def test_ids_equal_those_of_whole_texts(spark, small_lake, tokenizer_file):
    odd = ["Don't STOP now", "x\x1cy z ́a", "<|endoftext|> and a<|startoftext|>b", "ΟΔΟΣ İI", "a\x0b\x0c\r\nb", "", None]
    odd += ["Cafe\u0301, café! STRASSE-straße ß. naïve's I'll 'tis x² ²! Ⅷ. ﬁx ŉ ǅ Ǆungla", "don't! l'Été' a_b. _ __! 3rd, 42. é?é"]
    given = spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    docs = given.unionByName(spark.read.parquet(f"{small_lake}/documents.parquet").select(F.col("doc_id") + 100, "text").toDF("doc_id", "text"))
    pieces = token_pieces(docs, tokenizer_file).orderBy("doc_id", "piece").collect()
    whole = {}
    for r in pieces:
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"] <= 2048 and r["start"] == 2048 * r["piece"] == len(whole.get(r["doc_id"], []))
        whole.setdefault(r["doc_id"], []).extend(ids.tolist())
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = docs.collect()
    assert len(whole) == len(texts)
    assert all(whole[r["doc_id"]] == [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0] for r in texts)


def test_packed_pieces_have_their_own_places(spark, tokenizer_file):
    rows = [(i % 90, "word " * (i * 37 % 5000), "old") for i in range(180)] + [(None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id int, Text string, offset string")
    pieces = token_pieces(docs, tokenizer_file)
    packed = pack_pieces(pieces)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    found = packed.collect()
    assert len(found) == pieces.count()
    ends = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048
    assert len(ends) <= sum(ends.values()) / 2048 + 2
    joined = {r["sequence_id"]: len(r["ids"]) // 4 for r in join_sequences(packed).collect()}
    assert joined == ends
    assert pack_pieces(pieces.limit(0)).collect() == []
