import base64
import math
import random

from matchlake.llm.token_counts import UnigramCounter, count_tokens, read_rank_file, token_counts


def _best_cut(word, scores, unlisted):
    """(score, -pieces) of the best cut, by trying every cut."""
    if not word:
        return 0.0, 0
    options = []
    for k in range(1, len(word) + 1):
        piece = scores.get(word[:k], unlisted if k == 1 else None)
        if piece is not None:
            rest = _best_cut(word[k:], scores, unlisted)
            options.append((round(rest[0] + piece, 9), rest[1] - 1))
    return max(options)


def test_counts_match_every_possible_cut():
    draw = random.Random(1)
    pieces = {bytes(draw.choice(b"ab\x00") for _ in range(draw.randrange(1, 5))) for _ in range(18)}
    scores = {p: -math.log(i + 1) for i, p in enumerate(sorted(pieces))}
    words = list({bytes(draw.choice(b"abc\x00") for _ in range(draw.randrange(0, 11))) for _ in range(300)})
    counter = UnigramCounter(scores)
    expected = [-_best_cut(w, scores, min(scores.values()) - 10)[1] for w in words]
    assert counter.counts(words).tolist() == expected
    assert [counter._long_count(w) if w else 0 for w in words] == expected


def test_texts_of_any_kind_have_counts(spark, tmp_path):
    ranks = tmp_path / "ranks"
    ranks.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate([b" a", b"b", b"bb", b" "])))
    scores = read_rank_file(str(ranks))
    long = "b" * 5000
    rows = [(1, "b a", 9), (2, None, None), (2, "", None), (3, "  \n", 1), (4, long, 1), (4, long, 1), (None, "é", 1)]
    docs = spark.createDataFrame(rows, "id int, text string, N_TOKENS int")
    counted = sorted((r["text"] or "", r["n_pre_tokens"], r["n_tokens"]) for r in token_counts(docs, scores).collect())
    assert counted == sorted(
        [("b a", 2, 2), ("", 0, 0), ("", 0, 0), ("  \n", 1, 3), (long, 1, 2500), (long, 1, 2500), ("é", 1, 2)]
    )
    assert token_counts(docs.limit(0), scores).collect() == []


def test_a_cleared_memory_gives_the_same_counts():
    counter = UnigramCounter({b"a": -1.0, b"aa": -1.5})
    known = {}
    assert count_tokens(["a aa", "aa"], counter, known) == count_tokens(["a aa", "aa"], counter, {})
