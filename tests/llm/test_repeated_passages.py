import random
from collections import Counter

from matchlake.llm import repeated_passages as module
from matchlake.llm.common import text_key
from matchlake.llm.repeated_passages import difference_cover, repeated_passages

SCHEMA = "doc_id int, text string, Kept string"


def _kept_by_all_strings(texts, length):
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    kept = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if starts[d[i : i + length]] > 1:
                gone.update(range(i, i + length))
        kept.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return kept


def _found(spark, texts, length):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = repeated_passages(docs, length=length)
    keyed = docs.select("doc_id", "text", text_key(docs["text"]).alias("text_key"))
    return keyed.join(found, "text_key", "left").orderBy("doc_id").collect()


def test_every_difference_is_covered():
    period, remainders = difference_cover(13)
    assert period == 183
    assert {(a - b) % period for a in remainders for b in remainders} == set(range(period))


def test_kept_bytes_match_a_count_of_all_strings(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(module, "BUCKET_NAMES", 900)
    draw = random.Random(3)

    def prose(n):
        return "".join(draw.choice("abcdé ") for _ in range(n))

    shared, length = [prose(n) for n in (150, 199, 200, 230, 420, 900)], 210
    texts = [prose(draw.randrange(300)) + draw.choice(shared) + prose(draw.randrange(300)) for _ in range(40)]
    texts += [texts[0], texts[0], prose(100) * 4, "a" * 209, "a" * 210, "a" * 211, "b" * 210, "b" * 210, None, "", "", "short", "short"]
    rows = _found(spark, texts, length)
    wanted = _kept_by_all_strings(texts, length)
    assert [(r["text"] or "").encode() if r["kept"] is None else bytes(r["kept"]) for r in rows] == wanted
    for r in rows:
        if r["spans"]:
            data, at, kept = r["text"].encode(), 0, b""
            for start, end in r["spans"]:
                assert start == 0 or start > at
                kept, at = kept + data[at:start], end
            assert kept + data[at:] == bytes(r["kept"])


def test_an_empty_table_has_no_passages(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
