"""All addresses, numbers and names here are made up for the tests."""

import random
import re

import numpy as np

from matchlake.llm.boosting import BoostedTrees, precise_threshold
from matchlake.llm.personal_data import KINDS, SpanJudge, fit_judge, fixed_spans, passes_luhn, personal_spans, span_text


def _spans_by_plain_patterns(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [(m.start(), 1, m.end())] * all(int(p) <= 255 for p in m[0].split("."))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        found += [(m.start(), 2, m.end())] * (12 <= len(digits) <= 19 and passes_luhn(digits))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [(m.start(), 3, m.end())] * (9 <= sum(c.isdigit() for c in m[0]) <= 15)
    return sorted(found)


def test_fixed_spans_match_plain_patterns_on_random_text():
    draw = random.Random(2)
    for _ in range(20_000):
        text = "".join(draw.choice("ab1129..@@+ -()_%") for _ in range(draw.randrange(50)))
        assert fixed_spans(text) == _spans_by_plain_patterns(text)


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_trees_reach_held_out_accuracy():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(4000, 5))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 3] > 0.5)).astype(float)
    trees = BoostedTrees().fit(rows[:3000], labels[:3000])
    chances = trees.chances(rows[3000:])
    assert ((chances > 0.5) == labels[3000:]).mean() > 0.95
    least = precise_threshold(chances, labels[3000:], 0.99)
    assert labels[3000:][chances >= least].mean() >= 0.99
    assert BoostedTrees().fit(rows[:9], np.ones(9)).chances(rows[:2]).min() > 0.99
    assert precise_threshold(np.array([0.9]), np.array([0]), 0.9) == float("inf")


def test_judge_finds_phone_numbers_that_lack_the_plus():
    draw = random.Random(4)
    number = lambda: f"1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
    texts = [f"please call me on +{number()} today, order {draw.randrange(10**7, 10**8)}" for _ in range(400)]
    judge = SpanJudge(texts)
    new = f"please call me on {number()} today, order 12345678"
    assert fixed_spans(new) == []
    chosen = judge.choose(new, [])
    assert [KINDS[k] for _, k, _ in chosen] == ["phone"]
    assert new[chosen[0][0] : chosen[0][2]].endswith(new[24:34].strip())


def test_judge_learns_nothing_against_common_unconfirmed_data():
    draw = random.Random(5)
    texts = []
    for i in range(800):
        number = f"1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
        address = f"jo{i}@site{i}.example.org" if i % 3 else f"jo{i} [at] site{i} [dot] org"
        texts.append(f"write to {address} or ring me at home on {'+' * (i % 5 > 1)}{number}, order {draw.randrange(10**7, 10**8)}")
    judge = SpanJudge(texts)
    new = "write to ann [at] place [dot] org or ring me at home on 1 (201) 555-0123, order 12345678"
    found = [(KINDS[kind], new[start:end]) for start, kind, end in judge.choose(new, fixed_spans(new))]
    assert found == [("email", "ann [at] place [dot] org"), ("phone", "1 (201) 555-0123")]


def test_documents_of_any_kind(spark):
    rows = [
        (1, "é write to jo.doe+x@mail.example.com or 10.0.0.255, 4111-1111-1111-1111", "old"),
        (None, None, None),
        (2, "", None),
        (2, "", None),
        (3, "9" * 200_000 + "a" * 200_000 + " +1 (201) 555-0123", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, Spans string")
    judge = fit_judge(docs)
    found = {r["doc_id"]: r for r in personal_spans(docs, judge).collect()}
    assert found[1]["fixed_spans"] == "email:11:36,ip:40:50,card:52:71"
    assert found[None]["spans"] == found[2]["spans"] == ""
    assert found[3]["fixed_spans"] == "phone:400001:400018"
    assert all(r["fixed_spans"] in r["spans"] for r in found.values())
    assert personal_spans(docs, judge).count() == 5
    assert personal_spans(docs.limit(0), fit_judge(docs.limit(0))).collect() == []
    assert span_text([]) == ""
