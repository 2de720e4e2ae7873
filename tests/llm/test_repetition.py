import random
from collections import Counter

import numpy as np

from matchlake.llm.repetition import (
    longest_repeats,
    measure_texts,
    rarely_repeats,
    repetition_measures,
    too_short_or_repeated,
)


def _repeats_by_search(symbols, least):
    n, out = len(symbols), []
    for i in range(n):
        best = 0
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and symbols[i + k] == symbols[j + k]:
                k += 1
            best = max(best, k)
        out.append(best if best >= least else 0)
    return out


def test_longest_repeats_match_a_search_of_all_pairs():
    draw = random.Random(3)
    for least in (1, 2, 3, 8):
        for _ in range(30):
            symbols = [draw.randrange(3) for _ in range(draw.randrange(1, 50))] + [99]
            assert longest_repeats(np.array(symbols), least).tolist() == _repeats_by_search(symbols, least)


def test_covered_words_are_those_of_repeated_eight_word_windows():
    draw = random.Random(5)
    texts = [" ".join(draw.choice("abc") for _ in range(draw.randrange(0, 90))) for _ in range(60)]
    for text, found in zip(texts, measure_texts(texts), strict=True):
        words = text.split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert found[0] == len(words)
        assert found[4] == len(covered)


def test_measures_and_verdicts(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    passage = " ".join(f"p{i}" for i in range(120))
    rows = [
        (1, clean, "x"),
        (2, "spam and eggs and more spam for all of us " * 9, "x"),
        (3, f"{passage} {' '.join(f'w{i}' for i in range(700))} {passage}", "x"),
        (4, "é# a b\nline one\n\nline one\n \n", "x"),
        (5, "", None),
        (None, None, None),
        (1, clean, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, N_Words string")
    measured = repetition_measures(docs)
    found = {r["doc_id"]: r for r in measured.select("*", rarely_repeats().alias("ok"), too_short_or_repeated().alias("bad")).collect()}
    assert measured.count() == 7
    assert (found[1]["ok"], found[1]["bad"], found[1]["n_words"]) == (True, False, 60)
    assert (found[2]["ok"], found[2]["bad"]) == (False, True)
    assert (found[3]["ok"], found[3]["bad"], found[3]["longest_repeat"]) == (False, False, 120)
    odd = found[4]
    # Only ASCII white space parts words, so the no-break space stays inside one.
    assert (odd["n_words"], odd["word_chars"], odd["n_symbols"], odd["n_dup_lines"]) == (6, 19, 1, 1)
    assert found[5]["n_words"] == found[None]["n_words"] == 0
    assert repetition_measures(docs.limit(0)).collect() == []


def test_one_very_long_text():
    text = " ".join(["same words again and again"] * 60_000)
    n_words, _, _, _, repeated, longest = measure_texts([text])[0]
    assert n_words == repeated == 300_000
    assert longest == 300_000 - 5
